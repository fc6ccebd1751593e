"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, and is written out before the
next one reads it.  All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import stored, table
from tavola.llm.phrase_index import find_contamination
from tavola.llm.pieces import encode_pieces
from tavola.llm.quality_rules import judge_texts
from tavola.llm.secret_scan import mask_secrets
from tavola.llm.shingle_join import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the learned quality rules."""
    judged = judge_texts(docs, table(spark, sf_dir, "labels"))
    # Not a filter: Spark would move it down and work out the statistics anew for each use in it.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("row"))))


def without(docs: DataFrame, left_out: DataFrame) -> DataFrame:
    """`docs` but for those with a doc_id of `left_out`, which is written out first, so that Spark knows how few they are."""
    ids = stored(left_out.select("doc_id").distinct(), "left-out")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates; repeated rows of it are dropped too."""
    return without(docs, near_duplicates(docs).where("component_id != doc_id")).dropDuplicates(["doc_id", "text"])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return without(docs, find_contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars counted anew."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scans", hide_secrets),
    ("SentencePiece encoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result is read from where the last one was written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
