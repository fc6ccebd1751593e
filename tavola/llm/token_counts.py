"""Number of tokens of each text, without keeping any token.

Texts are encoded in batches of about equal size in bytes, whatever the lengths of the
texts.  A long text is cut where a word ends before a blank or a line feed: byte-level
tokenizers never join what stands on the two sides, so the counts of the parts add up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, table

#: Bytes of text encoded at once, and code points after which a text is cut at the next safe boundary.
BATCH, PART = 1 << 20, 1 << 16
#: The last character of a word before a blank or a line feed; white space and control characters aren't part of words.
WORD_END = re.compile("[^\\s\x00-\x1f\x7f-\x9f\u180e](?=[ \n])")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """`text` in parts of a little over `size` code points; a longer run without a safe boundary stays whole."""
    at = 0
    while len(text) - at > size and (end := WORD_END.search(text, at + size)):
        yield text[at : end.end()]
        at = end.end()
    yield text[at:]


def batches_of_parts(texts: pa.Array, limit: int = BATCH, size: int = PART) -> Iterator[tuple[list[int], list[str]]]:
    """The parts of all texts in batches of about `limit` bytes, each part with the number of its text."""
    rows, batch, held = [], [], 0
    for row, (text, n_bytes) in enumerate(zip(texts, pc.binary_length(texts).to_pylist())):
        for part in parts(text.as_py(), size):
            rows.append(row)
            batch.append(part)
            held += min(n_bytes, 4 * len(part))
            if held >= limit:
                yield rows, batch
                rows, batch, held = [], [], 0
    if batch:
        yield rows, batch


@lru_cache(maxsize=1)
def tokenizer_of(path: str):
    """The tokenizer of this worker process, kept between tasks; it neither cuts nor pads texts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Length of each text of `docs` (doc_id, text): doc_id, n_bytes, n_tokens, and over_limit if there are more than `limit` tokens.

    `tokenizer` is the file of a byte-level tokenizer.  Special tokens are neither added nor
    taken apart: their strings inside a text count as the tokenizer reads them.  One row
    per row of `docs`, repeated ones included; a null text counts as empty, with 0 tokens.
    Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = tokenizer_of(tokenizer).encode_batch_fast
        for batch in bounded_slices(batches):
            texts, counts = pc.fill_null(batch.column(1), ""), np.zeros(batch.num_rows, np.int64)
            for rows, some in batches_of_parts(texts):
                np.add.at(counts, rows, [len(x) for x in encode(some, add_special_tokens=False)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"]
            )

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1024 tokens."""
    return count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)
