"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found exactly, by a dictionary of pairs of trie nodes.  All words form a trie,
and all reversed words another; every node has a number, so a word that is cut in two is a
pair of integers (node of the beginning, node of the end).  A word that leaves out the letter
at the cut has the same pair as each word with another letter there, and as the word without
that letter, cut at the same place.  At most one word per letter of the alphabet shares a
pair, so no group of the join is large, and each link it finds is real.

The tries are never built: in sorted order, a word starts new nodes where it differs from
the word before it.  Each task numbers its stretch of the sorted words, and nodes that go on
from one stretch to the next are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, lower_ascii, stored

#: Runs of these letters are words.
LETTERS = "[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of at least `shortest` letters in `docs` (text) that occur `least` times or more: word and n."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.select(lower_ascii(F.col("word")).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def with_nodes(words: DataFrame, spelling: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Number the trie nodes of column `spelling` of `words`, which holds distinct words.

    Returns `words` with a column `name`: the nodes of the beginnings with 0, 1, ... letters;
    and the nodes that have an earlier number as well, as `name` and earlier.
    """
    columns = words.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, task = "", [0], TaskContext.get().partitionId()
        free = (task << 36) + 1
        for batch in bounded_slices(batches):
            nodes, sizes = [], [0]
            for word in batch.column(columns.index(spelling)).to_pylist():
                shared = len(commonprefix((last, word)))
                new = len(word) - shared
                path, last, free = path[: shared + 1] + list(range(free, free + new)), word, free + new
                nodes.append(np.array(path))
                sizes.append(len(path))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(nodes)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(np.full(len(nodes), task))], names=[*columns, name, "task"])

    kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in words.schema)
    sorted_words = words.repartitionByRange(spelling).sortWithinPartitions(spelling)
    numbered = stored(sorted_words.mapInArrow(number, f"{kinds}, {name} array<long>, task long"), "trie-nodes")
    # Two words for each task, whatever the number of words.
    end = lambda pick: pick(F.struct(F.col(spelling).alias("word"), F.col(name).alias("nodes")), F.col(spelling))
    ends = numbered.groupBy("task").agg(end(F.min_by).alias("first"), end(F.max_by).alias("last")).orderBy("task").collect()
    earlier: dict[int, int] = {}
    for before, after in zip(ends, ends[1:]):
        shared = len(commonprefix((before["last"]["word"], after["first"]["word"])))
        for old, new in zip(before["last"]["nodes"][1 : shared + 1], after["first"]["nodes"][1:]):
            earlier[new] = earlier.get(old, old)
    return numbered.drop("task"), words.sparkSession.createDataFrame(list(earlier.items()), f"{name} long, earlier long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words in `words` (word, n), both ways round: id, n, near and near_n; and `words` with their ids.

    Ids ascend with the code points of the words.
    """
    heads, same_heads = with_nodes(words, "word", "head")
    both, same_tails = with_nodes(heads.withColumn("backwards", F.reverse("word")), "backwards", "tail")
    both = stored(both.select("word", "n", F.element_at("head", -1).alias("id"), "head", F.reverse("tail").alias("tail")), "words")

    def cuts(heads, tails) -> DataFrame:
        """One row for each cut of each word."""
        rows = both.select("id", "n", F.inline(F.arrays_zip(heads.alias("head"), tails.alias("tail"))))
        for name, same in (("head", same_heads), ("tail", same_tails)):
            rows = rows.join(F.broadcast(same), name, "left").withColumn(name, F.coalesce("earlier", name)).drop("earlier")
        return rows

    letters = F.size("head") - 1
    whole = cuts(F.col("head"), F.col("tail"))
    skipped = stored(cuts(F.slice("head", 1, letters), F.slice("tail", 2, letters)), "skipped-letters")
    other = lambda rows: rows.select("head", "tail", F.col("id").alias("near"), F.col("n").alias("near_n"))
    replaced = skipped.join(other(skipped), ["head", "tail"]).where("id != near").select("id", "n", "near", "near_n")
    # A letter can be left out at several places of a run of equal letters.
    deleted = skipped.join(other(whole), ["head", "tail"]).select("id", "n", "near", "near_n").distinct()
    inserted = deleted.select(F.col("near").alias("id"), F.col("near_n").alias("n"), F.col("id").alias("near"), F.col("n").alias("near_n"))
    return both.select("id", "word", "n"), replaced.unionByName(deleted).unionByName(inserted)


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow `forms` (id, form) to their ends: id and root.  Each round doubles the steps taken."""
    steps = stored(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.select("id", "root")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each of the distinct `words` (word, n).

    A word's form is its near word with the largest n (of equal ones the first in code-point
    order), if that occurs `ratio` times as often or more, else null.  root is the end of the chain of
    forms, or the word itself.  One row per word: word, form, root, n, n_near and form_n.
    No words give no rows.
    """
    known, near = near_words(words)
    best = F.max(F.struct("near_n", (-F.col("near")).alias("near")))
    near = stored(near.groupBy("id", "n").agg(F.count("*").alias("n_near"), best.alias("best")), "near-words")
    formed = F.col("best.near_n") >= ratio * F.col("n")
    near = near.select("id", "n_near", F.when(formed, -F.col("best.near")).alias("form"))
    roots = last_forms(near.where("form is not null"))
    named = lambda key, word, *n: known.select(F.col("id").alias(key), F.col("word").alias(word), *[F.col("n").alias(x) for x in n])
    forms = near.join(roots, "id", "left").join(named("form", "form_word", "form_n"), "form", "left").join(named("root", "root_word"), "root", "left")
    return known.join(forms.drop("form", "root"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
