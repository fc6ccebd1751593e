"""Benchmark passages in a corpus, found through a positional inverted index.

The index has segments, each over a few megabytes of whole documents: for every distinct
word of the segment a posting list with its positions.  It is written once to the shared
folder and can answer any number of test sets.

A search looks for phrases, here windows of benchmark words.  Every segment starts from
the posting list of a phrase's rarest word in the whole corpus, shifts it to where the
phrase would begin, and intersects it with the lists of the other words, rarest first,
each moved by its offset.  With `slack` above 0 a word may stand that many positions off
its place, which gives proximity matches instead of exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import LARGE_ROWS, arrow_batches, bounded_slices, byte_table, coded_words, keeps_only_result, shared_folder, stored, strings, table

#: Words are runs of ASCII letters, digits and any other non-ASCII characters.
WORD_TABLE = byte_table(bytes(x for x in range(128) if not chr(x).isalnum()))
SEGMENT_SCHEMA = "segment long, doc_ids array<long>, sizes array<int>, words array<string>, counts array<int>, positions binary"
#: Text in a segment; a task holds a few of them at once.
SEGMENT_BYTES = 4 << 20
#: Positions left free between documents; a phrase and its slack must fit in it.
GAP = 64
#: Words of test windows searched at once; larger test sets are searched in several rounds.
MOST_WORDS = 2_000_000


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of `docs` (doc_id, text) to `path` and return its segments.

    Words are lower-cased (A-Z) and numbered through the segment, with a gap
    between documents so that no phrase crosses from one to the next.  Null and empty
    texts have no words but keep their entry; other columns are ignored.
    """
    schema = pa.schema([
        ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("words", pa.list_(pa.string())),
        ("counts", pa.list_(pa.int32())), ("positions", pa.binary()),
    ])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, batch in enumerate(bounded_slices(batches, SEGMENT_BYTES), TaskContext.get().partitionId() << 32):
            codes, words, sizes = coded_words(batch.column(1), WORD_TABLE)
            places = np.arange(len(codes)) + np.repeat(GAP * np.arange(len(sizes)), sizes)
            order = np.argsort(codes, kind="stable")
            counts = np.bincount(codes, minlength=len(words)).astype(np.int32)
            lists = [batch.column(0), pa.array(sizes, pa.int32()), words, pa.array(counts)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            columns = [pa.array([segment]), *lists, pa.array([places[order].astype("<i4").tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, SEGMENT_SCHEMA).write.options(**LARGE_ROWS).parquet(path)
    return docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path)


def windows_of(items: DataFrame, width: int) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The windows of `width` consecutive words of each item, in bounded groups: item ids and words.

    An item with fewer words, but not none, is one window.
    """
    ids, found, held = [], [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        codes, words, _ = coded_words(pa.array([text], pa.string()), WORD_TABLE)
        text_words = np.array(strings(words), dtype=object)[codes].tolist() if len(codes) else []
        for at in range(max(len(text_words) - width + 1, min(1, len(text_words)))):
            ids.append(item_id)
            found.append(text_words[at : at + width])
            held += len(found[-1])
        if held >= MOST_WORDS:
            yield ids, found
            ids, found, held = [], [], 0
    yield ids, found


def search(index: DataFrame, ids: list[int], windows: list[list[str]], slack: int = 0) -> DataFrame:
    """Where the `windows` occur: one row per document with its number of words and its matches.

    Returns segment and row (which tell repeated doc_ids apart), doc_id, n_words and
    `matches`, an array of (item_id, start, end) in words, with exclusive ends.  A window
    with a word that the corpus lacks has no match.
    """
    if max(map(len, windows), default=0) + slack > GAP:
        raise ValueError(f"windows and slack are limited to {GAP} words together")
    spark = index.sparkSession
    terms = sorted({word for window in windows for word in window})
    number = {word: i for i, word in enumerate(terms)}
    vocabulary = spark.sparkContext.broadcast(pa.array(terms, pa.string()))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                at = pc.index_in(vocabulary.value, value_set=batch.column(0)[i].values)
                there = pc.is_valid(at).to_numpy(zero_copy_only=False)
                total[there] += batch.column(1)[i].values.to_numpy()[at.drop_null().to_numpy()]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], names=["term", "n"])

    counted = index.select("words", "counts").mapInArrow(frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    often = np.zeros(len(terms), np.int64)
    for term, n in counted.toLocalIterator():  # one row per term of the test set at most
        often[term] = n

    # Each window as its terms, rarest first, beside their offsets.
    kept = [(i, [number[word] for word in window]) for i, window in zip(ids, windows)]
    kept = [(i, window) for i, window in kept if often[window].all()]
    width = max([len(window) for _, window in kept], default=1)
    term, offset = np.full((len(kept), width), -1), np.zeros((len(kept), width), np.int64)
    for at, (_, window) in enumerate(kept):
        order = np.argsort(often[window], kind="stable")
        term[at, : len(window)], offset[at, : len(window)] = np.array(window)[order], order
    plan = spark.sparkContext.broadcast((np.array([i for i, _ in kept], np.int64), np.array([len(w) for _, w in kept], np.int64), term, offset))

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, sizes, words, counts = (batch.column(c)[i].values for c in range(1, 5))
                positions = np.frombuffer(batch.column(5)[i].as_py(), "<i4").astype(np.int64)
                matches = matches_in(sizes.to_numpy(), words, counts.to_numpy(), positions)
                columns = [pa.array(np.full(len(sizes), batch.column(0)[i].as_py())), pa.array(np.arange(len(sizes)), pa.int32()), doc_ids, sizes, matches]
                yield pa.RecordBatch.from_arrays(columns, names=["segment", "row", "doc_id", "n_words", "matches"])

    def matches_in(sizes: np.ndarray, words: pa.Array, counts: np.ndarray, positions: np.ndarray) -> pa.ListArray:
        item, length, term, offset = plan.value
        ends = np.cumsum(counts)
        at = pc.fill_null(pc.index_in(vocabulary.value, value_set=words), -1).to_numpy()
        used = np.flatnonzero(at >= 0)
        # All posting lists of the terms in one sorted array of term * step + position.
        step = int(positions.max(initial=0)) + 3 * GAP
        lists = [positions[ends[w] - counts[w] : ends[w]] + (t * step + GAP) for t, w in zip(used.tolist(), at[used].tolist())]
        keys = np.concatenate([*lists, [np.iinfo(np.int64).max]]).astype(np.int64)
        many = np.zeros(len(at), np.int64)
        many[used] = counts[at[used]]
        begin = np.cumsum(many) - many
        rarest = term[:, 0]
        n = many[rarest]
        window = np.repeat(np.arange(len(rarest)), n)
        start = keys[np.repeat(begin[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())] - rarest[window] * step - offset[window, 0]
        for j in range(1, width):
            want = term[window, j] * step + start + offset[window, j]
            there = (keys[np.searchsorted(keys, want - slack)] <= want + slack) | (term[window, j] < 0)
            window, start = window[there], start[there]
        start -= GAP
        begins = np.cumsum(sizes + GAP) - sizes - GAP
        row = np.searchsorted(begins, np.maximum(start, 0), side="right") - 1
        low = np.maximum(start - begins[row] - slack, 0)
        high = np.minimum(start - begins[row] + length[window] + slack, sizes[row])
        order = np.lexsort((low, row))
        parts = [pa.array(x[order], kind) for x, kind in ((item[window], pa.int64()), (low, pa.int32()), (high, pa.int32()))]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(sizes)))])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(parts, names=["item_id", "start", "end"]))

    return index.mapInArrow(intersect, "segment long, row int, doc_id long, n_words int, matches array<struct<item_id:long,start:int,end:int>>")


@keeps_only_result
def find_contamination(docs: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """Benchmark passages in `docs` (doc_id, text): one row per document row.

    `items` (item_id, text) is the test set.  A document word is hit if it lies inside any
    occurrence of `width` consecutive words of an item, or of a whole shorter item.
    Returns doc_id, n_words, n_hit, item_ids (those found, distinct) and contaminated:
    hit words make up at least `share` of the document.  Documents without words have no
    hits; items without words match nothing.
    """
    with arrow_batches(docs.sparkSession, SEGMENT_BYTES):
        index = build_index(docs, shared_folder(docs.sparkSession, "phrase-index"))
        found = stored(reduce(DataFrame.unionByName, [search(index, ids, windows) for ids, windows in windows_of(items, width)]), "phrase-matches")
    in_order = F.array_sort(F.flatten(F.collect_list("matches")), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["end"] - b["end"]))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "matches", start,
        lambda a, x: F.struct((a["hit"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("hit"), F.greatest(a["end"], x["end"]).alias("end")),
        lambda a: a["hit"],
    )
    return (
        found.groupBy("segment", "row")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"), in_order.alias("matches"))
        .select("doc_id", "n_words", covered.cast("long").alias("n_hit"), F.array_distinct("matches.item_id").alias("item_ids"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words")))
    )


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found in each."""
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated"
    )
