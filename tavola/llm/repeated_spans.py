"""Passages that repeat anywhere in a corpus, removed after their first occurrence.

The method is prefix doubling, as for suffix arrays: positions are ranked by the `size` / 2
bytes that follow them; positions whose rank is unique are done; the others are ranked
again by the pair of their rank and the rank `size` / 2 further on, which orders them by
`size` bytes.  Ranks are hashes, so that a pair of ranks is itself a rank and tasks need
no numbering in common; Spark deals them out by rank, and every task sorts its share.

Not every position needs the first ranking.  Any string of `size` bytes contains the
smallest rank among its first half of positions, and equal strings contain it at the same
place.  Neighbouring positions that agree on it form a block, one for about 25 positions.
A block whose rank is unique holds no repeat; equal blocks repeat as a whole; only
positions of the other blocks go through the second ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, stored, table, utf8

ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
LETTERS = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
#: What a list of positions is for.
REPEAT, CLOSER = 1, 2
RECORDS = np.dtype([("rank", "<u8"), ("name", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("size", "<i4")])


def join_ranks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ranks of positions from the ranks `a` at them and `b` further on."""
    return a * ODD + (b ^ (b >> np.uint64(31))) * MIX


def ranks(body: np.ndarray, size: int) -> np.ndarray:
    """The rank of each position by the `size` bytes from it on, by doubling."""
    power, length, out, done = LETTERS[body], 1, None, 0
    while True:
        if size & length:
            n = len(body) - done - length + 1
            out = power if out is None else join_ranks(out[:n], power[done : done + n])
            done += length
        if done == size:
            return out ^ (out >> np.uint64(32))
        n = len(power) - length
        power = join_ranks(power[:n], power[length:])
        length *= 2


def anchors(rank: np.ndarray, window: int) -> np.ndarray:
    """The place of the smallest rank in each window of `window` positions; equal ranks count from the left."""
    # Places stand in the low 26 bits of the ranks, so longer texts are taken in stretches that overlap by a window.
    low, out = np.uint64((1 << 26) - 1), []
    step = (1 << 26) - window
    for at in range(0, len(rank) - window + 1, step):
        part = rank[at : at + step + window - 1]
        least, width, n = (part * MIX & ~low) | np.arange(len(part), dtype=np.uint64), 1, len(part) - window + 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        out.append((np.minimum(least[:n], least[window - width :][:n]) & low).astype(np.int64) + at)
    return np.concatenate(out)


def blocks(body: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """First position, length, rank and name of each block; `ends` bounds the texts in `body`."""
    half = size // 2
    inside = np.zeros(max(0, len(body) - size + 1), np.int32)
    for low, high in zip(ends[:-1], ends[1:]):
        inside[low : max(low, high - size + 1)] = 1
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (starts,) * 4
    rank = ranks(body, half)
    anchor = anchors(rank, size - half + 1)[starts]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    count = np.diff(np.append(new, len(starts)))
    first, last = starts[new], starts[new] + count - 1
    whole = lambda at: join_ranks(rank[at], rank[at + size - half])
    name = join_ranks(join_ranks(whole(first), whole(last)), (anchor[new] - first + (count << 20)).astype(np.uint64))
    return first, count, rank[anchor[new]], name


def packed(records: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Records by bucket of their rank."""
    bucket = ((records["rank"] >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(b, records[order[x:y]]) for b, (x, y) in enumerate(zip(bounds, bounds[1:])) if y > x]
    # Fields and their bytes one after the other compress better than record by record.
    planes = [b"".join(np.ascontiguousarray(np.ascontiguousarray(r[f]).view(np.uint8).reshape(len(r), -1).T).tobytes() for f in RECORDS.names) for _, r in rows]
    yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int32()), pa.array(planes, pa.binary())], names=["bucket", "records"])


def unpacked(parts: list[bytes]) -> np.ndarray:
    out = []
    for part in parts:
        raw, n, at = np.frombuffer(part, np.uint8), len(part) // RECORDS.itemsize, 0
        records = np.empty(n, RECORDS)
        for f in RECORDS.names:
            width = RECORDS[f].itemsize
            records[f] = np.ascontiguousarray(raw[at : at + n * width].reshape(width, n).T).view(RECORDS[f]).ravel()
            at += n * width
        out.append(records)
    return np.concatenate(out) if out else np.empty(0, RECORDS)


def sorted_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Records by rank, name and place, and where a new rank and a new rank and name begin."""
    records = records[np.lexsort((records["start"], records["doc"], records["name"], records["rank"]))]
    new_rank = np.concatenate([[True], records["rank"][1:] != records["rank"][:-1]])[: len(records)]
    return records, new_rank, new_rank | np.concatenate([[True], records["name"][1:] != records["name"][:-1]])[: len(records)]


def later(records: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Which sorted records stand after the first place of their group; copies of that place don't count."""
    if not len(records):
        return new
    first = records[np.maximum.accumulate(np.where(new, np.arange(len(records)), 0))]
    return (records["doc"] != first["doc"]) | (records["start"] != first["start"])


def told(kind: int, records: np.ndarray) -> pa.RecordBatch:
    """Positions by document: kind, doc_id, and starts and sizes as one list of integers."""
    records = records[np.lexsort((records["start"], records["doc"]))]
    new = np.flatnonzero(np.concatenate([[True], records["doc"][1:] != records["doc"][:-1]])[: len(records)])
    pairs = np.column_stack([records["start"], records["size"]]).astype("<i4")
    lists = [pairs[x:y].tobytes() for x, y in zip(new, np.append(new[1:], len(records)))]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(new), kind), pa.int32()), pa.array(records["doc"][new], pa.int64()), pa.array(lists, pa.binary())], names=["kind", "doc_id", "places"])


def first_ranking(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Blocks that repeat as a whole, and blocks to be looked at closer: kind, doc_id, places."""

    def rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 4 << 20):
            body, ends = utf8(batch.column(1))
            body, doc_ids = np.frombuffer(body, np.uint8), batch.column(0).to_numpy(zero_copy_only=False)
            first, count, rank, name = blocks(body, ends, size)
            doc = np.searchsorted(ends, first, side="right") - 1
            records = np.empty(len(first), RECORDS)
            for field, values in zip(RECORDS.names, (rank, name, doc_ids[doc], first - ends[doc], count)):
                records[field] = values
            yield from packed(records, buckets)

    def resolve(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, new_rank, new_name = sorted_records(unpacked([x.as_py() for part in parts for x in part.column(1)]))
        again = later(records, new_name)
        group = np.cumsum(new_rank) - 1
        names = np.bincount(group, new_name)
        yield told(REPEAT, records[again])
        yield told(CLOSER, records[~again & (names[group] > 1)])

    ranked = docs.mapInArrow(rank_blocks, "bucket int, records binary")
    return ranked.groupBy("bucket").applyInArrow(resolve, "kind int, doc_id long, places binary")


def remove_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """Every text of `docs` (doc_id, text) without bytes covered by an earlier string of `size` bytes.

    A byte goes if it lies in a string of `size` (even) bytes that also starts earlier, in
    a smaller doc_id or before it in the same text; strings never cross texts.  Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the bytes left.
    Null counts as empty.  Rows with the same doc_id are the same document, met again:
    they don't remove each other, and what is found for one holds for all.
    """
    spark, docs = docs.sparkSession, docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(first_ranking(docs, size, buckets), "repeated-blocks")
    half = size // 2

    def rank_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 4 << 20):
            out = []
            for doc_id, text, lists in zip(*(batch.column(i) for i in range(3))):
                pairs = np.frombuffer(b"".join(lists.as_py()), "<i4").reshape(-1, 2)
                # Ranks of the stretch that each block needs, from all blocks together.
                starts = np.unique(np.repeat(pairs[:, 0] - np.cumsum(pairs[:, 1]) + pairs[:, 1], pairs[:, 1]) + np.arange(pairs[:, 1].sum()))
                rank = ranks(np.frombuffer(text.as_py().encode(), np.uint8), half)
                records = np.zeros(len(starts), RECORDS)
                records["rank"], records["doc"], records["start"], records["size"] = join_ranks(rank[starts], rank[starts + size - half]), doc_id.as_py(), starts, 1
                records["name"] = rank[starts]
                out.append(records)
            yield from packed(np.concatenate(out), buckets)

    def resolve(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, _, new = sorted_records(unpacked([x.as_py() for part in parts for x in part.column(1)]))
        yield told(REPEAT, records[later(records, new)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            rows = []
            for text, lists in zip(batch.column(1), batch.column(2)):
                body = (text.as_py() or "").encode()
                change = np.zeros(len(body) + 1, np.int32)
                pairs = np.frombuffer(b"".join(lists.as_py() or []), "<i4").reshape(-1, 2)
                pairs = pairs[pairs[:, 0] < len(body)]
                np.add.at(change, pairs[:, 0], 1)
                np.add.at(change, np.minimum(pairs.sum(axis=1) + size - 1, len(body)), -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                rows.append((len(body), int(gone.sum()), runs, np.frombuffer(body, np.uint8)[~gone].tobytes() if runs else body))
            columns = [batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    lists_of = lambda places: places.groupBy("doc_id").agg(F.collect_list("places").alias("places"))
    # Both joins with the texts are left joins on doc_id, so that Spark shuffles the texts once for both.
    closer = docs.join(lists_of(found.where(F.col("kind") == CLOSER)), "doc_id", "left").where("places is not null")
    pairs = closer.mapInArrow(rank_pairs, "bucket int, records binary").groupBy("bucket").applyInArrow(resolve, "kind int, doc_id long, places binary")
    repeats = found.where(F.col("kind") == REPEAT).unionByName(pairs)
    kept = docs.join(lists_of(repeats), "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from all documents as repeated, with a digest of what is left."""
    cut = remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
