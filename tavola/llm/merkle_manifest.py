"""A manifest of a data set by which any single document can be checked.

Every row becomes a leaf: the SHA-256 of its values.  The leaves of a source, in order,
form a tree in which each node is the hash of up to 16 nodes below it, and the roots of all
sources form one more such tree.  A document is checked against the root of the data set
by hashing it together with its siblings on the way up.

Trees are stored as blocks: aligned subtrees of up to 4096 leaves, one row each.  The nodes
of a block lie in van Emde Boas order: the tree is cut at half its height, the upper part
comes first, then each lower part, all laid out in the same way.  Nodes that are near in the
tree are near in the block, whatever the size of a cache line or page.  The roots of blocks
are the leaves of the next layer of blocks, until one block is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, stored

#: Nodes hashed together, levels of a full block, and leaves of a full block.
FAN, LEVELS = 16, 4
BLOCK = FAN ** (LEVELS - 1)
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: One level of the way up: how many of the siblings come before the node, and their digests in hexadecimal.
PATH = "array<struct<before:int,siblings:string>>"
BLOCK_SCHEMA = "tree string, total long, block long, n int, nodes binary, root string"


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of each depth lie in a block with `levels` levels, the root first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    roots, size = FAN ** len(upper), sum(map(len, lower))
    starts = sum(map(len, upper)) + size * np.arange(roots)
    return upper + [(starts[:, None] + depth).ravel() for depth in lower]


def levels_of(total: int) -> int:
    """Levels of the blocks of a tree with `total` leaves: full ones, or just enough for one block."""
    return next((k for k in range(1, LEVELS) if FAN ** (k - 1) >= total), LEVELS)


def filled(n: int, levels: int) -> list[int]:
    """The number of nodes at each depth of a block with `n` leaves, the root first."""
    return [-(-n // FAN ** (levels - 1 - depth)) for depth in range(levels)]


def to_block(leaves: list[str], levels: int) -> bytes:
    """The nodes above and including `leaves` in van Emde Boas order; places without a node are zero."""
    nodes = np.zeros((sum(map(len, addresses(levels))), 32), np.uint8)
    for depth in reversed(range(levels)):
        nodes[addresses(levels)[depth][: len(leaves)]] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        leaves = [sha256("".join(leaves[at : at + FAN]).encode()).hexdigest() for at in range(0, len(leaves), FAN)]
    return nodes.tobytes()


def by_depth(nodes: bytes, n: int, levels: int) -> list[str]:
    """The digests of each depth of a block, one after the other in hexadecimal, the leaves first."""
    at = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    return [at[where[:count]].tobytes().hex() for where, count in zip(addresses(levels), filled(n, levels))][::-1]


def way_up(depths: list[str], leaf: int) -> list[tuple[int, str]]:
    """The siblings of a leaf and of each node above it in its block, each with the number of those before the node."""
    out = []
    for digests in depths[:-1]:
        first, own = 64 * (leaf - leaf % FAN), 64 * leaf
        out.append((leaf % FAN, digests[first:own] + digests[own + 64 : first + 64 * FAN]))
        leaf //= FAN
    return out


def fold(digest: str, path: list[tuple[int, str]]) -> str:
    """The root that `digest` leads to together with the siblings of `path`."""
    for before, siblings in path:
        digest = sha256((siblings[: 64 * before] + digest + siblings[64 * before :]).encode()).hexdigest()
    return digest


def leaf_digest() -> Column:
    """SHA-256 of a row's fields, each with its length in bytes before it, or `-` if null."""
    text = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text]), 256)


def leaves_of(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as tree, doc_id, leaf and copy; rows alike in source and doc_id are counted by `copy`."""
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # never null, and a null source comes first
    alike = Window.partitionBy("tree", "doc_id").orderBy("leaf")
    return docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("leaf")).withColumn("copy", F.row_number().over(alike))


def placed(rows: DataFrame, group: Column, order: list[str], purpose: str) -> DataFrame:
    """`rows` with their place from 0 in their group, as `order` has them, and the size of the group as total.

    Rows are dealt over tasks by range, so that a large group is spread; only the number of
    a group's rows in each task is summed up.
    """
    rows = stored(rows.withColumn("group", group), purpose)
    dealt = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    dealt = stored(dealt.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), purpose)
    runs = dealt.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    earlier = F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    runs = runs.select("group", "task", "first", earlier.alias("earlier"), F.sum("n").over(whole).alias("total"))
    return dealt.join(runs, ["group", "task"]).withColumn("place", F.col("at") - F.col("first") + F.col("earlier")).drop("group", "task", "at", "first", "earlier")


def grow(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Write the blocks over the leaves `nodes` (tree, total, place, digest) of all trees, and return them layer by layer."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            leaves, totals = batch.column(3).to_pylist(), batch.column(1).to_pylist()
            nodes = [to_block(x, levels_of(total)) for x, total in zip(leaves, totals)]
            columns = [*batch.columns[:3], pa.array([len(x) for x in leaves], pa.int32()), pa.array(nodes, pa.binary()), pa.array([x[:32].hex() for x in nodes])]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "total", "block", "n", "nodes", "root"])

    layers = []
    while not layers or not nodes.isEmpty():
        blocks = nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("leaves"))
        blocks.select("tree", "total", "block", "leaves.digest").mapInArrow(build, BLOCK_SCHEMA).write.parquet(f"{path}/{len(layers)}")
        layers.append(nodes.sparkSession.read.schema(BLOCK_SCHEMA).parquet(f"{path}/{len(layers)}"))
        nodes = layers[-1].where(F.col("total") > BLOCK)
        nodes = nodes.select("tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("place"), F.col("root").alias("digest"))
    return layers


def roots(layers: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    done = [layer.where(F.col("total") <= BLOCK).select("tree", "root") for layer in layers]
    return done[0] if len(done) == 1 else done[0].unionByName(roots(layers[1:]))


def leaf_paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way up from each leaf of the trees in `layers`: tree, place, path.  `above` (tree, path) leads on from their roots."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            for x in batch.to_pylist():
                depths, up = by_depth(x["nodes"], x["n"], levels_of(x["total"])), [tuple(step.values()) for step in x["path"]]
                paths = [[dict(zip(("before", "siblings"), step)) for step in way_up(depths, leaf) + up] for leaf in range(x["n"])]
                places = x["block"] * BLOCK + np.arange(x["n"])
                yield pa.RecordBatch.from_arrays([pa.array([x["tree"]] * x["n"]), pa.array(places), pa.array(paths, kind)], names=["tree", "place", "path"])

    kind = pa.list_(pa.struct([("before", pa.int32()), ("siblings", pa.string())]))
    return block_paths(layers, above).mapInArrow(descend, f"tree string, place long, path {PATH}")


def block_paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the lowest of `layers`, each with the way up from its root as path."""
    alone = layers[0].where(F.col("total") <= BLOCK).join(above, "tree")
    if len(layers) == 1:
        return alone
    further = leaf_paths(layers[1:], above).withColumnRenamed("place", "block")
    return alone.unionByName(layers[0].where(F.col("total") > BLOCK).join(further, ["tree", "block"]))


def write_manifest(docs: DataFrame, path: str) -> None:
    """Write the manifest of `docs` (doc_id, source, lang, n_chars, text) to `path`.

    Leaves ascend by doc_id in each source, sources by their UTF-8 bytes; nulls come first,
    and rows alike in both are ordered by their hash.  Other columns are ignored.  An empty
    table gives a manifest without documents.
    """
    leaves = placed(leaves_of(docs), F.col("tree"), ["doc_id", "leaf"], "leaves")
    leaves.write.parquet(f"{path}/leaves")
    trees = grow(leaves.sparkSession.read.schema(leaves.schema).parquet(f"{path}/leaves").withColumnRenamed("leaf", "digest"), f"{path}/sources")
    sources = placed(roots(trees).withColumnRenamed("tree", "source"), F.lit(""), ["source"], "sources")
    sources.write.parquet(f"{path}/roots")
    sources = sources.sparkSession.read.schema(sources.schema).parquet(f"{path}/roots")
    grow(sources.select(F.lit("").alias("tree"), "total", "place", F.col("root").alias("digest")), f"{path}/dataset")


def read_layers(spark: SparkSession, path: str) -> list[DataFrame]:
    """The layers of blocks that `grow` wrote to `path`."""
    layers = [spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/0")]
    while not layers[-1].where(F.col("total") > BLOCK).isEmpty():
        layers.append(spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/{len(layers)}"))
    return layers


def verify_documents(docs: DataFrame, path: str) -> DataFrame:
    """Check `docs`, a copy of the documents whose manifest is at `path`.

    One row per document of the manifest: doc_id, leaf, subroot (of its source) and root as
    stored, proof_sha256 over all siblings on the way up, folded_root, to which the copy's row
    leads, and verified if that is the root.  A document that the copy lacks has a null
    folded_root and isn't verified.  Rows that the manifest doesn't know are left out.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            for x in batch.to_pylist():
                depths, up, out = by_depth(x["nodes"], x["n"], levels_of(x["total"])), [tuple(step.values()) for step in x["path"]], []
                for entry in x["entries"]:
                    leaf = entry["place"] % BLOCK
                    path = way_up(depths, leaf) + up
                    proof = sha256("".join(siblings for _, siblings in path).encode()).hexdigest()
                    folded = entry["found"] and fold(entry["found"], path)
                    out.append((entry["doc_id"], depths[0][64 * leaf : 64 * leaf + 64], x["subroot"], proof, folded))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names=names)

    kinds, names = [pa.int64()] + 4 * [pa.string()], ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"]
    spark = docs.sparkSession
    dataset = read_layers(spark, f"{path}/dataset")
    root = roots(dataset).first()
    above = leaf_paths(dataset, roots(dataset).select("tree", F.array().cast(PATH).alias("path"))).select("place", "path")
    subroots = spark.read.parquet(f"{path}/roots").select("place", F.col("source").alias("tree"), F.col("root").alias("subroot"))
    above = stored(subroots.join(above, "place").drop("place"), "source-paths")
    blocks = block_paths(read_layers(spark, f"{path}/sources"), above.drop("subroot")).drop("root").join(above.drop("path"), "tree")

    known, copy = spark.read.parquet(f"{path}/leaves"), leaves_of(docs).withColumnRenamed("leaf", "found")
    same = (known["tree"] == copy["tree"]) & known["doc_id"].eqNullSafe(copy["doc_id"]) & (known["copy"] == copy["copy"])
    entries = known.join(copy, same, "left").select(known["tree"], known["doc_id"], "place", "found")
    entries = entries.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.collect_list(F.struct("place", "doc_id", "found")).alias("entries"))
    checked = entries.join(blocks, ["tree", "block"]).mapInArrow(check, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    whole = F.lit(root and root["root"])
    return checked.select("doc_id", "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == whole, F.lit(False)).alias("verified"))
