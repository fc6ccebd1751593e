"""Near-duplicate texts: a similarity join on word shingles as a blocked sparse product.

Rows of the matrix are distinct shingle sets, columns are shingles.  Texts with equal
sets share one row.  Two sets of Jaccard similarity `share` or more must meet in their
first columns, whatever the order of columns, so only that prefix is multiplied; frequent
shingles come last in the order, which keeps columns short.  Overlap counts of the prefix
plus the most that the rest can add must reach the overlap that the sizes call for;
the other pairs are discarded and the remaining ones are counted in full.

A large group of near copies would still fill its columns with pairs.  Sets are therefore
first compared with a few hubs, found by min-hash, and follow one of them.  Two
followers of a hub that are similar to each other are either both similar to the hub, and
then connected already, or share a shingle in which they differ from it.  So followers of
one hub meet in columns of such differences, rarest first, and not in the product.
Sets that follow no or another hub are measured against the hub as well, and the triangle
inequality rules out most of its followers for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, coded_words, keeps_only_result, stored, table
from tavola.llm.components import components

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text hashed at once; a Python worker needs about twenty times as much memory.
SLICE = 2 << 20
#: A column with more sets than this is frequent; at most this many frequent columns are sent to the tasks.
FREQUENT, MOST_FREQUENT = 48, 1_000_000
#: Sets to be compared in full are picked by broadcasting their keys up to this many, and by a shuffle beyond.
MOST_BROADCAST = 2_000_000
HUBS = 4
#: A set follows a hub from this similarity on, in percent.
FOLLOWS = 50
#: From this many followers of a hub in a column on, the column's other sets are compared with that hub.
CROWDED = 8


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of the distinct shingles of each of up to 2**16 texts, in order, and the number of each text.

    A text with fewer than `width` words, but not none, is one shingle.
    """
    codes, words, sizes = coded_words(texts)
    hashed = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    doc, first = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - (np.arange(len(codes)) - first)
    out = np.zeros(len(codes), np.uint64)
    for i in range(width):
        inside = np.arange(max(0, len(codes) - i))
        out[inside] = np.where(left[inside] > i, mixed(out[inside] + hashed[inside + i] + np.uint64(i + 1)), out[inside])
    real = (left >= width) | (left == np.repeat(sizes, sizes))
    # Text number above 48 bits of hash, so that one plain sort orders the shingles of every text.
    both = np.sort((doc[real].astype(np.uint64) << np.uint64(48)) | (out[real] >> np.uint64(16)))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return both & np.uint64((1 << 48) - 1), np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=len(sizes))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values.view(np.int64)))


def describe_sets(docs: DataFrame, share: float, width: int, frequent: np.ndarray, hubs: int = 0) -> DataFrame:
    """For each text (doc_id, text, row) its set's key and size, the columns of its prefix, and `hubs` min-hash values.

    `frequent` has frequent columns, rarest first; they come after all others.
    """
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in bounded_slices(batches, SLICE):
            grams, counts = shingles(batch.column(1), width)
            doc, some = np.repeat(np.arange(len(counts)), counts), counts > 0
            starts = (np.cumsum(counts) - counts)[some]
            keys = np.zeros(len(counts), np.uint64)
            mins = np.zeros((len(counts), hubs), np.uint64)
            if len(starts):
                keys[some] = mixed(np.add.reduceat(mixed(grams + MIX), starts) + counts[some].astype(np.uint64))
                for i in range(hubs):
                    mins[some, i] = np.minimum.reduceat(mixed(grams ^ mixed(np.full(1, i + 1, np.uint64))), starts)
            moved = np.arange(len(grams))
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                late = np.where(known[at] == grams, rank[at] + 1, 0)
                moved = np.argsort(doc * (len(known) + 1) + late, kind="stable")
            prefix = counts - np.ceil(share * counts - 1e-9).astype(np.int64) + some
            place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
            taken = moved[place < np.repeat(prefix, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(keys.view(np.int64)), pa.array(counts, pa.int32()), lists(grams[taken], prefix), lists(mins[some].ravel(), hubs * some)],
                names=["doc_id", "row", "key", "n", "prefix", "mins"],
            )

    return docs.mapInArrow(describe, "doc_id long, row long, key long, n int, prefix array<long>, mins array<long>")


def compared(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """`pairs` (a, b: keys of sets) with both whole sets, of_a and of_b, and the size of their intersection, `both`."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    one = stored(sets.join(wanted, "key", "left_semi").groupBy("key").agg(F.min("row").alias("row")), "wanted")
    one = F.broadcast(one) if one.count() <= MOST_BROADCAST else one

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, SLICE):
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(*shingles(batch.column(1), width))], names=["key", "grams"])

    grams = docs.join(one, "row").select("key", "text").mapInArrow(full, "key long, grams array<long>").dropDuplicates(["key"])
    of = lambda side: grams.select(F.col("key").alias(side), F.col("grams").alias(f"of_{side}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").withColumn("both", both)


def similar(percent: int) -> Column:
    """Whether a row of `compared` has a Jaccard similarity of `percent` or more."""
    return 100 * F.col("both") >= percent * (F.size("of_a") + F.size("of_b") - F.col("both"))


def hub_distances(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """Similarity of each hub `a` to a set `b` of `pairs`: share, linked, and in what they differ if `b` may follow `a`."""
    differ = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    share = F.col("both") / (F.size("of_a") + F.size("of_b") - F.col("both"))
    return compared(docs, sets, pairs, width).select(
        "a", "b", similar(percent).alias("linked"), share.alias("share"), F.when(similar(FOLLOWS), differ).alias("differ")
    )


def followed_hubs(near_hub: DataFrame) -> DataFrame:
    """The hub of each set that has one, and in what they differ: key, hub, differ.

    A set follows the hub that most others could follow too, so that large groups don't fall apart.
    """
    near_hub = near_hub.where("differ is not null")
    reach = near_hub.groupBy("a").agg(F.count("*").alias("reach"))
    chosen = F.max_by(F.struct(F.col("a").alias("hub"), "differ"), F.struct("reach", "share", "a"))
    return near_hub.join(reach, "a").groupBy(F.col("b").alias("key")).agg(chosen.alias("x")).select("key", "x.*")


def main_hubs(cells: DataFrame) -> DataFrame:
    """The commonest hub of each column of `cells` (column, hub), with its followers there and the number of hubs."""
    each = cells.groupBy("column", "hub").agg(F.count("*").alias("followers"))
    return each.groupBy("column").agg(F.max_by("hub", F.struct("followers", "hub")).alias("main"), F.max("followers").alias("followers"), F.count("*").alias("hubs"))


def shared_columns(sets: DataFrame) -> DataFrame:
    """The prefix columns of each set that another set has too: key, column."""
    cells = sets.select("key", F.explode("prefix").alias("column"))
    ends = cells.groupBy("column").agg(F.min("key").alias("least"), F.max("key").alias("most"))
    # Most columns have one set only.  The others are written out first, so that Spark knows how few they are.
    return cells.join(stored(ends.where("least != most").select("column"), "shared-columns"), "column", "left_semi").distinct()


@keeps_only_result
def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of near-duplicate texts in `docs` (doc_id, text): doc_id, n_shingles and component_id.

    Texts are lower-cased (A-Z) and split at white space; two are linked when the Jaccard
    similarity of their sets of `width`-word shingles is at least `percent` / 100, and
    component_id is the smallest doc_id reachable by links.  A text of fewer words is one
    shingle.  Null texts and texts without words have no shingles and no links.  One row
    per row of `docs`; repeated doc_ids with differing texts are told apart by text.
    """
    share = percent / 100
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))  # never null, and tells texts with one doc_id apart
    frequent = np.zeros(0, np.uint64)
    for _ in range(2):  # the second look finds columns that were behind frequent ones
        columns = describe_sets(docs, share, width, frequent).select("key", F.explode("prefix").alias("column")).groupBy("column").agg(F.count("*").alias("n"))
        found = columns.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "column").limit(MOST_FREQUENT).toArrow()
        new = found["column"].to_numpy()[::-1].copy().view(np.uint64)
        frequent = np.concatenate([frequent[~np.isin(frequent, new)], new])[-MOST_FREQUENT:]
    sets = stored(describe_sets(docs, share, width, frequent, HUBS), "shingle-sets")

    # Links to a hub among the sets with the same min-hash: the one whose values are met most often,
    # which of an original and its edited copies is the original.
    met = sets.where("n > 0").select("key", F.posexplode("mins").alias("i", "value")).groupBy("key", "i", "value").agg(F.count("*").alias("copies"))
    sizes = met.groupBy("i", "value").agg(F.sum("copies").alias("size"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    met = stored(met.join(sizes, ["i", "value"]), "min-hashes")
    weighed = met.join(met.groupBy("key").agg(F.sum("size").alias("weight"), F.max("copies").alias("most")), "key")
    hubs = weighed.groupBy("i", "value").agg(F.max_by("key", F.struct("weight", "most", "key")).alias("a"))
    hub_pairs = met.join(hubs, ["i", "value"]).where("a != key").select("a", F.col("key").alias("b")).distinct()
    near_hub = stored(hub_distances(docs, sets, hub_pairs, percent, width), "near-hubs")
    # Sets that missed the hub of most others in one of their columns are compared with it too.
    shared = stored(shared_columns(sets), "shared-cells")
    cells = shared.join(followed_hubs(near_hub), "key", "left").select("key", F.coalesce("hub", "key").alias("hub"), "column")
    missed = cells.join(main_hubs(cells).where(F.col("followers") >= CROWDED), "column").where("hub != main").select(F.col("main").alias("a"), F.col("key").alias("b"))
    missed = missed.distinct().join(near_hub, ["a", "b"], "left_anti")
    near_hub = near_hub.unionByName(stored(hub_distances(docs, sets, missed, percent, width), "missed-hubs"))
    hub_links = near_hub.where("linked").select("a", "b")
    groups = components(hub_links)
    nodes = sets.where("n > 0").groupBy("key").agg(F.first("n").alias("n"))
    nodes = nodes.join(groups, "key", "left").join(followed_hubs(near_hub), "key", "left").select(
        "key", "n", "differ", F.coalesce("component", "key").alias("component"), F.coalesce("hub", "key").alias("hub")
    )
    nodes = stored(nodes, "nodes")

    # The product over prefix columns.  In each, followers of its commonest hub meet the others but not each other.
    cells = shared.join(nodes.select("key", "n", "component", "hub"), "key")
    cells = cells.join(main_hubs(cells).where("hubs > 1").select("column", "main"), "column")
    # One less the similarity is a distance: two sets can't be nearer to each other than their distances from a hub differ.
    to_main = near_hub.select(F.col("a").alias("main"), F.col("b").alias("key"), "share")
    cells = cells.join(to_main, ["main", "key"], "left").withColumn("share", F.when(F.col("key") == F.col("main"), 1.0).otherwise(F.col("share")))
    cells = stored(cells, "cells")
    left = cells.where("hub != main").select("column", F.col("key").alias("x"), F.col("n").alias("nx"), F.col("component").alias("cx"), F.col("hub").alias("hx"), F.col("share").alias("sx"))
    right = cells.select("column", F.col("key").alias("y"), F.col("n").alias("ny"), F.col("component").alias("cy"), F.col("hub").alias("hy"), F.col("share").alias("sy"), (F.col("hub") == F.col("main")).alias("is_main"))
    fits = (100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny")) & (F.col("cx") != F.col("cy"))
    fits &= F.coalesce(F.abs(F.col("sx") - F.col("sy")) <= 1 - share + 1e-9, F.lit(True))
    once = F.col("is_main") | (F.col("x") < F.col("y"))
    overlap = left.join(right, "column").where(fits & once & (F.col("hx") != F.col("hy")))
    # Which of two sets is x differs from column to column, so their sizes go by key.
    size_of = lambda first: F.max(F.when((F.col("x") < F.col("y")) == F.lit(first), F.col("nx")).otherwise(F.col("ny")))
    overlap = overlap.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("met"), size_of(True).alias("na"), size_of(False).alias("nb"))
    needed = F.ceil(percent * (F.col("na") + F.col("nb")) / (100 + percent) - 1e-6)
    most_left = F.greatest(F.ceil(share * F.col("na") - 1e-9), F.ceil(share * F.col("nb") - 1e-9)) - 1
    product = overlap.where(F.col("met") + most_left >= needed).select("a", "b")

    # Followers of one hub: they differ from each other in what only one of them differs from the hub in.
    # As in the product, two that are similar meet in their first differences, and those of many followers come last.
    apart = nodes.where("differ is not null").select("hub", "key", "n", "component", F.size("differ").alias("d"), F.explode("differ").alias("column"))
    apart = apart.join(apart.groupBy("hub", "column").agg(F.count("*").alias("followers")), ["hub", "column"])
    most_apart = F.floor(F.first("n") * (100 - percent) / percent + 1e-6).cast("int")
    first = F.slice(F.array_sort(F.collect_list(F.struct("followers", "column"))), F.lit(1), most_apart + 1)
    # Shingles in which a single follower differs can't be shared, which rules out most pairs by size.
    apart = apart.groupBy("hub", "key").agg(*[F.first(c).alias(c) for c in ("n", "component", "d")], F.count_if(F.col("followers") > 1).alias("s"), first.alias("first"))
    apart = stored(apart.withColumn("column", F.explode(F.filter("first", lambda x: x["followers"] > 1)["column"])).drop("first"), "differences")
    linked = hub_links.select(F.col("a").alias("hub"), F.col("b").alias("key"))
    x, y = (side.select("hub", "column", *[F.col(c).alias(c[0] + k) for c in ("key", "n", "component", "d", "s")]) for k, side in (("x", apart.join(linked, ["hub", "key"], "left_anti")), ("y", apart)))
    least = F.col("dx") - F.col("sx") + F.col("dy") - F.col("sy") + F.abs(F.col("sx") - F.col("sy"))
    alike = lambda difference: 100 * (F.col("nx") + F.col("ny") - difference) >= percent * (F.col("nx") + F.col("ny") + difference)
    followers = x.join(y, ["hub", "column"]).where((F.col("cx") != F.col("cy")) & alike(least)).select("kx", "ky", "nx", "ny").distinct()
    of = lambda side: nodes.select(F.col("key").alias(f"k{side}"), F.col("differ").alias(f"differ_{side}"))
    difference = F.size("differ_x") + F.size("differ_y") - 2 * F.size(F.array_intersect("differ_x", "differ_y"))
    followers = followers.join(of("x"), "kx").join(of("y"), "ky").where(alike(difference)).select(F.col("kx").alias("a"), F.col("ky").alias("b"))
    more = compared(docs, sets, product, width).where(similar(percent)).select("a", "b").unionByName(followers)

    groups = components(hub_links.unionByName(more))
    placed = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first")).join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    of_key = placed.join(smallest, "component").select("key", "component_id")
    return sets.join(of_key, "key", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 85 % of their four-word shingles in common."""
    return near_duplicates(table(spark, folder, "documents"), percent=85, width=4)
