"""Top ties per group, first row by an ordering, and top-k.

The patterns avoid moving whole raw groups into one task: callers aggregate
first (the partial step runs before the shuffle), and these operate on the
aggregated rows, whose groups are bounded by the number of distinct values
being ranked.  Picking one row per key is an aggregate over a struct, which is
also computed partially before the shuffle, so a hot key costs no more than a
cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_top_ties(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first within their partition under `order`; rows tied for first all stay."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.dense_rank().over(w)).where("_rank = 1").drop("_rank")


def keep_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose `value` equals the maximum of their group, found by joining to the group maxima.

    Keys are compared null-safely, so a null key is a group like any other.
    """
    maxima = df.groupBy(*keys).agg(F.max(value).alias("_max"))
    left, right = df.alias("_l"), maxima.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    cond.append(F.col(f"_l.{value}") == F.col("_r._max"))
    return left.join(right, cond).select("_l.*")


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: the `columns` of the row that sorts first under `order`.

    `order` holds ascending sort keys (negate numbers for descending order).
    Computed as the minimum of a struct, an aggregate that Spark evaluates
    partially on each task before shuffling, so hot keys stay cheap.
    """
    sort_keys = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    payload = [F.col(c).alias(c) for c in columns]
    best = F.min(F.struct(*sort_keys, *payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first `k` rows under `order` (a total order: include a tie-break)."""
    return df.orderBy(*order).limit(k)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small, already limited frame 1, 2, ... in `order`."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
