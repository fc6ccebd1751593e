"""Connected components of links between keys, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest key reachable from each key of `links` (a, b): columns key and component.

    Every round each key takes the smallest label among its neighbours, and then the label
    of that label, so that distances at least halve.  Labels are written out each round.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "key").select("key", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        jump = labels.select(F.col("key").alias("component"), F.col("component").alias("further"))
        new = stored(nearer.join(jump, "component", "left").select("key", F.least("component", "further").alias("component"), "before"), "labels")
        labels = new.select("key", "component")
        if new.where("component != before").isEmpty():
            return labels
