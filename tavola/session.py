"""Spark session defaults for running the jobs.

The settings are the ones the jobs are planned for: adaptive execution (runtime
re-planning, partition coalescing and skew-join splitting), the Spark UI off for
batch runs, and a fixed session time zone so that timestamp text is read the same
way everywhere.  On a cluster these normally come from the cluster's own config;
`build_session` is for local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tavola", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults, overridden by `conf`."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: the session's `spark.checkpoint.dir`.

    When the session names none (local runs and tests), a folder inside the
    session's warehouse is registered as the checkpoint directory, so that
    lineage cuts and stream progress live next to the stored tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark).rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir")
