"""Loading files that land in a folder, each exactly once.

The loader is a Structured Streaming query over the landing folder with the
available-now trigger: it takes the files not yet recorded in its checkpoint
(one per micro-batch when asked), cleans them with the caller's function and
appends them to a Parquet table through the file sink, whose commit log makes
each batch's files visible exactly once.  Stopping it at any point and running
it again resumes after the last committed file; a file offered twice under the
same name is not read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tavola import schemas
from tavola.streaming.io import run_until_drained


class LandingLoader:
    """Appends each new file of feed `feed` in `landing` to the table folder `table`."""

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        landing: str,
        table: str,
        checkpoint: str,
        clean: Callable[[DataFrame], DataFrame],
        files_per_batch: int = 1,
    ):
        self.spark = spark
        self.feed = feed
        self.landing = landing
        self.table = table
        self.checkpoint = checkpoint
        self.clean = clean
        self.files_per_batch = files_per_batch

    def run(self) -> None:
        """Load every file that has arrived and is not yet recorded, then stop."""
        source = (
            self.spark.readStream.schema(schemas.FEEDS[self.feed])
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.landing)
        )
        query = (
            self.clean(source)
            .writeStream.format("parquet")
            .option("path", self.table)
            .option("checkpointLocation", self.checkpoint)
            .queryName(f"load_{self.feed}")
            .trigger(availableNow=True)
            .start()
        )
        run_until_drained(query)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table)
