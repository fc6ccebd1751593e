"""Stream sources, sink locations and exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tavola import schemas
from tavola.session import checkpoint_root, warehouse_root
from tavola.sources.keyed import source_tag

BATCH = "_batch"
#: Streaming state in RocksDB, on the executors' disks, with a fixed share of memory for all of an executor's partitions.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def feed_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed `name` under `root` with its declared schema.

    A feed stored as a folder of files is streamed as that folder; a feed stored
    as one file is streamed from its parent folder filtered to that file name.
    """
    reader = spark.readStream.schema(schemas.FEEDS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def folder_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder of files of feed `name`, oldest first."""
    reader = spark.readStream.schema(schemas.FEEDS[name]).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class StreamPaths:
    """Where one streaming job keeps its checkpoints and output folders.

    A checkpoint belongs to one source: when `source` is given, the folders
    carry a short fingerprint of it, so the same job over another feed folder
    starts its own checkpoint instead of mixing the two feeds.
    """

    def __init__(self, spark: SparkSession, namespace: str, job: str, source: str | None = None):
        self.tag = source_tag(source) if source else ""
        if self.tag:
            job = f"{job}-{self.tag}"
        self.checkpoints = f"{checkpoint_root(spark).rstrip('/')}/streams/{namespace}/{job}"
        self.outputs = f"{warehouse_root(spark).rstrip('/')}/{namespace}.db/streams/{job}"

    def checkpoint(self, query: str) -> str:
        return f"{self.checkpoints}/{query}"

    def output(self, table: str) -> str:
        return f"{self.outputs}/{table}"

    def table(self, name: str) -> str:
        """Catalog name for a table kept by this job (tagged with the source fingerprint)."""
        return f"{name}_{self.tag}" if self.tag else name


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries first started inside keep their state on disk; one that goes on keeps it where it was."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; raise its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to its own sub-folder, replacing it when the batch is replayed."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str | StructType | None = None, before: int | None = None) -> DataFrame:
    """Rows written by `write_batch` (optionally only batches before `before`), without the batch column."""
    if not _is_directory(spark, folder):
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", folder).parquet(folder)
    if before is not None:
        df = df.where(df[BATCH] < before)
    return df.drop(BATCH)


def read_partitioned(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """A partitioned Parquet folder, or an empty frame of `schema` before anything is written."""
    if not _is_directory(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def match_streams(
    left: DataFrame, right: DataFrame, match: Callable[[DataFrame, DataFrame], DataFrame], paths: StreamPaths, name: str
) -> DataFrame:
    """What `match` makes of the rows of two streams, whichever arrives first.

    `match` is an inner join of two tables.  Rows that have arrived are kept in files,
    and each batch joins its new rows to them, so rows that wait for the other stream
    take disk instead of the executors' memory.  A replayed batch writes the same
    folders again.  Batches are joined apart: `match` may sum up rows only if its
    caller sums up the result once more.
    """
    spark, sides = left.sparkSession, {"left": left, "right": right}
    folders = {side: paths.output(f"{name}_{side}") for side in sides}
    both = left.select(F.struct("*").alias("left")).unionByName(right.select(F.struct("*").alias("right")), allowMissingColumns=True)

    def arrived(side: str, when) -> DataFrame:
        schema = StructType([*sides[side].schema, StructField(BATCH, IntegerType())])
        return read_partitioned(spark, folders[side], schema).where(when).drop(BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        for side in sides:
            write_batch(batch.where(F.col(side).isNotNull()).select(f"{side}.*"), folders[side], batch_id)
        new, earlier = F.col(BATCH) == batch_id, F.col(BATCH) < batch_id
        found = match(arrived("left", new), arrived("right", new | earlier))
        if batch_id:
            found = found.unionByName(match(arrived("left", earlier), arrived("right", new)))
        write_batch(found, paths.output(name), batch_id)

    query = (
        both.writeStream.foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint(name))
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    return read_batches(spark, paths.output(name), match(*(spark.createDataFrame([], x.schema) for x in sides.values())).schema)
