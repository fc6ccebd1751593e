"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import checkpoint_root

#: Characters between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: New folders of the innermost running `keeps_only_result` operator.
NAMED: ContextVar[list[str] | None] = ContextVar("named", default=None)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint folder that the driver and all executors share."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid4().hex}"
    if (named := NAMED.get()) is not None:
        named.append(path)
    return path


#: Write options for tables whose rows take megabytes.  Parquet holds 100 rows before it looks at their size, and its
#: reader decodes the rows of a group together; with these a task holds about 16 MB, however many rows it has.
LARGE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 16 << 20}


def stored(df: DataFrame, purpose: str, **options: int) -> DataFrame:
    """Write `df` to the shared folder and read it back, so that later steps never recompute it."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """An operator on a DataFrame whose result is stored, and whose other files go as soon as they aren't needed.

    Tables that it stored on the way are removed at its end, and the shuffle files of each query after that query.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        spark, named = docs.sparkSession, []
        token = NAMED.set(named)
        try:
            with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
                try:
                    result = operator(docs, *args, **options)
                finally:
                    NAMED.reset(token)
                return stored(result, operator.__name__.replace("_", "-"))
        finally:
            for path in named:
                folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return run


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries run inside have the session setting `name` at `value`."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def arrow_batches(spark: SparkSession, size: int):
    """Queries run inside send rows to Python in batches of about `size` bytes; for tables with large rows."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def lower_ascii(text):
    """Column `text` with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bounded_slices(batches: Iterator[pa.RecordBatch], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds one row, or at most about `limit` bytes and 2**15 rows."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = min(1 << 15, max(1, int(batch.num_rows * limit / max(limit, batch.nbytes))))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def byte_table(separators: bytes) -> bytes:
    """A translation table that lower-cases A-Z and turns each of `separators` into a blank."""
    capitals = bytes(range(65, 91))
    return bytes.maketrans(capitals + separators, capitals.lower() + b" " * len(separators))


#: Words end at white space only.
BLANK_TABLE = byte_table(BLANKS.encode())


def utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts together and where each text begins, and the last ends; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    if not len(texts):
        return b"", np.zeros(1, np.int32)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32, count=len(texts) + 1, offset=4 * texts.offset)
    return bytes(memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]]), ends - ends[0]


def coded_words(texts: pa.Array, table: bytes = BLANK_TABLE) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The blank-separated words of all texts after translation of their UTF-8 bytes by `table`.

    Returns each word's index into the distinct words, the distinct words, and the number
    of words of each text.  Null counts as empty.
    """
    body, ends = utf8(texts)
    texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.tobytes()), pa.py_buffer(body.translate(table)))
    split = pc.split_pattern(texts, " ")
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    blank = pc.index(coded.dictionary, "").as_py()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    if blank >= 0:
        real = codes != blank
        codes, bounds = codes[real], np.concatenate([[0], np.cumsum(real)])[bounds]
    return codes, coded.dictionary, np.diff(bounds)


def strings(values: pa.Array) -> list[str]:
    """An Arrow string column as a list; faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()
