"""Stored tables of one namespace, replaced atomically and appended by name.

Tables are Parquet folders under the session's warehouse, registered in the
session catalog as `<namespace>.<table>`.  A replacement is written to a fresh
version folder and only then does the catalog entry move to it, so readers see
either the old table or the new one, never a half-written mix, and a failed
job leaves the previous version readable.  Appends add files to the current
version and never rewrite what is there.  Old versions are left in place for
the owner of the warehouse to expire; the store never deletes folders.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tavola.session import warehouse_root


def _version() -> str:
    return time.strftime("v%Y%m%dT%H%M%S-") + uuid.uuid4().hex[:10]


class TableStore:
    """Tables of `namespace`, kept under `root` (the session warehouse by default)."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.root = f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _point(self, name: str, path: str) -> None:
        qualified = self.qualified(name)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.catalog.createTable(f"{self.namespace}.{name}", path=path, source="parquet")

    def _write_version(self, df: DataFrame, name: str) -> str:
        path = f"{self.root}/{name}/{_version()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Store `df` as the new content of `name` and return the stored table."""
        self._point(name, self._write_version(df, name))
        return self.table(name)

    def replace_all(self, frames: Mapping[str, DataFrame], parallelism: int = 4) -> dict[str, DataFrame]:
        """Write every frame first; move the catalog entries only when all succeeded.

        The writes are independent Spark jobs, submitted `parallelism` at a time
        so that many small results keep the cluster busy.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = {name: pool.submit(self._write_version, df, name) for name, df in frames.items()}
            paths = {name: future.result() for name, future in futures.items()}
        for name, path in paths.items():
            self._point(name, path)
        return {name: self.table(name) for name in frames}

    def create_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Create `name` with the columns of `like` and no rows, replacing any earlier table."""
        return self.replace(like.limit(0), name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append `df` to `name`, matching columns by name; creates the table when absent."""
        if not self.exists(name):
            return self.replace(df, name)
        columns = self.table(name).columns
        df.select(*columns).write.mode("append").saveAsTable(f"{self.namespace}.{name}")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.table(name)

    def location(self, name: str) -> str:
        """Folder of the current version of `name`."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]
