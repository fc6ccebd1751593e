"""Reading the raw feeds with their declared schemas.

Each feed is one Parquet dataset per table under a root folder.  Reading with
the declared schema (instead of inferring one) keeps the column types fixed no
matter what a file says, and lets Parquet prune columns and push filters into
the scan.  `strict=True` first compares the files' own schema with the declared
one and rejects a feed whose columns cannot be read as declared, instead of
letting a cast coerce them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tavola import schemas


# Reference SQL (DuckDB): the order-line feed exactly as stored.
ORDER_LINES_SCAN_SQL = "SELECT * FROM customer_orders"


class SchemaMismatch(ValueError):
    """A feed's files do not carry the declared column types."""


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, name: str = "feed") -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name}: {found[field.name].simpleString()} is not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name} cannot be read as declared: " + "; ".join(problems))


def read_feed(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read feed `name` under `root` with its declared schema."""
    declared = schemas.FEEDS[name]
    path = feed_path(root, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Feeds:
    """The feeds under one root folder, plus the cleaned tables derived from them.

    Properties build lazy DataFrames once per instance, so a job that uses the
    cleaned order lines in several places shares one plan for them.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self.spark = spark
        self.root = root
        self.strict = strict

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name, self.strict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.FEEDS:
            frame = self.read(name)
            self.__dict__[name] = frame
            return frame
        raise AttributeError(name)

    @cached_property
    def lines(self) -> DataFrame:
        """Cleaned pizza order lines."""
        from tavola.plans.cleansing import clean_customer_orders

        return clean_customer_orders(self.customer_orders)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Cleaned delivery rows, re-sent copies collapsed."""
        from tavola.plans.cleansing import clean_runner_orders

        return clean_runner_orders(self.runner_orders)
