"""Typing rows that arrive as text literals.

Seed data, hand-written fixes and CSV-like drops come as quoted text.  The text
columns are cast to the declared schema with ANSI casts, so a value that is not a
valid integer, date or timestamp fails the job instead of turning into null.
Outer blanks are ignored, as a SQL cast of a quoted literal does.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def typed_from_text(text: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns of `text` to `schema`, by column name."""
    columns = []
    for field in schema.fields:
        value = F.col(field.name)
        if not isinstance(field.dataType, StringType):
            value = F.trim(value).cast(field.dataType)
        columns.append(value.alias(field.name))
    return text.select(*columns)


def inline_table(spark: SparkSession, rows: Iterable[Sequence[str | None]], schema: StructType) -> DataFrame:
    """Build a typed table from literal rows written as text."""
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    return typed_from_text(spark.createDataFrame(list(rows), text_schema), schema)


def as_text(df: DataFrame) -> DataFrame:
    """Render every column as text, the form literal rows are written in."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
