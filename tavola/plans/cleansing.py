"""Cleansing of the pizza order feeds.

Order lines spell a missing list three ways (null, '' and the text 'null'), and
the delivery feed carries its measures as text with unit suffixes and junk.
These functions normalise both into the tables every order query reads:
"cleaned lines" and "deliveries".  All of them are row-wise projections except
the collapse of re-sent delivery rows, which is one aggregation whose partial
(map-side) step removes copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.text import (
    null_if_in,
    parse_decimal,
    parse_int,
    parse_timestamp,
    require_parsed,
    strip_unit,
)

MEASURES = ("pickup_time", "distance", "duration")

# How each measure is read once its text is clean.
PARSERS = {"pickup_time": parse_timestamp, "distance": parse_decimal, "duration": parse_int}


def clean_customer_orders(customer_orders: DataFrame) -> DataFrame:
    """Cleaned lines: exclusions and extras become null when null, '' or 'null'; every row kept."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        null_if_in("exclusions").alias("exclusions"),
        null_if_in("extras").alias("extras"),
        "order_time",
    )


def cleaned_measure_text() -> dict[str, Column]:
    """Text cleaning of the three measures, as expressions over the raw columns.

    'null' becomes null; a distance ending in 'km' and a duration ending in
    'mins', 'minute' or 'minutes' (checked in that order) lose the unit's
    characters from both ends, so '32 minutes' gives '32 ' and '23.4 km' gives
    '23.4 '.  Matching is case-sensitive, so '25 MINUTES' stays as it is.
    """
    distance, duration = F.col("distance"), F.col("duration")
    return {
        "pickup_time": null_if_in("pickup_time", ("null",)),
        "distance": F.when(distance != "null", strip_unit(distance, "km")),
        "duration": F.when(duration != "null", strip_unit(duration, "mins", "minute", "minutes")),
    }


def clean_delivery_text(runner_orders: DataFrame, sentinels: tuple[str, ...] = ("null", "")) -> DataFrame:
    """Delivery rows with null spellings normalised and unit suffixes stripped, still as text.

    A cancellation spelt as one of `sentinels` counts as missing.
    """
    text = cleaned_measure_text()
    return runner_orders.select(
        "order_id",
        "runner_id",
        *[text[m].alias(m) for m in MEASURES],
        null_if_in("cancellation", sentinels).alias("cancellation"),
    )


def clean_delivery_types(text_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Retype text-cleaned delivery rows.

    Outer blanks are ignored.  A present value that does not parse becomes null,
    or, with `strict=True`, fails the job with the offending text.
    """
    typed = []
    for m in MEASURES:
        parsed = PARSERS[m](m)
        typed.append((require_parsed(m, parsed, m) if strict else parsed).alias(m))
    return text_rows.select("order_id", "runner_id", *typed, "cancellation")


def clean_runner_orders(runner_orders: DataFrame) -> DataFrame:
    """Deliveries: text cleaning, retyping, and one row per set of identical re-sent rows."""
    return clean_delivery_types(clean_delivery_text(runner_orders)).distinct()


def _measure_cells(runner_orders: DataFrame) -> DataFrame:
    """One row per (feed row, measure): raw text, cleaned text and whether it reads."""
    text = cleaned_measure_text()
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("column_name"),
                F.col(m).alias("raw_value"),
                text[m].alias("clean_value"),
                PARSERS[m](text[m]).isNotNull().alias("reads"),
            )
            for m in MEASURES
        ]
    )
    return runner_orders.select("order_id", F.inline(cells))


def delivery_quarantine(runner_orders: DataFrame) -> DataFrame:
    """Measures whose cleaned text is present but unreadable, with the raw text, for follow-up."""
    return (
        _measure_cells(runner_orders)
        .where(F.col("clean_value").isNotNull() & ~F.col("reads"))
        .select("order_id", "column_name", "raw_value")
    )


def delivery_feed_validation(runner_orders: DataFrame) -> DataFrame:
    """Per measure column: raw nulls, 'null' sentinels, unreadable values and readable values.

    One pass over the feed; the counts are partial per task and merged once.
    """
    raw, clean, reads = F.col("raw_value"), F.col("clean_value"), F.col("reads")
    return (
        _measure_cells(runner_orders)
        .groupBy("column_name")
        .agg(
            F.count_if(raw.isNull()).alias("null_count"),
            F.count_if(raw == "null").alias("sentinel_count"),
            F.count_if(clean.isNotNull() & ~reads).alias("bad_count"),
            F.count_if(reads).alias("ok_count"),
        )
    )


# Reference SQL (DuckDB) stating what the cleansing returns, over views named after the feeds.
CLEAN_LINES_SQL = """
SELECT order_id, customer_id, pizza_id,
       CASE WHEN exclusions IN ('null', '') THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN extras IN ('null', '') THEN NULL ELSE extras END AS extras,
       order_time
FROM customer_orders
"""

DELIVERY_TEXT_SQL = """
SELECT order_id, runner_id,
       CASE WHEN pickup_time = 'null' THEN NULL ELSE pickup_time END AS pickup_time,
       CASE WHEN distance = 'null' THEN NULL
            WHEN distance LIKE '%km' THEN trim(distance, 'km') ELSE distance END AS distance,
       CASE WHEN duration = 'null' THEN NULL
            WHEN duration LIKE '%mins' THEN trim(duration, 'mins')
            WHEN duration LIKE '%minute' THEN trim(duration, 'minute')
            WHEN duration LIKE '%minutes' THEN trim(duration, 'minutes') ELSE duration END AS duration,
       CASE WHEN cancellation IN ('null', '') THEN NULL ELSE cancellation END AS cancellation
FROM runner_orders
"""

DELIVERY_TYPES_SQL = f"""
SELECT order_id, runner_id,
       CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_cast(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
       CASE WHEN regexp_full_match(trim(distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN try_cast(trim(distance) AS DOUBLE) END AS distance,
       CASE WHEN regexp_full_match(trim(duration), '[+-]?[0-9]+')
            THEN try_cast(trim(duration) AS INTEGER) END AS duration,
       cancellation
FROM ({DELIVERY_TEXT_SQL}) t
"""

DELIVERIES_SQL = f"SELECT DISTINCT * FROM ({DELIVERY_TYPES_SQL}) d"

# Common table expressions for queries over cleaned lines and deliveries.
LINES_CTE = f"lines AS ({CLEAN_LINES_SQL})"
DELIVERIES_CTE = f"deliveries AS ({DELIVERIES_SQL})"

DELIVERY_QUARANTINE_SQL = f"""
WITH raw AS (SELECT row_number() OVER () AS rid, * FROM runner_orders),
text AS (SELECT rid, order_id,
       CASE WHEN pickup_time = 'null' THEN NULL ELSE pickup_time END AS pickup_time,
       CASE WHEN distance = 'null' THEN NULL
            WHEN distance LIKE '%km' THEN trim(distance, 'km') ELSE distance END AS distance,
       CASE WHEN duration = 'null' THEN NULL
            WHEN duration LIKE '%mins' THEN trim(duration, 'mins')
            WHEN duration LIKE '%minute' THEN trim(duration, 'minute')
            WHEN duration LIKE '%minutes' THEN trim(duration, 'minutes') ELSE duration END AS duration
       FROM raw)
SELECT t.order_id, 'pickup_time' AS column_name, r.pickup_time AS raw_value FROM text t JOIN raw r USING (rid)
WHERE t.pickup_time IS NOT NULL AND NOT coalesce(regexp_full_match(trim(t.pickup_time),
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND try_cast(trim(t.pickup_time) AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT t.order_id, 'distance', r.distance FROM text t JOIN raw r USING (rid)
WHERE t.distance IS NOT NULL AND NOT regexp_full_match(trim(t.distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT t.order_id, 'duration', r.duration FROM text t JOIN raw r USING (rid)
WHERE t.duration IS NOT NULL AND NOT coalesce(regexp_full_match(trim(t.duration), '[+-]?[0-9]+')
      AND try_cast(trim(t.duration) AS INTEGER) IS NOT NULL, false)
"""

DELIVERY_FEED_VALIDATION_SQL = f"""
WITH q AS ({DELIVERY_QUARANTINE_SQL}),
bad AS (SELECT column_name, count(*) AS n FROM q GROUP BY column_name),
cols AS (
  SELECT 'pickup_time' AS column_name, count(*) FILTER (WHERE pickup_time IS NULL) AS null_count,
         count(*) FILTER (WHERE pickup_time = 'null') AS sentinel_count, count(*) AS total FROM runner_orders
  UNION ALL
  SELECT 'distance', count(*) FILTER (WHERE distance IS NULL), count(*) FILTER (WHERE distance = 'null'), count(*)
  FROM runner_orders
  UNION ALL
  SELECT 'duration', count(*) FILTER (WHERE duration IS NULL), count(*) FILTER (WHERE duration = 'null'), count(*)
  FROM runner_orders)
SELECT c.column_name, c.null_count, c.sentinel_count, coalesce(b.n, 0) AS bad_count,
       c.total - c.null_count - c.sentinel_count - coalesce(b.n, 0) AS ok_count
FROM cols c LEFT JOIN bad b USING (column_name)
"""

CLEAN_DELIVERY_TYPES_STRICT_SQL = f"""
WITH q AS ({DELIVERY_QUARANTINE_SQL}), n AS (SELECT count(*) AS unreadable FROM q)
SELECT unreadable = 0 AS retyped, unreadable, CASE WHEN unreadable = 0 THEN (SELECT count(*) FROM runner_orders) ELSE 0 END AS stored_rows FROM n
"""
