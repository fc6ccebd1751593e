"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

FEED_NAMES = (
    "purchases menu members runners customer_orders runner_orders runner_ratings dispatch_log "
    "pizza_names pizza_recipes pizza_toppings pizza_prices"
).split()


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per feed in `folder`."""
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, dict)):  # a Spark row is a tuple, and holds a struct's values like a dict
        return tuple(_norm(v, digits) for v in (value.values() if isinstance(value, dict) else value))
    if isinstance(value, tuple):
        return _norm(list(value), digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9):
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def diff(spark_rows, duck_rows, digits: int = 9):
    """Rows only in one side as (only_spark, only_duck), compared as multisets."""
    a = Counter(normalise(spark_rows, digits))
    b = Counter(normalise(duck_rows, digits))
    only_a = sorted((a - b).elements(), key=_key)
    only_b = sorted((b - a).elements(), key=_key)
    # Rows that differ only in the last digits of a fraction are the same row.
    unmatched = []
    for row in only_a:
        match = next((other for other in only_b if _close(row, other)), None)
        if match is None:
            unmatched.append(row)
        else:
            only_b.remove(match)
    return unmatched, only_b


def _close(x, y, rel: float = 1e-6) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
