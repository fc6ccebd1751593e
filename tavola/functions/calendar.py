"""Calendar buckets and elapsed times.

Timestamps are without time zone, so none of these depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tavola.functions.text import col_

MICROS_PER_MINUTE = 60_000_000


def weekday_name(ts: Column | str) -> Column:
    """Lower-case English weekday, blank-padded to 9 characters ('monday   ', 'wednesday')."""
    return F.rpad(F.lower(F.date_format(col_(ts), "EEEE")), 9, " ")


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(F.to_date(col_(ts))) + 1


def week_of_month(d: Column | str) -> Column:
    """Week of the month as text: days 1-7 give '1', days 29-31 give '5'; months merge."""
    return (F.floor((F.dayofmonth(col_(d)) - 1) / 7) + 1).cast("string")


def weeks_since(d: Column | str, anchor: str) -> Column:
    """Seven-day period counted from `anchor` (week 1 is the anchor and the six days after)."""
    return F.floor(F.datediff(col_(d), F.lit(anchor).cast("date")) / 7) + 1


def month_start(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from `start` to `end` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from `start` to `end` as a fraction."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def months_between_starts(first: Column | str, later: Column | str) -> Column:
    """Whole calendar months from the month of `first` to the month of `later`."""
    f, l_ = col_(first), col_(later)
    return ((F.year(l_) - F.year(f)) * 12 + F.month(l_) - F.month(f)).cast("int")
