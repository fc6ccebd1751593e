"""Null spellings, unit suffixes and number parsing for text feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms that the feeds use for "no value".
NULL_SPELLINGS = ("null", "")

# Whole-string patterns of the values the feeds are meant to carry.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_in(c: Column | str, spellings=NULL_SPELLINGS) -> Column:
    """Null when the text is exactly one of `spellings` (case-sensitive, untrimmed)."""
    c = col_(c)
    return F.when(~c.isin(*spellings), c)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every leading and trailing character found in the set `chars`."""
    return F.btrim(col_(c), F.lit(chars))


def strip_unit(c: Column | str, *units: str) -> Column:
    """Strip the characters of the first unit the text ends with; other text unchanged.

    The strip takes the unit as a set of characters, so '23.4 km' gives '23.4 '
    and the inner blank stays.
    """
    c = col_(c)
    out = None
    for unit in units:
        out = (F.when if out is None else out.when)(c.endswith(unit), strip_chars(c, unit))
    return out.otherwise(c)


def parse_int(c: Column | str) -> Column:
    """Integer in the text, outer blanks ignored; null for anything else."""
    t = F.trim(col_(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    t = F.trim(col_(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal number in the text as a double; null for anything else ('NaN' included)."""
    t = F.trim(col_(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a timestamp without time zone; null for anything else."""
    t = F.trim(col_(c))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def unparsable(raw: Column | str, parsed: Column) -> Column:
    """True where a value is present but did not parse."""
    return col_(raw).isNotNull() & parsed.isNull()


def require_parsed(raw: Column | str, parsed: Column, what: str) -> Column:
    """`parsed`, failing the query on any present value that did not parse."""
    return F.when(unparsable(raw, parsed), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), col_(raw)))).otherwise(
        parsed
    )


def list_elements(c: Column | str) -> Column:
    """Comma-separated text as an array of its elements, outer blanks removed and empty ones dropped."""
    return F.filter(F.transform(F.split(col_(c), ","), lambda e: F.trim(e)), lambda e: e != "")


def id_list(c: Column | str) -> Column:
    """Comma-separated ids as an array of ints in list order, repeats kept, non-integers skipped.

    A null text gives a null array, which explodes to no rows.
    """
    ints = F.transform(F.split(col_(c), ","), lambda e: parse_int(e))
    return F.filter(ints, lambda x: x.isNotNull())


def id_at(c: Column | str, position: int) -> Column:
    """The integer id in field `position` (1-based) of a comma list; null if absent or not an integer."""
    return parse_int(F.split_part(col_(c), F.lit(","), F.lit(position)))
