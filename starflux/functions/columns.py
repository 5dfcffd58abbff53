"""Column expressions used throughout the library.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values (infinities included) pass through."""
    return F.when(~F.isnan(c), c)


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space: blanks, tabs and line breaks.

    Plain ``trim`` removes only blanks.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_long(c: Column) -> Column:
    """Parse trimmed text as a base-10 integer with an optional sign.

    Leading zeros are allowed; decimals, prefixes, letters, empty text and
    values outside 64 bits give null.
    """
    t = trim_ws(c)
    unsigned = F.regexp_replace(t, r"^\+", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), unsigned.try_cast("bigint"))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(c, digits)


def lerp(lo_val: Column, hi_val: Column, t: Column) -> Column:
    """Linear interpolation in the numerically stable two-sided form."""
    diff = hi_val - lo_val
    return F.when(t >= 0.5, hi_val - diff * (1.0 - t)).otherwise(lo_val + diff * t)


def fmt_or(c: Column, pattern: str, missing: str, zero_is_missing: bool = True) -> Column:
    """``format_string(pattern, c)``, or ``missing`` when c is null (or 0)."""
    bad = c.isNull() | F.isnan(c.cast("double"))
    if zero_is_missing:
        bad = bad | (c == 0)
    return F.when(bad, F.lit(missing)).otherwise(F.format_string(pattern, c))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
