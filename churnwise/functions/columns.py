"""Scalar column expressions shared by the operators (all JVM built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, in code point order: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000..U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` removes only spaces).

    ``btrim`` with an explicit character set is a codegen'd scan of the string
    ends, several times cheaper per row than a Unicode regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(UNICODE_WHITE_SPACE))


def is_blank_id(c: Column | str) -> Column:
    """True when an id is null or empty once stripped."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (strip_ws(col) == F.lit(""))


def instant_from_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC instant; exact for negative and sub-second values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(col)


def instant_from_us(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(col)


def utc_date_from_ms(c: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(col / F.lit(MS_PER_DAY)).cast("int"))


def whole_periods(delta: Column, unit: int) -> Column:
    """Whole periods of ``unit`` in a non-negative integer difference (floor division)."""
    return F.floor(delta / F.lit(unit)).cast("long")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def flag(cond: Column) -> Column:
    """A boolean condition as 0/1, null counting as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def round_half_away(c: Column, digits: int) -> Column:
    """Decimal rounding, half away from zero (``round`` on doubles is HALF_UP)."""
    return F.round(c, digits)


def monday_of(ts: Column) -> Column:
    """The Monday (UTC date) starting the week of a timestamp."""
    return F.date_trunc("week", ts).cast("date")
