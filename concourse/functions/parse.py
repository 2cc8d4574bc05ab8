"""Strict text conversions as JVM-side column expressions.

Raw text converts only when it has exactly the declared shape; nothing is rounded,
trimmed or guessed. A non-NULL value that does not convert becomes NULL, and the
``*_fails`` companions tell such a failure apart from a NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from concourse.sources.schemas import INT_MAX, INT_MIN

DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' (midnight) naming a real date and time.

    One pattern check fixes the shape; the fields then sit at fixed positions and
    are assembled with ``try_make_timestamp_ntz``, so impossible dates such as
    2026-04-31 give NULL and no time zone is involved.
    """
    c = _col(c)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    has_clock = F.length(c) == 19
    clock = [F.when(has_clock, field(start, 2)).otherwise(F.lit(0)) for start in (12, 15, 18)]
    return F.when(c.rlike(DATETIME_PATTERN),
                  F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), *clock))


def strict_timestamp_fails(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & strict_timestamp(c).isNull()


def _without_leading_zeros(digits: Column) -> Column:
    """Digit text without leading zeros ('0' when it is all zeros)."""
    trimmed = F.ltrim(digits, F.lit("0"))
    return F.when(trimmed == "", F.lit("0")).otherwise(trimmed)


def digits_to_int(c: Column | str) -> Column:
    """Only ASCII digits (leading zeros allowed), at most 2147483647, as int."""
    c = _col(c)
    significant = _without_leading_zeros(c)
    as_long = F.when(c.rlike(DIGITS_PATTERN) & (F.length(significant) <= 10),
                     significant.cast("long"))
    return F.when(as_long <= INT_MAX, as_long.cast("int"))


def digits_to_int_fails(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & digits_to_int(c).isNull()


def signed_int(c: Column | str) -> Column:
    """An optional minus sign and ASCII digits within int range, as int; no spaces."""
    c = _col(c)
    sign = F.when(c.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = _without_leading_zeros(F.regexp_replace(c, r"^-", ""))
    as_long = F.when(c.rlike(SIGNED_DIGITS_PATTERN) & (F.length(digits) <= 10),
                     digits.cast("long") * sign)
    return F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))


def signed_int_fails(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & signed_int(c).isNull()


def outside_int(c: Column | str) -> Column:
    """True for an integer value outside the 32-bit range; NULL never is."""
    c = _col(c)
    return F.coalesce(~c.between(INT_MIN, INT_MAX), F.lit(False))


def too_long(c: Column | str, limit: int) -> Column:
    """More characters (not bytes) than ``limit``; NULL never is."""
    return F.coalesce(F.char_length(_col(c)) > limit, F.lit(False))
