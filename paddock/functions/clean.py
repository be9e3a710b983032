"""Cleaning masks.  Inside the jobs SQL NULL is the only form of "missing".

Raw tables mark a missing value in several ways: NULL, NaN, the logger
sentinel ``-9999``, VWC of exactly 0 (probe not reading), VWC outside
0-100 %, and text that is not a number.  Each job applies the masks its
definition calls for; these helpers keep each mask a single expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = -9999.0

# A decimal number in plain or exponent form, after trimming blanks.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar timestamp: date, 'T' or one blank, time, optional fraction, optional 'Z'.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_measure(c: Column | str) -> Column:
    """NaN and the ``-9999`` sentinel become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c != F.lit(SENTINEL)), c)


def nonzero(c: Column | str) -> Column:
    """NULL, NaN and exactly 0 become NULL (a VWC of 0 means the probe is not reading)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c != F.lit(0.0)), c)


def in_percent_range(c: Column | str) -> Column:
    """NaN and values outside 0-100 become NULL; both bounds are valid."""
    c = _col(c)
    return F.when(~F.isnan(c) & c.between(0.0, 100.0), c)


def finite(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def decimal_text(c: Column | str) -> Column:
    """Parse text holding a decimal number; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))


def unreadable_text(c: Column | str) -> Column:
    """True for text that is non-empty after trimming, not ``NA`` and not a number."""
    t = F.trim(_col(c))
    return (t != F.lit("")) & (t != F.lit("NA")) & ~t.rlike(DECIMAL_TEXT_PATTERN)


def time_text_ntz(c: Column | str) -> Column:
    """Parse a logger time text as written (no zone shift) to ``timestamp_ntz``.

    Accepts ``YYYY-MM-DD`` then ``T`` or one blank, ``HH:MM:SS``, optional
    fraction and optional ``Z``; the ``Z`` is dropped.  Text of another form,
    or an impossible date or time, gives NULL.
    """
    t = F.trim(_col(c))
    body = F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " ")
    return F.when(t.rlike(TIME_TEXT_PATTERN), body.try_cast("timestamp_ntz"))


def time_text_utc(c: Column | str) -> Column:
    """Parse a logger time text as a UTC instant (``TimestampType``); other forms give NULL."""
    t = F.trim(_col(c))
    body = F.regexp_replace(F.regexp_replace(t, "Z$", ""), " ", "T")
    return F.when(t.rlike(TIME_TEXT_PATTERN), F.concat(body, F.lit("Z")).try_cast("timestamp"))


def bad_time_text(c: Column | str) -> Column:
    """True when the trimmed text is non-empty and not a valid timestamp."""
    t = F.trim(_col(c))
    return (t != F.lit("")) & time_text_ntz(c).isNull()


def round2_half_even(c: Column | str) -> Column:
    """Round to 2 decimals with halves to even, as ``rint(x * 100) / 100``."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def python_round2(x: float) -> float:
    """Round a coordinate target to 2 decimals (halves to even, like Python)."""
    return round(float(x), 2)
