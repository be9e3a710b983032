"""Time keys derived from UTC instants, independent of the session zone.

Readings carry ``TimestampType`` instants.  ``to_date(ts)`` would render them
in ``spark.sql.session.timeZone``, which the caller owns, so every day and
bin here is computed from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of an instant in time zone ``tz``.

    ``tz`` is an IANA zone name given as a string literal (``"Australia/Sydney"``)
    or a Column holding one zone name per row.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, daylight saving included, so its epoch value is the local wall
    clock; flooring it to whole days gives the local date.
    """
    zone = F.lit(tz) if isinstance(tz, str) else tz
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return F.date_from_unix_date(
        F.floor(F.unix_micros(shifted) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def floor_to_step(ts: Column | str, step_seconds: int) -> Column:
    """Start of the ``step_seconds`` bin holding ``ts``, counted from 1970-01-01T00:00Z."""
    step = int(step_seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def parse_step(step: str | int) -> int:
    """Bin width in seconds from ``"10 minutes"``, ``"1 hour"``, ``"24 hours"`` or seconds."""
    if isinstance(step, int):
        return step
    amount, unit = step.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale
