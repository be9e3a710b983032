"""Events in time: readings grouped by the pause between them, and lookups of readings around a moment or span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND


def group_by_pause(rows: DataFrame, keys: list[str], ts: str, pause_seconds: int, totals: dict[str, Column],
                   start: str = "event_start", end: str = "event_end") -> DataFrame:
    """Maximal runs of rows per key, each row at most ``pause_seconds`` after the one before.

    Returns the keys, the first and last time of each run, and the aggregates ``totals``.
    """
    session = F.session_window(ts, f"{int(pause_seconds)} seconds")
    return rows.where(F.col(ts).isNotNull()).groupBy(*keys, session.alias("_session")).agg(
        F.min(ts).alias(start), F.max(ts).alias(end), *[c.alias(name) for name, c in totals.items()]).drop("_session")


def join_in_span(spans: DataFrame, readings: DataFrame, keys: list[str], start: Column, end: Column,
                 ts: str = "ts") -> DataFrame:
    """Join each span with the readings of its keys from ``start`` to ``end``, both inclusive.

    Both sides meet by key and day, so a key with many readings is spread over its days and no reading is
    compared with spans of other days.
    """
    day = lambda instant: F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int")
    by_day = spans.withColumns({"_from": start, "_to": end}).withColumn("_day", F.explode(F.sequence(day("_from"), day("_to"))))
    return by_day.join(readings.withColumn("_day", day(F.col(ts))), [*keys, "_day"]).where(
        F.col(ts).between(F.col("_from"), F.col("_to"))).drop("_day", "_from", "_to")


def with_latest(rows: DataFrame, series: DataFrame, keys: list[str], latest: dict[str, int], sums: dict[str, int],
                ts: str = "ts") -> DataFrame:
    """Add to each row what another series of its keys says at that moment.

    ``latest`` names columns of ``series`` whose last known value counts if it is at most so many seconds
    old.  ``sums`` names columns to add up over the last so many seconds (at most a day): a value counts from
    its own time until just before it is that old, and the sum is NULL if no value counts.  Sums are exact
    to ten decimals.  ``series`` has at most one row per key and time; rows without a time get NULLs.

    Rows and series are merged in time order per key and day.  A reading of the series also goes to the next
    day, and a summed value is taken off again when it is too old, so no row looks back over a range of rows.
    """
    micros = F.unix_micros(ts)
    day = lambda at: F.floor(at / F.lit(MICROS_PER_DAY)).cast("int")
    exact = {c: F.when(~F.isnan(c) & (F.abs(c) < 1e15), F.col(c)).cast("decimal(28,10)") for c in sums}
    known = series.select(*keys, micros.alias("_at"), F.explode(F.array(day(micros), day(micros) + 1)).alias("_day"),
                          *[F.when(F.col(c).isNotNull(), F.struct(micros.alias("at"), F.col(c).alias("v"))).alias(f"_{c}") for c in latest],
                          *[exact[c].alias(f"_sum_{c}") for c in sums], *[F.when(exact[c].isNotNull(), 1).alias(f"_n_{c}") for c in sums])
    parts = [known]
    for c, seconds in sums.items():
        gone = micros + F.lit(int(seconds) * MICROS_PER_SECOND)
        # Taken off on the days on which it was added.
        parts.append(series.where(exact[c].isNotNull()).select(
            *keys, gone.alias("_at"), day(gone).alias("_day"), (-exact[c]).cast("decimal(28,10)").alias(f"_sum_{c}"), F.lit(-1).alias(f"_n_{c}")))
    parts.append(rows.select(*keys, micros.alias("_at"), day(micros).alias("_day"), F.struct(*rows.columns).alias("_row")))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_day").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumns(
        {f"_{c}": F.last(f"_{c}", ignorenulls=True).over(so_far) for c in latest}
        | {f"_sum_{c}": F.sum(f"_sum_{c}").over(so_far) for c in sums} | {f"_n_{c}": F.sum(f"_n_{c}").over(so_far) for c in sums})
    fresh = {c: F.when(F.col("_at") - F.col(f"_{c}.at") <= F.lit(int(s) * MICROS_PER_SECOND), F.col(f"_{c}.v")) for c, s in latest.items()}
    total = {c: F.when(F.col(f"_n_{c}") > 0, F.col(f"_sum_{c}").cast("double")) for c in sums}
    return found.where("_row IS NOT NULL").select("_row.*", *[v.alias(c) for c, v in (fresh | total).items()])
