"""Runs of consecutive calendar days (gaps and islands).

Both operators first reduce their input to distinct ``(key, date)`` rows, so
the windows below run over day-sized series per key, however many readings
a key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_runs(days: DataFrame, key: str, date_col: str = "date",
                         start: str = "start_date", end: str = "end_date",
                         count: str = "n_days") -> DataFrame:
    """Maximal runs of consecutive dates per key: ``key, start, end, count``.

    Dates are de-duplicated first; a date minus its rank within the key is
    constant along a run of consecutive dates, which identifies the run.
    """
    distinct = days.select(key, date_col).distinct()
    w = Window.partitionBy(key).orderBy(date_col)
    tagged = distinct.withColumn(
        "_run", F.date_sub(F.col(date_col), F.row_number().over(w).cast("int"))
    )
    return (
        tagged.groupBy(key, "_run")
        .agg(F.min(date_col).alias(start), F.max(date_col).alias(end), F.count(F.lit(1)).alias(count))
        .drop("_run")
    )


def silent_day_runs(days: DataFrame, key: str, date_col: str = "date",
                    start: str = "gap_start", end: str = "gap_end",
                    count: str = "n_days") -> DataFrame:
    """Maximal runs of dates without rows inside each key's first-to-last date window."""
    distinct = days.select(key, date_col).distinct()
    w = Window.partitionBy(key).orderBy(date_col)
    prev = F.lag(date_col).over(w)
    gaps = distinct.withColumn("_prev", prev).where(F.date_diff(F.col(date_col), F.col("_prev")) > 1)
    return gaps.select(
        key,
        F.date_add("_prev", 1).alias(start),
        F.date_sub(F.col(date_col), 1).alias(end),
        (F.date_diff(F.col(date_col), F.col("_prev")) - 1).cast("long").alias(count),
    )
