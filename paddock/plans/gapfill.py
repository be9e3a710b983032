"""Daily probe values from the current export, gaps filled from an older export.

The current export defines each probe's window (first to last reporting
day).  Both exports are reduced to daily means per probe first; a date spine
per probe is exploded from the window and the two daily tables are
left-joined onto it on ``(sensor, date)``.  Each variable takes the current
mean, else the archive mean, and flags record what was filled.  Archive
days outside the window and archive-only probes are dropped by design.

All joins here are between day-sized tables keyed by ``(sensor, date)``;
the raw readings only ever pass through partial aggregates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.clean import decimal_text, nan_to_null, nonzero, unreadable_text
from paddock.functions.time import local_date, utc_date
from paddock.operators.reshape import to_long
from paddock.sources.tables import Tables

VARIABLES = ("vwc1", "vwc2", "lux")

# Labels of the long-form filled values.
VALUE_LABELS = {"VWC1": "vwc1", "VWC2": "vwc2", "LUX": "lux"}

GAP_FILLED_COLUMNS = [
    "sensor", "date", "vwc1", "vwc2", "lux",
    "vwc1_current", "vwc2_current", "lux_current",
    "vwc1_archive", "vwc2_archive", "lux_archive",
    "filled_day_from_archive", "filled_vwc1_from_archive",
    "filled_vwc2_from_archive", "filled_lux_from_archive",
]

FILLED_LUX_COLUMNS = [
    "sensor", "date", "lux", "lux_current", "lux_archive",
    "filled_lux_from_archive", "filled_day_from_archive",
]


def _day(tz: str | None):
    return utc_date("ts") if tz is None else local_date("ts", tz)


def current_daily_means(readings: DataFrame, tz: str | None = None) -> DataFrame:
    """Daily means per probe and day (UTC, or the zone ``tz``): VWC skips NULL, NaN and 0; lux skips NULL and NaN."""
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy("sensor", _day(tz).alias("date"))
        .agg(
            F.avg(nonzero("vwc1")).alias("vwc1"),
            F.avg(nonzero("vwc2")).alias("vwc2"),
            F.avg(nan_to_null("lux")).alias("lux"),
        )
    )


def archive_daily_means(archive: DataFrame, with_counts: bool = True, tz: str | None = None) -> DataFrame:
    """Daily means of the text-valued older export, with rows and unreadable texts counted.

    A VWC text is a value only if, trimmed, it is a decimal number; 0 is missing.
    Days are UTC unless ``tz`` names a zone.
    """
    aggs = [
        F.avg(nonzero(decimal_text("vwc1_text"))).alias("vwc1"),
        F.avg(nonzero(decimal_text("vwc2_text"))).alias("vwc2"),
        F.avg(nan_to_null("lux")).alias("lux"),
    ]
    if with_counts:
        aggs += [
            F.count(F.lit(1)).alias("n_rows"),
            (F.count_if(unreadable_text("vwc1_text")) + F.count_if(unreadable_text("vwc2_text")))
            .alias("n_unreadable"),
        ]
    return (
        archive.where(F.col("ts").isNotNull())
        .groupBy("sensor", _day(tz).alias("date"))
        .agg(*aggs)
    )


def select_sensors(df: DataFrame, sensors: list[str]) -> DataFrame:
    """Restrict a probe table to the given probe ids (compared exactly)."""
    return df.where(F.col("sensor").isin(list(sensors)))


def coverage_window(readings: DataFrame) -> DataFrame:
    """Per probe: first and last UTC day with any row, the window's length and the days with rows."""
    days = readings.where(F.col("ts").isNotNull()).select("sensor", utc_date("ts").alias("date"))
    return days.groupBy("sensor").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count_distinct("date").alias("n_days_with_rows"),
    ).select(
        "sensor", "start_date", "end_date",
        (F.date_diff("end_date", "start_date") + 1).cast("long").alias("n_days"),
        "n_days_with_rows",
    )


def date_spine(windows: DataFrame, key: str = "sensor", start: str = "start_date",
               end: str = "end_date") -> DataFrame:
    """One row per key and day from ``start`` to ``end`` inclusive."""
    return windows.select(key, F.explode(F.sequence(F.col(start), F.col(end))).alias("date"))


def fill_from_archive(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Join current and archive daily means onto the current export's spine, fill and flag."""
    windows = current.groupBy("sensor").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    cur = current.select("sensor", "date", *[F.col(v).alias(f"{v}_current") for v in VARIABLES])
    arc = archive.select("sensor", "date", *[F.col(v).alias(f"{v}_archive") for v in VARIABLES])
    joined = (
        date_spine(windows)
        .join(cur, ["sensor", "date"], "left")
        .join(arc, ["sensor", "date"], "left")
    )
    return fill_flags(joined)


def fill_flags(joined: DataFrame) -> DataFrame:
    """From ``*_current`` and ``*_archive`` daily means: filled values and what was filled."""
    all_current_missing = F.col("vwc1_current").isNull() & F.col("vwc2_current").isNull() & F.col("lux_current").isNull()
    any_archive = F.col("vwc1_archive").isNotNull() | F.col("vwc2_archive").isNotNull() | F.col("lux_archive").isNotNull()
    cols = {v: F.coalesce(f"{v}_current", f"{v}_archive") for v in VARIABLES}
    cols["filled_day_from_archive"] = all_current_missing & any_archive
    for v in VARIABLES:
        cols[f"filled_{v}_from_archive"] = F.col(f"{v}_current").isNull() & F.col(f"{v}_archive").isNotNull()
    return joined.withColumns(cols).select(*GAP_FILLED_COLUMNS)


def gap_filled_sensor_days(readings: DataFrame, archive: DataFrame, tz: str | None = None) -> DataFrame:
    """Daily VWC and lux per probe from the current export, filled from the older export.

    Days are UTC calendar days unless ``tz`` names a zone for both exports.
    """
    return fill_from_archive(current_daily_means(readings, tz),
                             archive_daily_means(archive, with_counts=False, tz=tz))


def filled_lux_extract(filled: DataFrame) -> DataFrame:
    """The filled daily lux with its provenance: the evapotranspiration input."""
    return filled.select(*FILLED_LUX_COLUMNS)


def missingness_by_sensor(filled: DataFrame) -> DataFrame:
    """Per probe: spine days and percent of days missing each variable, before and after filling."""
    cols = ["vwc1", "vwc2", "lux", "vwc1_current", "vwc2_current", "lux_current"]
    return filled.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_days"),
        *[(F.lit(100.0) * F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(f"pct_missing_{c}")
          for c in cols],
    )


def daily_values_long(filled: DataFrame) -> DataFrame:
    """Filled VWC1, VWC2 and lux in long form; NULL values stay as rows."""
    return to_long(filled, ["sensor", "date"], VALUE_LABELS, "variable", "value")


def depth_averaged_vwc(filled: DataFrame) -> DataFrame:
    """Daily VWC averaged over the depths present; lux carried unchanged."""
    both = (F.col("vwc1") + F.col("vwc2")) / F.lit(2.0)
    return filled.select("sensor", "date", F.coalesce(both, "vwc1", "vwc2").alias("vwc_mean"), "lux")


def soil_missingness_report(depth_avg: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe with its position label: percent of days missing soil moisture and lux."""
    n = F.count(F.lit(1))
    per_sensor = depth_avg.groupBy("sensor").agg(
        n.alias("n_days"),
        (F.lit(100.0) * F.count_if(F.col("vwc_mean").isNull()) / n).alias("pct_missing_soil_moisture"),
        (F.lit(100.0) * F.count_if(F.col("lux").isNull()) / n).alias("pct_missing_lux"),
    )
    return per_sensor.join(probes.select("sensor", "label"), "sensor", "left").select(
        "sensor", "label", "n_days", "pct_missing_soil_moisture", "pct_missing_lux"
    )


def interpolate_daily(filled: DataFrame, columns: list[str], max_gap_days: int = 3,
                      key: str = "sensor", date_col: str = "date") -> DataFrame:
    """Bridge short NULL gaps linearly between the nearest known days of the same key.

    For each column the nearest earlier and later known ``(date, value)`` come
    from running windows (``last`` ignoring NULLs, forwards and backwards), so
    each window is a single pass over the key's day-sized series.
    """
    fwd = Window.partitionBy(key).orderBy(F.col(date_col)).rowsBetween(Window.unboundedPreceding, -1)
    bwd = Window.partitionBy(key).orderBy(F.col(date_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = filled
    for i, c in enumerate(columns, start=1):
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(date_col).alias("d"), F.col(c).alias("v")))
        out = out.withColumn("_prev", F.last(known, ignorenulls=True).over(fwd))
        out = out.withColumn("_next", F.last(known, ignorenulls=True).over(bwd))
        a, b = F.col("_prev.d"), F.col("_next.d")
        va, vb = F.col("_prev.v"), F.col("_next.v")
        bridge = (
            F.col(c).isNull() & F.col("_prev").isNotNull() & F.col("_next").isNotNull()
            & (F.date_diff(b, a) - 1 <= F.lit(max_gap_days))
        )
        value = va + (vb - va) * F.date_diff(F.col(date_col), a) / F.date_diff(b, a)
        out = out.withColumns({
            f"{c}_interp": F.when(bridge, value).otherwise(F.col(c)),
            f"interpolated_{i}": F.coalesce(bridge, F.lit(False)),
        }).drop("_prev", "_next")
    return out


def interpolated_daily_vwc(filled: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Filled daily VWC with gaps of at most ``max_gap_days`` days bridged linearly."""
    return interpolate_daily(filled, ["vwc1", "vwc2"], max_gap_days).select(
        "sensor", "date", "vwc1_interp", "vwc2_interp", "interpolated_1", "interpolated_2"
    )


def treatment_daily_soil_moisture(depth_avg: DataFrame, probes: DataFrame) -> DataFrame:
    """Daily mean VWC per site, treatment and topographic position."""
    return (
        depth_avg.join(probes.select("sensor", "site_id", "treatment", "topography"), "sensor")
        .groupBy("site_id", "treatment", "topography", "date")
        .agg(
            F.avg("vwc_mean").alias("vwc_mean"),
            F.count(F.lit(1)).alias("n_probes"),
            F.count("vwc_mean").alias("n_probes_with_value"),
        )
    )


def export_agreement(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Per probe, agreement of the two exports' daily VWC1 on days both have a value."""
    both = (
        current.select("sensor", "date", F.col("vwc1").alias("cur"))
        .join(archive.select("sensor", "date", F.col("vwc1").alias("arc")), ["sensor", "date"])
        .where(F.col("cur").isNotNull() & F.col("arc").isNotNull())
        .withColumn("_d", F.abs(F.col("cur") - F.col("arc")))
    )
    return both.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_days_both"),
        F.avg("_d").alias("mean_abs_diff_vwc1"),
        F.max("_d").alias("max_abs_diff_vwc1"),
    )


def merged_probe_readings(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """One reading per probe and time from both exports; the current export wins.

    Both exports are unioned with a precedence key and reduced in one
    aggregate per ``(sensor, ts)``: the current row with the latest
    ``received_at`` (then larger ``export_row``), else the archive row.
    One shuffle serves the de-duplication of both exports and the merge.
    """
    values = ["vwc1", "vwc2", "lux"]
    cur = readings.where(F.col("ts").isNotNull()).select(
        "sensor", "ts",
        F.struct(F.lit(1).alias("p"), F.col("received_at").alias("r"), F.col("export_row").alias("e")).alias("_rank"),
        F.struct(*[nan_to_null(v).alias(v) for v in values], F.lit("current").alias("source")).alias("_v"),
    )
    arc = archive.where(F.col("ts").isNotNull()).select(
        "sensor", "ts",
        F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("r"),
                 F.lit(None).cast("long").alias("e")).alias("_rank"),
        F.struct(decimal_text("vwc1_text").alias("vwc1"), decimal_text("vwc2_text").alias("vwc2"),
                 nan_to_null("lux").alias("lux"), F.lit("archive").alias("source")).alias("_v"),
    )
    return (
        cur.unionByName(arc)
        .groupBy("sensor", "ts")
        .agg(F.max_by("_v", "_rank").alias("_v"))
        .select("sensor", "ts", *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v.source").alias("source"))
    )


def write_gap_fill_outputs(filled: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the filled table (ordered by sensor and date), the lux extract and the missingness summary.

    The filled table is written once as Parquet and the other two outputs
    are derived from the written copy, so its lineage is not recomputed.
    Returns the paths written.
    """
    from paddock.sources.sinks import write_table_csv

    paths = {
        "table": os.path.join(out_dir, "gap_filled_sensor_days.parquet"),
        "csv": os.path.join(out_dir, "gap_filled_sensor_days_csv"),
        "lux": os.path.join(out_dir, "filled_lux_extract_csv"),
        "missingness": os.path.join(out_dir, "missingness_by_sensor_csv"),
    }
    filled.write.mode(mode).parquet(paths["table"])
    stored = filled.sparkSession.read.parquet(paths["table"])
    write_table_csv(stored.orderBy("sensor", "date"), paths["csv"], mode=mode)
    write_table_csv(filled_lux_extract(stored).orderBy("sensor", "date"), paths["lux"], mode=mode)
    write_table_csv(missingness_by_sensor(stored).orderBy("sensor"), paths["missingness"], mode=mode)
    return paths


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def gap_filled_sensor_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return gap_filled_sensor_days(t.sensor_readings, t.sensor_archive)


def filled_lux_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filled_lux_extract(gap_filled_sensor_days_job(spark, base_dir))


def missingness_by_sensor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missingness_by_sensor(gap_filled_sensor_days_job(spark, base_dir))


def daily_values_long_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_values_long(gap_filled_sensor_days_job(spark, base_dir))


def depth_averaged_vwc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return depth_averaged_vwc(gap_filled_sensor_days_job(spark, base_dir))


def soil_missingness_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return soil_missingness_report(depth_averaged_vwc_job(spark, base_dir), Tables(spark, base_dir).soil_probes)


def interpolated_daily_vwc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return interpolated_daily_vwc(gap_filled_sensor_days_job(spark, base_dir))


def treatment_daily_soil_moisture_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return treatment_daily_soil_moisture(depth_averaged_vwc_job(spark, base_dir), Tables(spark, base_dir).soil_probes)


def export_agreement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return export_agreement(current_daily_means(t.sensor_readings),
                            archive_daily_means(t.sensor_archive, with_counts=False))


def archive_daily_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive_daily_means(Tables(spark, base_dir).sensor_archive)


def sensor_coverage_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage_window(Tables(spark, base_dir).sensor_readings)


def merged_probe_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return merged_probe_readings(t.sensor_readings, t.sensor_archive)


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _text_value(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN CAST(trim({c}) AS DOUBLE) END"


def _unreadable(c: str) -> str:
    return f"(trim({c}) <> '' AND trim({c}) <> 'NA' AND NOT regexp_full_match(trim({c}), {_NUM}))"


CURRENT_DAILY_SQL = """
SELECT sensor, CAST(timezone('UTC', ts) AS DATE) AS date,
       avg(CASE WHEN NOT isnan(vwc1) AND vwc1 <> 0 THEN vwc1 END) AS vwc1,
       avg(CASE WHEN NOT isnan(vwc2) AND vwc2 <> 0 THEN vwc2 END) AS vwc2,
       avg(CASE WHEN NOT isnan(lux) THEN lux END) AS lux
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY ALL
"""

ARCHIVE_DAILY_MEANS_SQL = f"""
WITH a AS (
  SELECT sensor, CAST(timezone('UTC', ts) AS DATE) AS date,
         {_text_value('vwc1_text')} AS v1, {_text_value('vwc2_text')} AS v2,
         CASE WHEN NOT isnan(lux) THEN lux END AS lux,
         {_unreadable('vwc1_text')} AS u1, {_unreadable('vwc2_text')} AS u2
  FROM sensor_archive WHERE ts IS NOT NULL)
SELECT sensor, date, avg(CASE WHEN v1 <> 0 THEN v1 END) AS vwc1, avg(CASE WHEN v2 <> 0 THEN v2 END) AS vwc2,
       avg(lux) AS lux, count(*) AS n_rows, CAST(count_if(u1) + count_if(u2) AS BIGINT) AS n_unreadable
FROM a GROUP BY sensor, date
"""

GAP_FILLED_SENSOR_DAYS_SQL = f"""
WITH c AS ({CURRENT_DAILY_SQL}),
a AS ({ARCHIVE_DAILY_MEANS_SQL}),
w AS (SELECT sensor, min(date) AS lo, max(date) AS hi FROM c GROUP BY sensor),
sp AS (SELECT sensor, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM w),
j AS (
  SELECT sp.sensor, sp.date, c.vwc1 AS vwc1_current, c.vwc2 AS vwc2_current, c.lux AS lux_current,
         a.vwc1 AS vwc1_archive, a.vwc2 AS vwc2_archive, a.lux AS lux_archive
  FROM sp LEFT JOIN c ON c.sensor = sp.sensor AND c.date = sp.date
  LEFT JOIN a ON a.sensor = sp.sensor AND a.date = sp.date)
SELECT sensor, date, coalesce(vwc1_current, vwc1_archive) AS vwc1, coalesce(vwc2_current, vwc2_archive) AS vwc2,
       coalesce(lux_current, lux_archive) AS lux, vwc1_current, vwc2_current, lux_current,
       vwc1_archive, vwc2_archive, lux_archive,
       (vwc1_current IS NULL AND vwc2_current IS NULL AND lux_current IS NULL)
         AND (vwc1_archive IS NOT NULL OR vwc2_archive IS NOT NULL OR lux_archive IS NOT NULL) AS filled_day_from_archive,
       vwc1_current IS NULL AND vwc1_archive IS NOT NULL AS filled_vwc1_from_archive,
       vwc2_current IS NULL AND vwc2_archive IS NOT NULL AS filled_vwc2_from_archive,
       lux_current IS NULL AND lux_archive IS NOT NULL AS filled_lux_from_archive
FROM j
"""

FILLED_LUX_EXTRACT_SQL = f"""
SELECT sensor, date, lux, lux_current, lux_archive, filled_lux_from_archive, filled_day_from_archive
FROM ({GAP_FILLED_SENSOR_DAYS_SQL})
"""

MISSINGNESS_BY_SENSOR_SQL = f"""
SELECT sensor, count(*) AS n_days,
       100e0 * count_if(vwc1 IS NULL) / count(*) AS pct_missing_vwc1,
       100e0 * count_if(vwc2 IS NULL) / count(*) AS pct_missing_vwc2,
       100e0 * count_if(lux IS NULL) / count(*) AS pct_missing_lux,
       100e0 * count_if(vwc1_current IS NULL) / count(*) AS pct_missing_vwc1_current,
       100e0 * count_if(vwc2_current IS NULL) / count(*) AS pct_missing_vwc2_current,
       100e0 * count_if(lux_current IS NULL) / count(*) AS pct_missing_lux_current
FROM ({GAP_FILLED_SENSOR_DAYS_SQL}) GROUP BY sensor
"""

DAILY_VALUES_LONG_SQL = f"""
WITH f AS ({GAP_FILLED_SENSOR_DAYS_SQL})
SELECT sensor, date, 'VWC1' AS variable, vwc1 AS value FROM f
UNION ALL SELECT sensor, date, 'VWC2', vwc2 FROM f
UNION ALL SELECT sensor, date, 'LUX', lux FROM f
"""

DEPTH_AVERAGED_VWC_SQL = f"""
SELECT sensor, date, coalesce((vwc1 + vwc2) / 2, vwc1, vwc2) AS vwc_mean, lux
FROM ({GAP_FILLED_SENSOR_DAYS_SQL})
"""

SOIL_MISSINGNESS_REPORT_SQL = f"""
WITH d AS ({DEPTH_AVERAGED_VWC_SQL}),
s AS (SELECT sensor, count(*) AS n_days,
             100e0 * count_if(vwc_mean IS NULL) / count(*) AS pm, 100e0 * count_if(lux IS NULL) / count(*) AS pl
      FROM d GROUP BY sensor)
SELECT s.sensor, p.label, s.n_days, s.pm AS pct_missing_soil_moisture, s.pl AS pct_missing_lux
FROM s LEFT JOIN soil_probes p ON p.sensor = s.sensor
"""

INTERPOLATED_DAILY_VWC_SQL = f"""
WITH f AS ({GAP_FILLED_SENSOR_DAYS_SQL}),
n AS (
  SELECT f.sensor, f.date, f.vwc1, f.vwc2,
    (SELECT max(g.date) FROM f g WHERE g.sensor = f.sensor AND g.date < f.date AND g.vwc1 IS NOT NULL) AS a1,
    (SELECT min(g.date) FROM f g WHERE g.sensor = f.sensor AND g.date > f.date AND g.vwc1 IS NOT NULL) AS b1,
    (SELECT max(g.date) FROM f g WHERE g.sensor = f.sensor AND g.date < f.date AND g.vwc2 IS NOT NULL) AS a2,
    (SELECT min(g.date) FROM f g WHERE g.sensor = f.sensor AND g.date > f.date AND g.vwc2 IS NOT NULL) AS b2
  FROM f),
v AS (
  SELECT n.*, fa1.vwc1 AS va1, fb1.vwc1 AS vb1, fa2.vwc2 AS va2, fb2.vwc2 AS vb2
  FROM n
  LEFT JOIN f fa1 ON fa1.sensor = n.sensor AND fa1.date = n.a1
  LEFT JOIN f fb1 ON fb1.sensor = n.sensor AND fb1.date = n.b1
  LEFT JOIN f fa2 ON fa2.sensor = n.sensor AND fa2.date = n.a2
  LEFT JOIN f fb2 ON fb2.sensor = n.sensor AND fb2.date = n.b2),
k AS (
  SELECT *, coalesce(vwc1 IS NULL AND a1 IS NOT NULL AND b1 IS NOT NULL AND (b1 - a1 - 1) <= 3, false) AS i1,
            coalesce(vwc2 IS NULL AND a2 IS NOT NULL AND b2 IS NOT NULL AND (b2 - a2 - 1) <= 3, false) AS i2
  FROM v)
SELECT sensor, date,
       CASE WHEN i1 THEN va1 + (vb1 - va1) * (date - a1) / (b1 - a1) ELSE vwc1 END AS vwc1_interp,
       CASE WHEN i2 THEN va2 + (vb2 - va2) * (date - a2) / (b2 - a2) ELSE vwc2 END AS vwc2_interp,
       i1 AS interpolated_1, i2 AS interpolated_2
FROM k
"""

TREATMENT_DAILY_SOIL_MOISTURE_SQL = f"""
SELECT p.site_id, p.treatment, p.topography, d.date, avg(d.vwc_mean) AS vwc_mean,
       count(*) AS n_probes, count(d.vwc_mean) AS n_probes_with_value
FROM ({DEPTH_AVERAGED_VWC_SQL}) d JOIN soil_probes p ON p.sensor = d.sensor
GROUP BY ALL
"""

EXPORT_AGREEMENT_SQL = f"""
WITH c AS ({CURRENT_DAILY_SQL}), a AS ({ARCHIVE_DAILY_MEANS_SQL})
SELECT c.sensor, count(*) AS n_days_both, avg(abs(c.vwc1 - a.vwc1)) AS mean_abs_diff_vwc1,
       max(abs(c.vwc1 - a.vwc1)) AS max_abs_diff_vwc1
FROM c JOIN a ON a.sensor = c.sensor AND a.date = c.date
WHERE c.vwc1 IS NOT NULL AND a.vwc1 IS NOT NULL
GROUP BY c.sensor
"""

SENSOR_COVERAGE_WINDOW_SQL = """
WITH d AS (SELECT sensor, CAST(timezone('UTC', ts) AS DATE) AS date FROM sensor_readings WHERE ts IS NOT NULL)
SELECT sensor, min(date) AS start_date, max(date) AS end_date, CAST(max(date) - min(date) + 1 AS BIGINT) AS n_days,
       count(DISTINCT date) AS n_days_with_rows
FROM d GROUP BY sensor
"""

MERGED_PROBE_READINGS_SQL = f"""
WITH c AS (
  SELECT sensor, ts, CASE WHEN NOT isnan(vwc1) THEN vwc1 END AS vwc1, CASE WHEN NOT isnan(vwc2) THEN vwc2 END AS vwc2,
         CASE WHEN NOT isnan(lux) THEN lux END AS lux,
         row_number() OVER (PARTITION BY sensor, ts ORDER BY received_at DESC, export_row DESC) AS rn
  FROM sensor_readings WHERE ts IS NOT NULL),
a AS (
  SELECT sensor, ts, {_text_value('vwc1_text')} AS vwc1, {_text_value('vwc2_text')} AS vwc2,
         CASE WHEN NOT isnan(lux) THEN lux END AS lux,
         row_number() OVER (PARTITION BY sensor, ts) AS rn
  FROM sensor_archive WHERE ts IS NOT NULL)
SELECT sensor, ts, vwc1, vwc2, lux, 'current' AS source FROM c WHERE rn = 1
UNION ALL
SELECT a.sensor, a.ts, a.vwc1, a.vwc2, a.lux, 'archive' FROM a
WHERE a.rn = 1 AND NOT EXISTS (SELECT 1 FROM c WHERE c.sensor = a.sensor AND c.ts = a.ts)
"""
