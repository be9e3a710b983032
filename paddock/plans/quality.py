"""Completeness and health reports on the probe export.

These jobs answer "what arrived, when, and how good was it": observation
counts per probe and day, value defects, repeated and re-sent lines, late
arrivals, outage runs and a status board.  All of them are single-pass
aggregates with map-side partial aggregation, keyed by probe and day, so a
fast-reporting probe adds rows to its groups without concentrating work in
one task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.clean import nan_to_null, nonzero
from paddock.functions.time import local_date, seconds_between, utc_date
from paddock.operators.reshape import to_long
from paddock.operators.runs import silent_day_runs
from paddock.sources.tables import Tables

DEFAULT_COUNT_ZONE = "Australia/Sydney"

# Display labels of the long-form observation counts: the panel labels, and the short labels.
OBSERVATION_LABELS = {
    "VWC 1 (Calibrated)": "n_vwc1",
    "VWC 2 (Calibrated)": "n_vwc2",
    "LUX": "n_lux",
}
SHORT_OBSERVATION_LABELS = {
    "VWC1": "n_vwc1",
    "VWC2": "n_vwc2",
    "LUX": "n_lux",
}


def _timed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("ts").isNotNull())


def _count_aggs(zero_is_missing: bool = True):
    vwc = nonzero if zero_is_missing else nan_to_null
    return [
        F.count(vwc("vwc1")).alias("n_vwc1"),
        F.count(vwc("vwc2")).alias("n_vwc2"),
        F.count(nan_to_null("lux")).alias("n_lux"),
        F.count(F.lit(1)).alias("n_total_rows"),
    ]


def daily_observation_counts(readings: DataFrame, tz: str = DEFAULT_COUNT_ZONE,
                             zero_is_missing: bool = True) -> DataFrame:
    """Valid VWC and lux observations and all rows, per probe and local day in ``tz``.

    A VWC of 0 is not an observation unless ``zero_is_missing`` is False; a
    lux of 0 (night) always is.  Days without rows have no row.
    """
    return (
        _timed(readings)
        .groupBy("sensor", local_date("ts", tz).alias("date"))
        .agg(*_count_aggs(zero_is_missing))
    )


def observation_counts_long(counts: DataFrame, labels: dict[str, str] = OBSERVATION_LABELS) -> DataFrame:
    """The daily counts with one row per probe, day and labelled variable.

    ``labels`` maps display label to count column; ``SHORT_OBSERVATION_LABELS``
    gives the compact per-probe labels.
    """
    return to_long(counts, ["sensor", "date"], labels, "variable", "n_obs")


def site_local_daily_counts(readings: DataFrame, probes: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily observation counts per probe on the calendar of its own site's time zone."""
    zones = probes.select("sensor", "site_id").join(sites.select("site_id", "timezone"), "site_id")
    # Zones differ by whole quarters of an hour, so counts per quarter can wait for their date.  That
    # spreads a fast-reporting probe before the join brings its rows together.
    seconds = F.unix_seconds("ts")
    quarters = _timed(readings).groupBy(
        "sensor", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(900))).alias("_quarter")).agg(*_count_aggs())
    counts = [c for c in quarters.columns if c not in ("sensor", "_quarter")]
    return (
        quarters.join(zones, "sensor")
        .groupBy("sensor", "site_id", local_date("_quarter", F.col("timezone")).alias("date"))
        .agg(*[F.sum(c).alias(c) for c in counts])
    )


def list_sensors(readings: DataFrame) -> DataFrame:
    """Distinct probe ids of the export, compared exactly."""
    return readings.select("sensor").distinct()


def sensor_health_daily(readings: DataFrame) -> DataFrame:
    """Per probe and UTC day, counts of missing, zero and out-of-range VWC and missing lux."""
    def missing(c):
        return F.col(c).isNull() | F.isnan(c)

    def out_of_range(c):
        return ~F.isnan(c) & ((F.col(c) < 0) | (F.col(c) > 100))

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in ("vwc1", "vwc2"):
        aggs += [
            F.count_if(missing(c)).alias(f"n_{c}_missing"),
            F.count_if(F.col(c) == 0).alias(f"n_{c}_zero"),
            F.count_if(out_of_range(c)).alias(f"n_{c}_out_of_range"),
        ]
    aggs.append(F.count_if(missing("lux")).alias("n_lux_missing"))
    return _timed(readings).groupBy("sensor", utc_date("ts").alias("date")).agg(*aggs)


def duplicate_readings_report(readings: DataFrame) -> DataFrame:
    """Per probe: lines loaded twice, times re-sent under new lines, and re-sends that disagree.

    Copies share an ``export_row``, so the lines are first reduced to one row
    per ``(sensor, ts, export_row)``; a time is re-sent when it has several
    lines, and conflicting when those lines hold more than one distinct
    ``(vwc1, vwc2, lux)`` (grouping treats NULL = NULL and NaN = NaN).
    """
    per_sensor = readings.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("export_row").alias("n_lines"),
    )
    lines = (
        _timed(readings)
        .groupBy("sensor", "ts", "export_row")
        .agg(F.first("vwc1").alias("vwc1"), F.first("vwc2").alias("vwc2"), F.first("lux").alias("lux"))
    )
    times = lines.groupBy("sensor", "ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct("vwc1", "vwc2", "lux")).alias("n_versions"),
    )
    resent = times.where(F.col("n_lines") > 1).groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_resent_times"),
        F.count_if(F.col("n_versions") > 1).alias("n_conflicting_times"),
    )
    return per_sensor.join(resent, "sensor", "left").select(
        "sensor", "n_rows",
        (F.col("n_rows") - F.col("n_lines")).alias("n_repeated_lines"),
        F.coalesce("n_resent_times", F.lit(0)).cast("long").alias("n_resent_times"),
        F.coalesce("n_conflicting_times", F.lit(0)).cast("long").alias("n_conflicting_times"),
    )


def late_arrivals_report(readings: DataFrame, late_seconds: float = 3600) -> DataFrame:
    """Per probe and UTC day: rows, rows that arrived more than ``late_seconds`` late, worst delay."""
    delay = seconds_between("received_at", "ts")
    return (
        _timed(readings)
        .withColumn("_delay", delay)
        .groupBy("sensor", utc_date("ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_delay") > F.lit(float(late_seconds))).alias("n_late"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def sensor_outage_runs(readings: DataFrame) -> DataFrame:
    """Runs of consecutive UTC days without any row, inside each probe's reporting window."""
    days = _timed(readings).select("sensor", utc_date("ts").alias("date"))
    return silent_day_runs(days, "sensor")


def sensor_latest_status(readings: DataFrame, probes: DataFrame) -> DataFrame:
    """Status board: per registered probe, its reading span and days silent as of the newest reading."""
    timed = _timed(readings)
    as_of = timed.agg(F.max("ts")).scalar()
    per_sensor = timed.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return probes.select("sensor", "site_id", "removed_at").join(per_sensor, "sensor", "left").select(
        "sensor", "site_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "first_ts", "last_ts",
        F.date_diff(utc_date(as_of), utc_date("last_ts")).cast("long").alias("silent_days"),
        F.col("removed_at").isNotNull().alias("retired"),
    )


def reporting_probes_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an HyperLogLog++ estimate of distinct reporting probes and the exact row count."""
    return (
        _timed(readings)
        .groupBy(utc_date("ts").alias("date"))
        .agg(
            F.approx_count_distinct("sensor", rsd).alias("n_probes"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def lux_daily_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per probe and UTC day, approximate median and 90th percentile of lux (rank error <= n / accuracy)."""
    lux = nan_to_null("lux")
    q = F.percentile_approx(lux, [0.5, 0.9], accuracy)
    return (
        _timed(readings)
        .where(lux.isNotNull())
        .groupBy("sensor", utc_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("sensor", "date", "n_values",
                F.col("_q")[0].alias("lux_p50"), F.col("_q")[1].alias("lux_p90"))
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def daily_observation_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_observation_counts(Tables(spark, base_dir).sensor_readings)


def observation_counts_long_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return observation_counts_long(daily_observation_counts_job(spark, base_dir))


def site_local_daily_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return site_local_daily_counts(t.sensor_readings, t.soil_probes, t.sites)


def list_sensors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return list_sensors(Tables(spark, base_dir).sensor_readings)


def sensor_health_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_health_daily(Tables(spark, base_dir).sensor_readings)


def duplicate_readings_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_readings_report(Tables(spark, base_dir).sensor_readings)


def late_arrivals_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals_report(Tables(spark, base_dir).sensor_readings)


def sensor_outage_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_outage_runs(Tables(spark, base_dir).sensor_readings)


def sensor_latest_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sensor_latest_status(t.sensor_readings, t.soil_probes)


def reporting_probes_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting_probes_approx(Tables(spark, base_dir).sensor_readings)


def lux_daily_quantiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lux_daily_quantiles_approx(Tables(spark, base_dir).sensor_readings)


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

DAILY_OBSERVATION_COUNTS_SQL = """
SELECT sensor, CAST(timezone('Australia/Sydney', ts) AS DATE) AS date,
       count(CASE WHEN NOT isnan(vwc1) AND vwc1 <> 0 THEN 1 END) AS n_vwc1,
       count(CASE WHEN NOT isnan(vwc2) AND vwc2 <> 0 THEN 1 END) AS n_vwc2,
       count(CASE WHEN NOT isnan(lux) THEN 1 END) AS n_lux,
       count(*) AS n_total_rows
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

OBSERVATION_COUNTS_LONG_SQL = f"""
WITH c AS ({DAILY_OBSERVATION_COUNTS_SQL})
SELECT sensor, date, 'VWC 1 (Calibrated)' AS variable, n_vwc1 AS n_obs FROM c
UNION ALL SELECT sensor, date, 'VWC 2 (Calibrated)', n_vwc2 FROM c
UNION ALL SELECT sensor, date, 'LUX', n_lux FROM c
"""

SITE_LOCAL_DAILY_COUNTS_SQL = """
SELECT r.sensor, p.site_id, CAST(timezone(s.timezone, r.ts) AS DATE) AS date,
       count(CASE WHEN NOT isnan(vwc1) AND vwc1 <> 0 THEN 1 END) AS n_vwc1,
       count(CASE WHEN NOT isnan(vwc2) AND vwc2 <> 0 THEN 1 END) AS n_vwc2,
       count(CASE WHEN NOT isnan(lux) THEN 1 END) AS n_lux,
       count(*) AS n_total_rows
FROM sensor_readings r JOIN soil_probes p ON p.sensor = r.sensor JOIN sites s ON s.site_id = p.site_id
WHERE r.ts IS NOT NULL
GROUP BY ALL
"""

LIST_SENSORS_SQL = "SELECT DISTINCT sensor FROM sensor_readings"

SENSOR_HEALTH_DAILY_SQL = """
SELECT sensor, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS n_rows,
       count_if(vwc1 IS NULL OR isnan(vwc1)) AS n_vwc1_missing,
       count_if(vwc1 = 0) AS n_vwc1_zero,
       count_if(NOT isnan(vwc1) AND (vwc1 < 0 OR vwc1 > 100)) AS n_vwc1_out_of_range,
       count_if(vwc2 IS NULL OR isnan(vwc2)) AS n_vwc2_missing,
       count_if(vwc2 = 0) AS n_vwc2_zero,
       count_if(NOT isnan(vwc2) AND (vwc2 < 0 OR vwc2 > 100)) AS n_vwc2_out_of_range,
       count_if(lux IS NULL OR isnan(lux)) AS n_lux_missing
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_READINGS_REPORT_SQL = """
WITH s AS (SELECT sensor, count(*) AS n_rows, count(DISTINCT export_row) AS n_lines
           FROM sensor_readings GROUP BY sensor),
l AS (SELECT DISTINCT sensor, ts, export_row, vwc1, vwc2, lux FROM sensor_readings WHERE ts IS NOT NULL),
t AS (SELECT sensor, ts, count(DISTINCT export_row) AS n_lines,
             count(DISTINCT (vwc1, vwc2, lux)) AS n_versions
      FROM l GROUP BY sensor, ts),
r AS (SELECT sensor, count(*) AS n_resent, count_if(n_versions > 1) AS n_conf
      FROM t WHERE n_lines > 1 GROUP BY sensor)
SELECT s.sensor, s.n_rows, s.n_rows - s.n_lines AS n_repeated_lines,
       coalesce(r.n_resent, 0) AS n_resent_times, coalesce(r.n_conf, 0) AS n_conflicting_times
FROM s LEFT JOIN r ON r.sensor = s.sensor
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT sensor, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS n_rows,
       count_if((epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS n_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

SENSOR_OUTAGE_RUNS_SQL = """
WITH d AS (SELECT DISTINCT sensor, CAST(timezone('UTC', ts) AS DATE) AS date
           FROM sensor_readings WHERE ts IS NOT NULL),
g AS (SELECT sensor, date, lag(date) OVER (PARTITION BY sensor ORDER BY date) AS prev FROM d)
SELECT sensor, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS BIGINT) AS n_days
FROM g WHERE date - prev > 1
"""

SENSOR_LATEST_STATUS_SQL = """
WITH a AS (SELECT max(ts) AS as_of FROM sensor_readings),
s AS (SELECT sensor, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
      FROM sensor_readings WHERE ts IS NOT NULL GROUP BY sensor)
SELECT p.sensor, p.site_id, coalesce(s.n_rows, 0) AS n_rows, s.first_ts, s.last_ts,
       CAST(CAST(timezone('UTC', a.as_of) AS DATE) - CAST(timezone('UTC', s.last_ts) AS DATE) AS BIGINT) AS silent_days,
       p.removed_at IS NOT NULL AS retired
FROM soil_probes p LEFT JOIN s ON s.sensor = p.sensor, a
"""

REPORTING_PROBES_EXACT_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, count(DISTINCT sensor) AS n_probes, count(*) AS n_rows
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY ALL
"""
