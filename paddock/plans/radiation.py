"""Daily solar radiation integrated from probe illuminance.

Each reading is charged the interval since the probe's previous reading
(in time order, ties by export line, across midnight; 600 s for a probe's
first reading): irradiance is ``lux / 120`` W/m2 and energy
``irradiance * interval / 1e6`` MJ/m2.  A reading without lux has no energy
but still ends the next reading's interval.  SRAD is the day's sum, 0 when
no reading of the day has lux.

The previous reading comes from ``paddock.operators.sequence.previous_time``,
which orders each probe's history in time buckets rather than in a single
window partition per probe, so a probe stuck in fast reporting is spread
over many tasks.  The readings are counted first: more of them get more
tasks, not larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.clean import in_percent_range, nan_to_null
from paddock.functions.physics import FIRST_INTERVAL_S, LUX_PER_WM2, soil_water_mm
from paddock.functions.time import utc_date
from paddock.operators.sequence import DEFAULT_BUCKET_SECONDS, interval_seconds, previous_time
from paddock.sources.tables import Tables

#: Readings that one task puts in order, some tens of MB.
READINGS_PER_TASK = 200_000


def reading_intervals(readings: DataFrame, max_gap_seconds: float | None = None,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per reading with a time: interval since the probe's previous reading, irradiance and energy.

    With ``max_gap_seconds`` an interval longer than that is charged as
    ``max_gap_seconds`` (an outage then no longer inflates one reading).
    """
    timed = readings.where(F.col("ts").isNotNull())
    tasks = max(1, math.ceil(readings.count() / READINGS_PER_TASK))
    with_prev = previous_time(timed, "sensor", "ts", "export_row", "_prev", bucket_seconds, tasks)
    interval = interval_seconds("ts", "_prev", FIRST_INTERVAL_S)
    if max_gap_seconds is not None:
        interval = F.least(interval, F.lit(float(max_gap_seconds)))
    irradiance = nan_to_null("lux") / F.lit(LUX_PER_WM2)
    return with_prev.withColumns({
        "date": utc_date("ts"),
        "interval_s": interval,
        "irradiance_wm2": irradiance,
    }).withColumn(
        "energy_mj", F.col("irradiance_wm2") * F.col("interval_s") / F.lit(1e6)
    ).drop("_prev")


def daily_srad(intervals: DataFrame) -> DataFrame:
    """Daily SRAD per probe: summed energy, 0 when no reading of the day has lux."""
    return intervals.groupBy("sensor", "date").agg(
        F.coalesce(F.sum("energy_mj"), F.lit(0.0)).alias("srad")
    )


def srad_per_sensor(readings: DataFrame, max_gap_seconds: float | None = None) -> DataFrame:
    """Daily solar radiation (MJ/m2) per probe, for every probe of the export."""
    return daily_srad(reading_intervals(readings, max_gap_seconds))


def srad_histogram(srad: DataFrame, band: float = 5.0) -> DataFrame:
    """Days per probe in each half-open ``band`` MJ/m2 band of daily SRAD."""
    start = (F.floor(F.col("srad") / F.lit(band)) * F.lit(band)).cast("double")
    return srad.groupBy("sensor", start.alias("band_start")).agg(F.count(F.lit(1)).alias("n_days"))


def wireless_forcing(readings: DataFrame) -> DataFrame:
    """Forcing columns from the probe export alone: daily profile soil moisture and SRAD.

    Both come out of one aggregate per probe and day over the interval
    table: VWC outside 0-100 % (or NaN) is missing per depth, and the
    200 mm profile is missing if either depth is.
    """
    intervals = reading_intervals(readings)
    profile = soil_water_mm(in_percent_range("vwc1")) + soil_water_mm(in_percent_range("vwc2"))
    return intervals.groupBy("sensor", "date").agg(
        F.avg(profile).alias("soil_moisture"),
        F.coalesce(F.sum("energy_mj"), F.lit(0.0)).alias("srad"),
    )


def site_daily_srad(srad: DataFrame, probes: DataFrame) -> DataFrame:
    """Per site and day: mean, minimum and maximum of its probes' SRAD and how many probes reported."""
    return (
        srad.join(probes.select("sensor", "site_id"), "sensor")
        .groupBy("site_id", "date")
        .agg(
            F.avg("srad").alias("srad_mean"), F.min("srad").alias("srad_min"),
            F.max("srad").alias("srad_max"), F.count(F.lit(1)).alias("n_probes"),
        )
    )


def forcing_with_srad(forcing: DataFrame, srad: DataFrame) -> DataFrame:
    """Per-probe forcing rows with SRAD from the same probe's daily radiation."""
    return (
        forcing.drop("srad")
        .join(srad.select("sensor", "date", "srad"), ["sensor", "date"], "left")
        .select(*forcing.columns)
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def srad_per_sensor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return srad_per_sensor(Tables(spark, base_dir).sensor_readings)


def reading_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_intervals(Tables(spark, base_dir).sensor_readings).select(
        "sensor", "export_row", "ts", "date", "interval_s", "irradiance_wm2", "energy_mj"
    )


def srad_capped_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return srad_per_sensor(Tables(spark, base_dir).sensor_readings, max_gap_seconds=3600)


def srad_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return srad_histogram(srad_per_sensor_job(spark, base_dir))


def wireless_forcing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return wireless_forcing(Tables(spark, base_dir).sensor_readings)


def site_daily_srad_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_daily_srad(srad_per_sensor_job(spark, base_dir), Tables(spark, base_dir).soil_probes)


def forcing_with_srad_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from paddock.plans.forcing import forcing_per_sensor_job

    return forcing_with_srad(forcing_per_sensor_job(spark, base_dir), srad_per_sensor_job(spark, base_dir))


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

def reading_intervals_sql(cap: float | None = None) -> str:
    interval = "coalesce((epoch_us(ts) - epoch_us(prev)) / 1e6, 600e0)"
    if cap is not None:
        interval = f"least({interval}, {float(cap)}e0)"
    return f"""
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY sensor ORDER BY ts, export_row) AS prev
           FROM sensor_readings WHERE ts IS NOT NULL),
i AS (SELECT sensor, export_row, ts, CAST(timezone('UTC', ts) AS DATE) AS date, {interval} AS interval_s,
             CASE WHEN NOT isnan(lux) THEN lux END / 120e0 AS irradiance_wm2, vwc1, vwc2
      FROM p)
"""


READING_INTERVALS_SQL = reading_intervals_sql() + """
SELECT sensor, export_row, ts, date, interval_s, irradiance_wm2, irradiance_wm2 * interval_s / 1e6 AS energy_mj FROM i
"""

SRAD_PER_SENSOR_SQL = reading_intervals_sql() + """
SELECT sensor, date, coalesce(sum(irradiance_wm2 * interval_s / 1e6), 0e0) AS srad FROM i GROUP BY sensor, date
"""

SRAD_CAPPED_GAPS_SQL = reading_intervals_sql(3600) + """
SELECT sensor, date, coalesce(sum(irradiance_wm2 * interval_s / 1e6), 0e0) AS srad FROM i GROUP BY sensor, date
"""

SRAD_HISTOGRAM_SQL = f"""
SELECT sensor, CAST(floor(srad / 5) * 5 AS DOUBLE) AS band_start, count(*) AS n_days
FROM ({SRAD_PER_SENSOR_SQL}) GROUP BY ALL
"""

WIRELESS_FORCING_SQL = reading_intervals_sql() + """
SELECT sensor, date,
       avg(CASE WHEN vwc1 BETWEEN 0 AND 100 AND NOT isnan(vwc1) THEN vwc1 END * 100e0 / 100e0
           + CASE WHEN vwc2 BETWEEN 0 AND 100 AND NOT isnan(vwc2) THEN vwc2 END * 100e0 / 100e0) AS soil_moisture,
       coalesce(sum(irradiance_wm2 * interval_s / 1e6), 0e0) AS srad
FROM i GROUP BY sensor, date
"""

SITE_DAILY_SRAD_SQL = f"""
SELECT p.site_id, s.date, avg(s.srad) AS srad_mean, min(s.srad) AS srad_min, max(s.srad) AS srad_max,
       count(*) AS n_probes
FROM ({SRAD_PER_SENSOR_SQL}) s JOIN soil_probes p ON p.sensor = s.sensor
GROUP BY ALL
"""


def _forcing_with_srad_sql() -> str:
    from paddock.plans.forcing import FORCING_PER_SENSOR_SQL

    return f"""
WITH f AS ({FORCING_PER_SENSOR_SQL}), s AS ({SRAD_PER_SENSOR_SQL})
SELECT f.sensor, f.date, f.precipitation, f.runoff, f.minimum_temperature, f.maximum_temperature, f.soil_moisture,
       f.vegetation_growth, f.vegetation_leaf_area, f.vp_eff, f.u_avg, s.srad
FROM f LEFT JOIN s ON s.sensor = f.sensor AND s.date = f.date
"""


FORCING_WITH_SRAD_SQL = _forcing_with_srad_sql()
