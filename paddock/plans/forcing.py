"""Daily model-forcing tables from station readings and probe file dumps.

A forcing table has one row per station day in a fixed 11-column layout
(date, precipitation, runoff, minimum and maximum temperature, soil moisture,
two vegetation columns, effective vapour pressure, mean wind and SRAD).  The
station supplies the weather columns; each soil probe adds its own daily
profile soil moisture and the runoff derived from it.

Plan shape: the station readings reduce to one row per day with a partial
(map-side) aggregate; the probe lines reduce to one row per probe and day the
same way.  Only these daily tables meet in joins, so no join ever sees raw
readings, and the gain window runs over daily rows per probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.clean import (
    bad_time_text,
    clean_measure,
    in_percent_range,
    nan_to_null,
    python_round2,
    round2_half_even,
    time_text_ntz,
)
from paddock.functions.physics import runoff, soil_water_mm
from paddock.functions.time import utc_date
from paddock.session import new_shared_folder
from paddock.sources.csv import scan_forcing_per_sensor
from paddock.sources.sinks import write_forcing_per_sensor
from paddock.sources.tables import Tables

DEFAULT_LAT = -35.12
DEFAULT_LON = 149.02

FORCING_COLUMNS = [
    "date", "precipitation", "runoff", "minimum_temperature", "maximum_temperature",
    "soil_moisture", "vegetation_growth", "vegetation_leaf_area", "vp_eff", "u_avg", "srad",
]

# Headers of the forcing CSV, in file order.
FORCING_HEADERS = [
    "Date", "Precipitation", "Runoff", "Minimum temperature", "Maximum temperature",
    "Soil moisture", "Vegetation growth", "Vegetation leaf area", "VPeff", "Uavg", "SRAD",
]

PROBE_FILE_PATTERN = r"^WS-.*\.csv$"


def _null_double() -> Column:
    return F.lit(None).cast("double")


# ---------------------------------------------------------------------------
# Station weather
# ---------------------------------------------------------------------------

def clean_station_measures(readings: DataFrame) -> DataFrame:
    """Drop rows without time; NaN and ``-9999`` become NULL; add ``temperature`` and ``date``.

    ``temperature`` is the secondary thermometer, else the primary.
    """
    cleaned = readings.where(F.col("ts").isNotNull()).withColumns({
        c: clean_measure(c)
        for c in ("temp_primary", "temp_secondary", "rain", "vapour_pressure", "wind")
    })
    return cleaned.withColumns({
        "temperature": F.coalesce("temp_secondary", "temp_primary"),
        "date": utc_date("ts"),
    })


def _daily_weather_aggs(empty_sum: str = "zero") -> list[Column]:
    rain = F.sum("rain") if empty_sum == "null" else F.coalesce(F.sum("rain"), F.lit(0.0))
    return [
        rain.alias("precipitation"),
        F.min("temperature").alias("minimum_temperature"),
        F.max("temperature").alias("maximum_temperature"),
        F.avg("vapour_pressure").alias("vp_eff"),
        F.avg("wind").alias("u_avg"),
    ]


def location_filter(readings: DataFrame, lat: float, lon: float) -> DataFrame:
    """Keep readings whose position matches (lat, lon) at 2 decimals, halves to even.

    The loose range test is implied by the exact one and lets Parquet skip
    row groups by their min/max statistics; the exact test decides.
    """
    tlat, tlon = python_round2(lat), python_round2(lon)
    return readings.where(
        F.col("lat").between(tlat - 0.006, tlat + 0.006)
        & F.col("lon").between(tlon - 0.006, tlon + 0.006)
        & (round2_half_even("lat") == F.lit(tlat))
        & (round2_half_even("lon") == F.lit(tlon))
    )


def forcing_layout(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Order the columns as the forcing table; absent forcing columns become typed NULLs."""
    keys = keys or []
    cols = [F.col(k) for k in keys]
    for c in FORCING_COLUMNS:
        cols.append(F.col(c) if c in daily.columns else _null_double().alias(c))
    return daily.select(*cols)


def station_forcing(readings: DataFrame, lat_filter: float | None = DEFAULT_LAT,
                    lon_filter: float | None = DEFAULT_LON, empty_sum: str = "zero") -> DataFrame:
    """Daily forcing rows from the readings taken at one location.

    Rain is summed per UTC day (0 when the day has no rain value, or NULL
    with ``empty_sum="null"``); the temperature range, mean vapour pressure
    and mean wind skip missing values.  The location filter applies only
    when both targets are given.
    """
    if lat_filter is not None and lon_filter is not None:
        readings = location_filter(readings, lat_filter, lon_filter)
    daily = clean_station_measures(readings).groupBy("date").agg(*_daily_weather_aggs(empty_sum))
    return forcing_layout(daily)


def daily_station_weather(readings: DataFrame, empty_sum: str = "zero") -> DataFrame:
    """The station-forcing daily rules for every station, keyed by station and UTC day."""
    return (
        clean_station_measures(readings)
        .groupBy("station_id", "date")
        .agg(*_daily_weather_aggs(empty_sum), F.count(F.lit(1)).alias("n_readings"))
    )


# ---------------------------------------------------------------------------
# Probe file dumps
# ---------------------------------------------------------------------------

def probe_file_lines(file_rows: DataFrame) -> DataFrame:
    """Lines of files named ``WS-*.csv``, with ``sensor`` = the file stem."""
    return (
        file_rows.where(F.col("file_name").rlike(PROBE_FILE_PATTERN))
        .withColumn("sensor", F.regexp_replace("file_name", r"\.csv$", ""))
    )


def probe_file_day_partials(file_rows: DataFrame) -> DataFrame:
    """One row per probe file and written date: line counts, bad times and profile sums.

    Lines whose time is blank or fails to parse fall in the file's NULL-date
    row.  This single partial aggregate over the lines feeds the quarantine,
    the daily soil moisture, the live-probe test and the run report, so the
    lines are scanned and shuffled once for all of them.
    """
    lines = probe_file_lines(file_rows)
    bad = bad_time_text("time_text")
    profile = (soil_water_mm(unified_percent("vwc1_pct", "vwc1_frac"))
               + soil_water_mm(unified_percent("vwc2_pct", "vwc2_frac")))
    return lines.groupBy("file_name", "sensor", F.to_date(time_text_ntz("time_text")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(bad).alias("n_bad_times"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        F.sum(profile).alias("sum_profile"),
        F.count(profile).alias("n_profile"),
    )


def quarantine_from_partials(partials: DataFrame) -> DataFrame:
    """Probe files with at least one bad time, from the per-file-day partials."""
    return (
        partials.groupBy("file_name", "sensor")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bad_times").alias("n_bad_times"),
            F.min("first_bad_line").alias("first_bad_line"),
        )
        .where(F.col("n_bad_times") > 0)
    )


def soil_from_partials(partials: DataFrame) -> DataFrame:
    """Daily mean profile soil water of accepted files, from the per-file-day partials.

    A file's rejection is its total of bad times, summed over its own days
    by a window; the partials are day-sized, so this is cheap.
    """
    file_bad = F.sum("n_bad_times").over(Window.partitionBy("file_name"))
    return (
        partials.withColumn("_file_bad", file_bad)
        .where((F.col("_file_bad") == 0) & F.col("date").isNotNull())
        .select("sensor", "date",
                F.when(F.col("n_profile") > 0, F.col("sum_profile") / F.col("n_profile")).alias("soil_moisture"))
    )


def sensor_file_quarantine(file_rows: DataFrame) -> DataFrame:
    """Probe files holding a time that fails to parse; each such file is rejected whole."""
    return quarantine_from_partials(probe_file_day_partials(file_rows))


def accepted_file_lines(file_rows: DataFrame) -> DataFrame:
    """Lines of probe files that are not quarantined (anti-join on the file name)."""
    rejected = sensor_file_quarantine(file_rows).select("file_name")
    return probe_file_lines(file_rows).join(rejected, "file_name", "left_anti")


def unified_percent(pct: str, frac: str) -> Column:
    """Percent VWC of one depth: the percent column, else fraction * 100; outside 0-100 is missing."""
    return in_percent_range(F.coalesce(nan_to_null(pct), nan_to_null(frac) * F.lit(100.0)))


def sensor_file_readings(file_rows: DataFrame) -> DataFrame:
    """One typed reading per line of every accepted probe file.

    ``ts`` is the time as written (``timestamp_ntz``, no zone shift); blank
    times are dropped; VWC is unified to percent and range-masked per depth.
    """
    lines = accepted_file_lines(file_rows).where(F.trim("time_text") != F.lit(""))
    typed = lines.select(
        "sensor", "line_no",
        time_text_ntz("time_text").alias("ts"),
        unified_percent("vwc1_pct", "vwc1_frac").alias("vwc1"),
        unified_percent("vwc2_pct", "vwc2_frac").alias("vwc2"),
    )
    return typed.withColumn("soil_moisture_mm", soil_water_mm("vwc1") + soil_water_mm("vwc2"))


def daily_soil_moisture(file_rows: DataFrame) -> DataFrame:
    """Daily mean 200 mm profile soil water per accepted probe file (date as written)."""
    return soil_from_partials(probe_file_day_partials(file_rows))


# ---------------------------------------------------------------------------
# Per-probe forcing
# ---------------------------------------------------------------------------

def live_sensors(soil_daily: DataFrame) -> DataFrame:
    """Probes with at least one non-null daily soil moisture; the others are skipped."""
    return (
        soil_daily.groupBy("sensor")
        .agg(F.count("soil_moisture").alias("n"))
        .where(F.col("n") > 0)
        .select("sensor")
    )


def _with_gain_and_runoff(rows: DataFrame, consecutive_days_only: bool = False) -> DataFrame:
    """Soil-moisture gain against the previous row of the same probe, and runoff.

    With ``consecutive_days_only`` the previous row counts only when it is
    dated exactly one day earlier.
    """
    w = Window.partitionBy("sensor").orderBy("date")
    prev_sm = F.lag("soil_moisture").over(w)
    gain = F.col("soil_moisture") - prev_sm
    if consecutive_days_only:
        gain = F.when(F.date_diff("date", F.lag("date").over(w)) == F.lit(1), gain)
    return rows.withColumn("gain", gain).withColumn("runoff", runoff("precipitation", "gain"))


def forcing_per_sensor(station_daily: DataFrame, soil_daily: DataFrame,
                       consecutive_days_only: bool = False, keep_gain: bool = False) -> DataFrame:
    """Per-probe forcing tables: every station day for every live probe.

    ``station_daily`` is a forcing-layout table (one row per date),
    ``soil_daily`` has ``sensor, date, soil_moisture``.  Each live probe
    gets every station date; its soil moisture is joined where known, and
    days the probe reported but the station did not are lost.  Gain is
    against the previous station day of that probe.

    The station days, one row per date, come from one scalar subquery and
    are laid out for every probe in place, so the rows of all probes meet
    only their own soil moisture in a join.
    """
    weather = station_daily.drop("soil_moisture", "runoff")
    days = weather.agg(F.collect_list(F.struct(*weather.columns))).scalar()
    rows = live_sensors(soil_daily).select("sensor", F.inline(days)).join(
        soil_daily.select("sensor", "date", "soil_moisture"), ["sensor", "date"], "left"
    )
    out = _with_gain_and_runoff(rows, consecutive_days_only)
    return out if keep_gain else forcing_layout(out, ["sensor"])


def forcing_by_site(readings: DataFrame, soil_daily: DataFrame, probes: DataFrame,
                    stations: DataFrame) -> DataFrame:
    """Per-probe forcing where each probe takes its own site's main station.

    The station daily table is computed for all stations at once; probes
    meet their station through equi-joins on ``site_id`` and ``station_id``.
    """
    daily = daily_station_weather(readings).drop("n_readings")
    mains = stations.where(F.col("role") == F.lit("main")).select("site_id", "station_id")
    probe_station = (
        live_sensors(soil_daily)
        .join(probes.select("sensor", "site_id"), "sensor")
        .join(mains, "site_id")
    )
    rows = (
        probe_station.join(daily, "station_id")
        .join(soil_daily.select("sensor", "date", "soil_moisture"), ["sensor", "date"], "left")
    )
    return _with_gain_and_runoff(rows).select(
        "sensor", "site_id", "date", "precipitation", "runoff", "minimum_temperature",
        "maximum_temperature", "soil_moisture", "vp_eff", "u_avg",
    )


def forcing_run_report(partials: DataFrame, forcing: DataFrame) -> DataFrame:
    """Per probe file: ``written``, ``skipped`` (no soil moisture at all) or ``failed`` (quarantined).

    File status comes from the per-file-day partials (one small aggregate);
    day counts come from the forcing rows.
    """
    files = partials.groupBy("file_name", "sensor").agg(
        F.sum("n_bad_times").alias("_bad"),
        F.sum(F.when(F.col("date").isNotNull(), F.col("n_profile"))).alias("_sm"),
    )
    counts = forcing.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("soil_moisture").alias("n_days_with_soil_moisture"),
    )
    joined = files.join(counts, "sensor", "left")
    status = (
        F.when(F.col("_bad") > 0, F.lit("failed"))
        .when(F.coalesce(F.col("_sm"), F.lit(0)) == 0, F.lit("skipped"))
        .otherwise(F.lit("written"))
    )
    written = status == F.lit("written")
    return joined.select(
        "sensor",
        status.alias("status"),
        F.when(written, F.coalesce("n_days", F.lit(0))).cast("long").alias("n_days"),
        F.when(written, F.coalesce("n_days_with_soil_moisture", F.lit(0))).cast("long")
        .alias("n_days_with_soil_moisture"),
    )


# ---------------------------------------------------------------------------
# Jobs: (spark, base_dir) -> DataFrame
# ---------------------------------------------------------------------------

def station_forcing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_forcing(Tables(spark, base_dir).station_readings)


def daily_station_weather_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_station_weather(Tables(spark, base_dir).station_readings)


def sensor_file_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_file_quarantine(Tables(spark, base_dir).sensor_file_rows)


def sensor_file_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_file_readings(Tables(spark, base_dir).sensor_file_rows)


def daily_soil_moisture_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_soil_moisture(Tables(spark, base_dir).sensor_file_rows)


def _forcing_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return station_forcing(t.station_readings), daily_soil_moisture(t.sensor_file_rows)


def forcing_per_sensor_job_with_partials(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    partials = probe_file_day_partials(t.sensor_file_rows)
    return forcing_per_sensor(station_forcing(t.station_readings), soil_from_partials(partials)), partials


def forcing_per_sensor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    station, soil = _forcing_inputs(spark, base_dir)
    return forcing_per_sensor(station, soil)


def site_forcing_csv_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every live probe's forcing table as CSV and return what the files hold.

    An earlier export in ``out_dir`` is replaced; by default the files go to a new shared folder.
    """
    path = out_dir or new_shared_folder(spark, "forcing-export")
    write_forcing_per_sensor(forcing_per_sensor_job(spark, base_dir), path, mode="overwrite")
    return scan_forcing_per_sensor(spark, path)


def runoff_consecutive_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    station, soil = _forcing_inputs(spark, base_dir)
    return forcing_per_sensor(station, soil, consecutive_days_only=True, keep_gain=True).select(
        "sensor", "date", "precipitation", "soil_moisture", "gain", "runoff"
    )


def forcing_by_site_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return forcing_by_site(t.station_readings, daily_soil_moisture(t.sensor_file_rows),
                           t.soil_probes, t.weather_stations)


def forcing_run_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    forcing, partials = forcing_per_sensor_job_with_partials(spark, base_dir)
    return forcing_run_report(partials, forcing)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.
# ---------------------------------------------------------------------------

_STATION_CLEAN_SQL = """
  SELECT station_id, ts, lat, lon,
         CAST(timezone('UTC', ts) AS DATE) AS date,
         CASE WHEN NOT isnan(temp_primary) AND temp_primary <> -9999 THEN temp_primary END AS tp,
         CASE WHEN NOT isnan(temp_secondary) AND temp_secondary <> -9999 THEN temp_secondary END AS tsec,
         CASE WHEN NOT isnan(rain) AND rain <> -9999 THEN rain END AS rain,
         CASE WHEN NOT isnan(vapour_pressure) AND vapour_pressure <> -9999 THEN vapour_pressure END AS vp,
         CASE WHEN NOT isnan(wind) AND wind <> -9999 THEN wind END AS wind
  FROM station_readings WHERE ts IS NOT NULL
"""

STATION_FORCING_SQL = f"""
WITH r AS ({_STATION_CLEAN_SQL}),
k AS (SELECT *, coalesce(tsec, tp) AS temperature FROM r
      WHERE round_even(lat * 100, 0) / 100 = -35.12e0 AND round_even(lon * 100, 0) / 100 = 149.02e0)
SELECT date, coalesce(sum(rain), 0.0) AS precipitation, CAST(NULL AS DOUBLE) AS runoff,
       min(temperature) AS minimum_temperature, max(temperature) AS maximum_temperature,
       CAST(NULL AS DOUBLE) AS soil_moisture, CAST(NULL AS DOUBLE) AS vegetation_growth,
       CAST(NULL AS DOUBLE) AS vegetation_leaf_area, avg(vp) AS vp_eff, avg(wind) AS u_avg,
       CAST(NULL AS DOUBLE) AS srad
FROM k GROUP BY date
"""

DAILY_STATION_WEATHER_SQL = f"""
WITH r AS ({_STATION_CLEAN_SQL})
SELECT station_id, date, coalesce(sum(rain), 0.0) AS precipitation,
       min(coalesce(tsec, tp)) AS minimum_temperature, max(coalesce(tsec, tp)) AS maximum_temperature,
       avg(vp) AS vp_eff, avg(wind) AS u_avg, count(*) AS n_readings
FROM r GROUP BY station_id, date
"""

_TIME_TEXT_OK = (
    "(regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?')"
    " AND try_cast(replace(regexp_replace(trim(time_text), 'Z$', ''), 'T', ' ') AS TIMESTAMP) IS NOT NULL)"
)

SENSOR_FILE_QUARANTINE_SQL = f"""
WITH l AS (
  SELECT file_name, regexp_replace(file_name, '\\.csv$', '') AS sensor, line_no,
         (trim(time_text) <> '' AND NOT coalesce({_TIME_TEXT_OK}, false)) AS bad
  FROM sensor_file_rows WHERE file_name GLOB 'WS-*.csv')
SELECT file_name, sensor, count(*) AS n_lines, CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS n_bad_times,
       min(CASE WHEN bad THEN line_no END) AS first_bad_line
FROM l GROUP BY file_name, sensor HAVING sum(CASE WHEN bad THEN 1 ELSE 0 END) > 0
"""

SENSOR_FILE_READINGS_SQL = f"""
WITH q AS ({SENSOR_FILE_QUARANTINE_SQL}),
l AS (
  SELECT regexp_replace(file_name, '\\.csv$', '') AS sensor, line_no,
         CAST(replace(regexp_replace(trim(time_text), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS ts,
         coalesce(CASE WHEN NOT isnan(vwc1_pct) THEN vwc1_pct END,
                  CASE WHEN NOT isnan(vwc1_frac) THEN vwc1_frac END * 100) AS p1,
         coalesce(CASE WHEN NOT isnan(vwc2_pct) THEN vwc2_pct END,
                  CASE WHEN NOT isnan(vwc2_frac) THEN vwc2_frac END * 100) AS p2
  FROM sensor_file_rows
  WHERE file_name GLOB 'WS-*.csv' AND trim(time_text) <> ''
    AND file_name NOT IN (SELECT file_name FROM q)),
m AS (
  SELECT sensor, line_no, ts,
         CASE WHEN p1 BETWEEN 0 AND 100 THEN p1 END AS vwc1,
         CASE WHEN p2 BETWEEN 0 AND 100 THEN p2 END AS vwc2
  FROM l)
SELECT sensor, line_no, ts, vwc1, vwc2, vwc1 * 100.0 / 100.0 + vwc2 * 100.0 / 100.0 AS soil_moisture_mm FROM m
"""

DAILY_SOIL_MOISTURE_SQL = f"""
WITH r AS ({SENSOR_FILE_READINGS_SQL})
SELECT sensor, CAST(ts AS DATE) AS date, avg(soil_moisture_mm) AS soil_moisture
FROM r GROUP BY sensor, CAST(ts AS DATE)
"""

_FORCING_ROWS_SQL = f"""
WITH w AS ({STATION_FORCING_SQL}),
s AS ({DAILY_SOIL_MOISTURE_SQL}),
live AS (SELECT sensor FROM s GROUP BY sensor HAVING count(soil_moisture) > 0),
j AS (
  SELECT live.sensor, w.date, w.precipitation, w.minimum_temperature, w.maximum_temperature,
         s.soil_moisture, w.vp_eff, w.u_avg
  FROM live CROSS JOIN w LEFT JOIN s ON s.sensor = live.sensor AND s.date = w.date),
g AS (
  SELECT *, soil_moisture - lag(soil_moisture) OVER (PARTITION BY sensor ORDER BY date) AS gain,
         date_diff('day', lag(date) OVER (PARTITION BY sensor ORDER BY date), date) AS step
  FROM j)
"""

FORCING_PER_SENSOR_SQL = _FORCING_ROWS_SQL + """
SELECT sensor, date, precipitation,
       CASE WHEN precipitation > 0 AND gain IS NOT NULL THEN greatest(0.0, precipitation - greatest(gain, 0.0)) END AS runoff,
       minimum_temperature, maximum_temperature, soil_moisture,
       CAST(NULL AS DOUBLE) AS vegetation_growth, CAST(NULL AS DOUBLE) AS vegetation_leaf_area,
       vp_eff, u_avg, CAST(NULL AS DOUBLE) AS srad
FROM g
"""

SITE_FORCING_CSV_EXPORT_SQL = f"""
SELECT sensor, row_number() OVER (PARTITION BY sensor ORDER BY date) - 1 AS row_no, * EXCLUDE (sensor)
FROM ({FORCING_PER_SENSOR_SQL})
"""

RUNOFF_CONSECUTIVE_DAYS_SQL = _FORCING_ROWS_SQL + """
, c AS (SELECT *, CASE WHEN step = 1 THEN gain END AS gain1 FROM g)
SELECT sensor, date, precipitation, soil_moisture, gain1 AS gain,
       CASE WHEN precipitation > 0 AND gain1 IS NOT NULL THEN greatest(0.0, precipitation - greatest(gain1, 0.0)) END AS runoff
FROM c
"""

FORCING_BY_SITE_SQL = f"""
WITH d AS ({DAILY_STATION_WEATHER_SQL}),
s AS ({DAILY_SOIL_MOISTURE_SQL}),
live AS (SELECT sensor FROM s GROUP BY sensor HAVING count(soil_moisture) > 0),
ps AS (
  SELECT live.sensor, p.site_id, ws.station_id
  FROM live JOIN soil_probes p ON p.sensor = live.sensor
  JOIN weather_stations ws ON ws.site_id = p.site_id AND ws.role = 'main'),
j AS (
  SELECT ps.sensor, ps.site_id, d.date, d.precipitation, d.minimum_temperature, d.maximum_temperature,
         s.soil_moisture, d.vp_eff, d.u_avg
  FROM ps JOIN d ON d.station_id = ps.station_id
  LEFT JOIN s ON s.sensor = ps.sensor AND s.date = d.date),
g AS (SELECT *, soil_moisture - lag(soil_moisture) OVER (PARTITION BY sensor ORDER BY date) AS gain FROM j)
SELECT sensor, site_id, date, precipitation,
       CASE WHEN precipitation > 0 AND gain IS NOT NULL THEN greatest(0.0, precipitation - greatest(gain, 0.0)) END AS runoff,
       minimum_temperature, maximum_temperature, soil_moisture, vp_eff, u_avg
FROM g
"""

FORCING_RUN_REPORT_SQL = f"""
WITH f AS ({FORCING_PER_SENSOR_SQL}),
q AS ({SENSOR_FILE_QUARANTINE_SQL}),
s AS ({DAILY_SOIL_MOISTURE_SQL}),
live AS (SELECT sensor FROM s GROUP BY sensor HAVING count(soil_moisture) > 0),
files AS (SELECT DISTINCT file_name, regexp_replace(file_name, '\\.csv$', '') AS sensor
          FROM sensor_file_rows WHERE file_name GLOB 'WS-*.csv'),
c AS (SELECT sensor, count(*) AS n_days, count(soil_moisture) AS n_sm FROM f GROUP BY sensor),
st AS (
  SELECT files.sensor,
         CASE WHEN files.file_name IN (SELECT file_name FROM q) THEN 'failed'
              WHEN files.sensor NOT IN (SELECT sensor FROM live) THEN 'skipped'
              ELSE 'written' END AS status
  FROM files)
SELECT st.sensor, st.status,
       CASE WHEN st.status = 'written' THEN coalesce(c.n_days, 0) END AS n_days,
       CASE WHEN st.status = 'written' THEN coalesce(c.n_sm, 0) END AS n_days_with_soil_moisture
FROM st LEFT JOIN c ON c.sensor = st.sensor
"""
