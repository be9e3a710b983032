"""Station resampling and the main-plus-backup weather merge.

Each site has a ``main`` station and usually a ``backup`` about 1 km away.
Readings are floored to a UTC grid (24 hours by default); per site and bin
the merged series takes each variable from the main station, else from the
backup; temperature prefers the main primary thermometer, then the main
secondary, then the backup secondary.  Rain is never added across stations:
it is the main station's whenever the main has rows in the bin, unless its
logger has no rain column at all.

Plan shape: readings are first reduced to sums and counts per station and
bin; only these meet the station registry, however large it is.  A single
aggregate keyed by ``(site_id, bin)`` then computes both stations' means
side by side, so no two resampled tables are joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.clean import clean_measure, finite, nan_to_null, python_round2, round2_half_even
from paddock.functions.physics import saturation_vapour_pressure
from paddock.functions.time import MICROS_PER_SECOND, floor_to_step, parse_step, utc_date
from paddock.operators.fill import carry_forward
from paddock.sources.csv import scan_station_directory
from paddock.sources.sinks import read_keyed_csv, write_keyed_csv
from paddock.sources.tables import Tables

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600
MEAN_COLUMNS = ("temp_primary", "temp_secondary", "pressure", "rh", "vapour_pressure", "wind")

MERGED_COLUMNS = [
    "datetime_utc", "air_temp_c", "atmospheric_pressure_kpa", "relative_humidity_pct",
    "vapor_pressure_kpa", "wind_speed_ms", "fallen_rain_mm", "es_kpa", "vpd_kpa",
]

MISSINGNESS_COLUMNS = {
    "temp": "air_temp_c", "press": "atmospheric_pressure_kpa", "rh": "relative_humidity_pct",
    "vp": "vapor_pressure_kpa", "vpd": "vpd_kpa", "wind": "wind_speed_ms", "rain": "fallen_rain_mm",
}


def station_bins(readings: DataFrame, step: str | int = DAY_SECONDS, mask_infinite: bool = False) -> DataFrame:
    """Per station and UTC bin: means of the meteorological variables, summed rain and row count.

    NaN and NULL are skipped; ``-9999`` is kept as a value.  Rain is 0 when
    the bin has no rain value.  With ``mask_infinite`` an infinite bin value
    (from an infinite reading) becomes NULL after aggregating.
    """
    seconds = parse_step(step)
    bins = (
        readings.where(F.col("ts").isNotNull())
        .groupBy("station_id", floor_to_step("ts", seconds).alias("bin_start"))
        .agg(
            *[F.avg(nan_to_null(c)).alias(c) for c in MEAN_COLUMNS],
            F.coalesce(F.sum(nan_to_null("rain")), F.lit(0.0)).alias("rain"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )
    if mask_infinite:
        bins = bins.withColumns({c: finite(c) for c in (*MEAN_COLUMNS, "rain")})
    return bins


def site_roles(stations: DataFrame) -> DataFrame:
    """``station_id, site_id, role`` of main and backup stations of sites that have a main station."""
    roles = stations.where(F.col("role").isin("main", "backup")).select("station_id", "site_id", "role")
    sites_with_main = stations.where(F.col("role") == F.lit("main")).select("site_id")
    return roles.join(sites_with_main, "site_id", "left_semi")


def site_at(stations: DataFrame, lat: float, lon: float) -> DataFrame:
    """Stations of the site whose main station's surveyed position rounds to ``(lat, lon)``.

    Where several farms' main stations round to it, the one with the smallest ``site_id`` counts.
    """
    target = stations.where(
        (F.col("role") == F.lit("main"))
        & (round2_half_even("lat") == F.lit(python_round2(lat)))
        & (round2_half_even("lon") == F.lit(python_round2(lon)))
    ).agg(F.min("site_id").alias("site_id"))
    return stations.join(target, "site_id", "left_semi")


def _station_sums(readings: DataFrame, roles: DataFrame, seconds: int, columns: tuple[str, ...],
                  clean: Callable[[str], Column]) -> DataFrame:
    """Sum and number of the clean values per station and bin, with the station's site and role.

    ``rain_recorded`` is false where no reading comes from a logger with a rain column (see ``scan_station_directory``).
    """
    recorded = F.coalesce("rain_recorded", F.lit(True)) if "rain_recorded" in readings.columns else F.lit(True)
    sums = readings.where(F.col("ts").isNotNull()).groupBy(
        "station_id", floor_to_step("ts", seconds).alias("bin_start")
    ).agg(*[f(clean(c)).alias(f"{name}_{c}") for c in columns for name, f in (("sum", F.sum), ("n", F.count))],
          F.bool_or(recorded).alias("rain_recorded"))
    return sums.join(roles, "station_id")


def _role_mean(c: str, role: str) -> Column:
    """Mean over the readings of a site's stations of one role, from ``_station_sums``."""
    of_role = F.col("role") == F.lit(role)
    return F.try_divide(F.sum(F.when(of_role, F.col(f"sum_{c}"))), F.sum(F.when(of_role, F.col(f"n_{c}"))))


def _merge_bins(readings: DataFrame, roles: DataFrame, seconds: int, mask_infinite: bool = False) -> DataFrame:
    def rain(role: str) -> Column:
        of_role = F.col("role") == F.lit(role)
        return F.when(F.count_if(of_role & F.col("rain_recorded")) > 0, F.coalesce(F.sum(F.when(of_role, F.col("sum_rain"))), F.lit(0.0)))

    mask = finite if mask_infinite else F.col
    sums = _station_sums(readings, roles, seconds, (*MEAN_COLUMNS, "rain"), nan_to_null)
    binned = sums.groupBy("site_id", F.col("bin_start").alias("datetime_utc")).agg(
        *[_role_mean(c, role).alias(f"{role[0]}_{c}") for role in ("main", "backup") for c in MEAN_COLUMNS],
        rain("main").alias("m_rain"), rain("backup").alias("b_rain"),
    )
    binned = binned.withColumns({c: mask(c) for c in binned.columns if c.startswith(("m_", "b_"))})
    merged = binned.select(
        "site_id", "datetime_utc",
        F.coalesce("m_temp_primary", "m_temp_secondary", "b_temp_secondary").alias("air_temp_c"),
        F.coalesce("m_pressure", "b_pressure").alias("atmospheric_pressure_kpa"),
        F.coalesce("m_rh", "b_rh").alias("relative_humidity_pct"),
        F.coalesce("m_vapour_pressure", "b_vapour_pressure").alias("_vp"),
        F.coalesce("m_wind", "b_wind").alias("wind_speed_ms"),
        F.coalesce("m_rain", "b_rain").alias("fallen_rain_mm"),
    )
    es = saturation_vapour_pressure("air_temp_c")
    with_es = merged.withColumn("es_kpa", es)
    vp = F.coalesce(F.col("_vp"), F.col("relative_humidity_pct") / F.lit(100.0) * F.col("es_kpa"))
    return with_es.withColumn("vapor_pressure_kpa", vp).withColumn(
        "vpd_kpa", F.col("es_kpa") - F.col("vapor_pressure_kpa")
    )


def site_gap_filled_weather(readings: DataFrame, stations: DataFrame,
                            step: str | int = DAY_SECONDS, mask_infinite: bool = False) -> DataFrame:
    """The main-plus-backup merge for every site with a main station, keyed by ``site_id``."""
    merged = _merge_bins(readings, site_roles(stations), parse_step(step), mask_infinite)
    return merged.select("site_id", *MERGED_COLUMNS)


def gap_filled_weather(readings: DataFrame, stations: DataFrame, step: str | int = DAY_SECONDS,
                       lat: float = -35.12, lon: float = 149.02,
                       main: str | None = None, backup: str | None = None,
                       mask_infinite: bool = False) -> DataFrame:
    """One merged weather series, one row per bin.

    ``main`` and ``backup`` name the two stations by ``station_id``; without ``main`` they are those
    of the site whose main station stands at ``(lat, lon)``.  With ``mask_infinite`` a station's
    infinite bin value counts as missing, so the other station can fill it.
    """
    if main is None:
        roles = site_roles(site_at(stations, lat, lon))
    else:
        is_main = F.col("station_id") == F.lit(main)
        roles = stations.where(is_main | F.col("station_id").eqNullSafe(F.lit(backup))).select(
            "station_id", F.lit(0).cast("long").alias("site_id"), F.when(is_main, "main").otherwise("backup").alias("role"))
    merged = _merge_bins(readings, roles, parse_step(step), mask_infinite)
    return merged.select(*MERGED_COLUMNS)


def weather_missingness(merged: DataFrame) -> DataFrame:
    """Bin count and percent of bins missing each variable (bins neither station reported are not counted)."""
    n = F.count(F.lit(1))
    return merged.agg(
        n.alias("n"),
        *[F.try_divide(F.lit(100.0) * F.count_if(F.col(c).isNull()), n).alias(f"pct_missing_{k}")
          for k, c in MISSINGNESS_COLUMNS.items()],
    )


def weather_missingness_by_site(site_merged: DataFrame) -> DataFrame:
    """Per site: bin count and percent of bins missing each variable of its merged series."""
    n = F.count(F.lit(1))
    return site_merged.groupBy("site_id").agg(
        n.alias("n"),
        *[(F.lit(100.0) * F.count_if(F.col(c).isNull()) / n).alias(f"pct_missing_{k}")
          for k, c in MISSINGNESS_COLUMNS.items()],
    )


def weather_missingness_dense(merged: DataFrame, step: str | int = DAY_SECONDS) -> DataFrame:
    """Completeness over every bin of the grid from the first to the last bin.

    Absent bins count as missing in every variable; the grid is never
    materialised, only its size is computed.
    """
    step_us = parse_step(step) * MICROS_PER_SECOND
    first, last = F.min("datetime_utc"), F.max("datetime_utc")
    n_grid = ((F.unix_micros(last) - F.unix_micros(first)) / F.lit(step_us)).cast("long") + F.lit(1)
    aggs = merged.agg(
        F.coalesce(n_grid, F.lit(0)).alias("n"), F.count(F.lit(1)).alias("_present"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{k}") for k, c in MISSINGNESS_COLUMNS.items()],
    )
    return aggs.select(
        "n",
        *[F.try_divide(F.lit(100.0) * (F.col("n") - F.col("_present") + F.col(f"_null_{k}")), F.col("n"))
          .alias(f"pct_missing_{k}") for k in MISSINGNESS_COLUMNS],
    )


def forward_filled_weather(merged: DataFrame, max_bins: int = 2, step: str | int = DAY_SECONDS) -> DataFrame:
    """Carry temperature, vapour pressure and wind forward at most ``max_bins`` bins."""
    cols = ["air_temp_c", "vapor_pressure_kpa", "wind_speed_ms"]
    base = merged.select("datetime_utc", *cols)
    return carry_forward(base, "datetime_utc", cols, parse_step(step), max_bins)


def backup_temperature_regression_fill(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill a main station's missing hourly temperature from its backup through a per-site OLS line.

    The line ``main = a + b * backup`` is fitted with Spark's ``regr_*``
    aggregates over hours both stations reported (no fit with fewer than 2
    such hours or no spread in the backup temperature).
    """
    roles = stations.where(F.col("role").isin("main", "backup")).select("station_id", "site_id", "role")
    sums = _station_sums(readings, roles, HOUR_SECONDS, ("temp_primary", "temp_secondary"), clean_measure)
    hourly = sums.groupBy("site_id", "bin_start").agg(
        F.coalesce(_role_mean("temp_primary", "main"), _role_mean("temp_secondary", "main")).alias("main_temp"),
        _role_mean("temp_secondary", "backup").alias("backup_temp"),
    )
    both = hourly.where(F.col("main_temp").isNotNull() & F.col("backup_temp").isNotNull())
    fits = both.groupBy("site_id").agg(
        F.regr_count("main_temp", "backup_temp").alias("_n"),
        F.var_pop("backup_temp").alias("_var"),
        F.regr_slope("main_temp", "backup_temp").alias("_b"),
        F.regr_intercept("main_temp", "backup_temp").alias("_a"),
    ).select(
        "site_id",
        F.when((F.col("_n") >= 2) & (F.col("_var") > 0), F.col("_b")).alias("slope"),
        F.when((F.col("_n") >= 2) & (F.col("_var") > 0), F.col("_a")).alias("intercept"),
    )
    joined = hourly.join(fits, "site_id", "left")
    fitted = F.col("intercept") + F.col("slope") * F.col("backup_temp")
    source = (
        F.when(F.col("main_temp").isNotNull(), F.lit("main"))
        .when(F.col("slope").isNotNull() & F.col("backup_temp").isNotNull(), F.lit("fitted"))
        .otherwise(F.lit("missing"))
    )
    return joined.select(
        "site_id", "bin_start",
        F.when(source == F.lit("main"), F.col("main_temp"))
        .when(source == F.lit("fitted"), fitted).alias("air_temp_c"),
        source.alias("source"), "slope", "intercept",
    )


def station_daily_vpd(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: mean saturation and actual vapour pressure, mean and peak deficit."""
    cleaned = readings.where(F.col("ts").isNotNull()).select(
        "station_id", utc_date("ts").alias("date"),
        F.coalesce(clean_measure("temp_secondary"), clean_measure("temp_primary")).alias("_t"),
        clean_measure("vapour_pressure").alias("_vp"), clean_measure("rh").alias("_rh"),
    )
    per_reading = cleaned.withColumn("es", saturation_vapour_pressure("_t")).withColumn(
        "ea", F.coalesce(F.col("_vp"), F.col("_rh") / F.lit(100.0) * F.col("es"))
    ).withColumn("vpd", F.col("es") - F.col("ea"))
    return per_reading.groupBy("station_id", "date").agg(
        F.avg("es").alias("es_mean"), F.avg("ea").alias("ea_mean"),
        F.avg("vpd").alias("vpd_mean"), F.max("vpd").alias("vpd_max"),
    )


def write_gap_filled_weather(merged: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the merged series ordered by time (missing as ``NA``) and its missingness summary."""
    import os

    from paddock.sources.sinks import write_table_csv

    paths = {"series": os.path.join(out_dir, "gap_filled_weather_csv"),
             "missingness": os.path.join(out_dir, "weather_missingness_csv")}
    write_table_csv(merged.orderBy("datetime_utc"), paths["series"], mode=mode)
    write_table_csv(weather_missingness(merged), paths["missingness"], mode=mode)
    return paths


def merge_station_files(spark: SparkSession, directory: str, stations: DataFrame, out_dir: str,
                        step: str | int = DAY_SECONDS) -> DataFrame:
    """Merge each farm's weather from its loggers' CSV files and write one series per farm.

    ``directory`` holds one file per station, named for it.  A column that a file lacks is missing, so the
    other station fills it.  Of several stations of a farm and role the smallest ``station_id`` counts.  Each
    series is written as CSV under ``out_dir/site_id=<id>``, ordered by time, with ``NA`` for missing values.
    Returns all series as read back from there.
    """
    one = site_roles(stations).groupBy("site_id", "role").agg(F.min("station_id").alias("station_id"))
    readings = scan_station_directory(spark, directory)
    merged = _merge_bins(readings, one, parse_step(step)).select("site_id", *MERGED_COLUMNS)
    write_keyed_csv(merged, out_dir, ["site_id"], ["datetime_utc"])
    return read_keyed_csv(spark, out_dir, merged.schema)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def station_bins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_bins(Tables(spark, base_dir).station_readings)


def gap_filled_weather_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return gap_filled_weather(t.station_readings, t.weather_stations)


def site_gap_filled_weather_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return site_gap_filled_weather(t.station_readings, t.weather_stations)


def weather_missingness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_missingness(gap_filled_weather_job(spark, base_dir))


def weather_missingness_by_site_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_missingness_by_site(site_gap_filled_weather_job(spark, base_dir))


def weather_missingness_dense_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_missingness_dense(gap_filled_weather_job(spark, base_dir))


def forward_filled_weather_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forward_filled_weather(gap_filled_weather_job(spark, base_dir))


def backup_temperature_regression_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return backup_temperature_regression_fill(t.station_readings, t.weather_stations)


def station_daily_vpd_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_daily_vpd(Tables(spark, base_dir).station_readings)


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

def _nn(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def _bin(step_seconds: int) -> str:
    us = step_seconds * 1_000_000
    return f"to_timestamp(CAST(floor(epoch_us(ts) / {us}) AS BIGINT) * {step_seconds})"


def station_bins_sql(step_seconds: int = DAY_SECONDS) -> str:
    return f"""
SELECT station_id, {_bin(step_seconds)} AS bin_start,
       avg({_nn('temp_primary')}) AS temp_primary, avg({_nn('temp_secondary')}) AS temp_secondary,
       avg({_nn('pressure')}) AS pressure, avg({_nn('rh')}) AS rh,
       avg({_nn('vapour_pressure')}) AS vapour_pressure, avg({_nn('wind')}) AS wind,
       coalesce(sum({_nn('rain')}), 0.0) AS rain, count(*) AS n_readings
FROM station_readings WHERE ts IS NOT NULL GROUP BY ALL
"""


STATION_BINS_SQL = station_bins_sql()

_SITE_MERGE_SQL = f"""
b AS ({STATION_BINS_SQL}),
m AS (SELECT b.*, ws.site_id FROM b JOIN weather_stations ws ON ws.station_id = b.station_id AND ws.role = 'main'),
k AS (SELECT b.*, ws.site_id FROM b JOIN weather_stations ws ON ws.station_id = b.station_id AND ws.role = 'backup'
      WHERE ws.site_id IN (SELECT site_id FROM weather_stations WHERE role = 'main')),
j AS (
  SELECT coalesce(m.site_id, k.site_id) AS site_id, coalesce(m.bin_start, k.bin_start) AS datetime_utc,
         coalesce(m.temp_primary, m.temp_secondary, k.temp_secondary) AS air_temp_c,
         coalesce(m.pressure, k.pressure) AS atmospheric_pressure_kpa,
         coalesce(m.rh, k.rh) AS relative_humidity_pct,
         coalesce(m.vapour_pressure, k.vapour_pressure) AS vp0,
         coalesce(m.wind, k.wind) AS wind_speed_ms,
         coalesce(m.rain, k.rain) AS fallen_rain_mm
  FROM m FULL OUTER JOIN k ON k.site_id = m.site_id AND k.bin_start = m.bin_start),
e AS (SELECT *, 0.6108e0 * exp(17.27e0 * air_temp_c / (air_temp_c + 237.3e0)) AS es_kpa FROM j),
v AS (SELECT *, coalesce(vp0, relative_humidity_pct / 100e0 * es_kpa) AS vapor_pressure_kpa FROM e)
"""

SITE_GAP_FILLED_WEATHER_SQL = f"""
WITH {_SITE_MERGE_SQL}
SELECT site_id, datetime_utc, air_temp_c, atmospheric_pressure_kpa, relative_humidity_pct, vapor_pressure_kpa,
       wind_speed_ms, fallen_rain_mm, es_kpa, es_kpa - vapor_pressure_kpa AS vpd_kpa
FROM v
"""

GAP_FILLED_WEATHER_SQL = f"""
WITH {_SITE_MERGE_SQL}
SELECT datetime_utc, air_temp_c, atmospheric_pressure_kpa, relative_humidity_pct, vapor_pressure_kpa,
       wind_speed_ms, fallen_rain_mm, es_kpa, es_kpa - vapor_pressure_kpa AS vpd_kpa
FROM v
WHERE site_id = (SELECT min(site_id) FROM weather_stations WHERE role = 'main'
                  AND round_even(lat * 100, 0) / 100 = -35.12e0 AND round_even(lon * 100, 0) / 100 = 149.02e0)
"""

WEATHER_MISSINGNESS_SQL = f"""
SELECT count(*) AS n,
       100e0 * count_if(air_temp_c IS NULL) / count(*) AS pct_missing_temp,
       100e0 * count_if(atmospheric_pressure_kpa IS NULL) / count(*) AS pct_missing_press,
       100e0 * count_if(relative_humidity_pct IS NULL) / count(*) AS pct_missing_rh,
       100e0 * count_if(vapor_pressure_kpa IS NULL) / count(*) AS pct_missing_vp,
       100e0 * count_if(vpd_kpa IS NULL) / count(*) AS pct_missing_vpd,
       100e0 * count_if(wind_speed_ms IS NULL) / count(*) AS pct_missing_wind,
       100e0 * count_if(fallen_rain_mm IS NULL) / count(*) AS pct_missing_rain
FROM ({GAP_FILLED_WEATHER_SQL})
"""

WEATHER_MISSINGNESS_DENSE_SQL = f"""
WITH g AS ({GAP_FILLED_WEATHER_SQL}),
s AS (SELECT min(datetime_utc) AS lo, max(datetime_utc) AS hi FROM g),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS datetime_utc FROM s),
d AS (SELECT g.* EXCLUDE (datetime_utc), grid.datetime_utc FROM grid LEFT JOIN g ON g.datetime_utc = grid.datetime_utc)
SELECT count(*) AS n,
       100e0 * count_if(air_temp_c IS NULL) / count(*) AS pct_missing_temp,
       100e0 * count_if(atmospheric_pressure_kpa IS NULL) / count(*) AS pct_missing_press,
       100e0 * count_if(relative_humidity_pct IS NULL) / count(*) AS pct_missing_rh,
       100e0 * count_if(vapor_pressure_kpa IS NULL) / count(*) AS pct_missing_vp,
       100e0 * count_if(vpd_kpa IS NULL) / count(*) AS pct_missing_vpd,
       100e0 * count_if(wind_speed_ms IS NULL) / count(*) AS pct_missing_wind,
       100e0 * count_if(fallen_rain_mm IS NULL) / count(*) AS pct_missing_rain
FROM d
"""

FORWARD_FILLED_WEATHER_SQL = f"""
WITH g AS ({GAP_FILLED_WEATHER_SQL}),
c AS (
  SELECT g.datetime_utc,
    coalesce(g.air_temp_c,
      (SELECT h.air_temp_c FROM g h WHERE h.air_temp_c IS NOT NULL AND h.datetime_utc < g.datetime_utc
         AND h.datetime_utc >= g.datetime_utc - INTERVAL 2 DAY ORDER BY h.datetime_utc DESC LIMIT 1)) AS t,
    coalesce(g.vapor_pressure_kpa,
      (SELECT h.vapor_pressure_kpa FROM g h WHERE h.vapor_pressure_kpa IS NOT NULL AND h.datetime_utc < g.datetime_utc
         AND h.datetime_utc >= g.datetime_utc - INTERVAL 2 DAY ORDER BY h.datetime_utc DESC LIMIT 1)) AS vp,
    coalesce(g.wind_speed_ms,
      (SELECT h.wind_speed_ms FROM g h WHERE h.wind_speed_ms IS NOT NULL AND h.datetime_utc < g.datetime_utc
         AND h.datetime_utc >= g.datetime_utc - INTERVAL 2 DAY ORDER BY h.datetime_utc DESC LIMIT 1)) AS w,
    g.air_temp_c AS t0, g.vapor_pressure_kpa AS vp0, g.wind_speed_ms AS w0
  FROM g)
SELECT datetime_utc, t AS air_temp_c, vp AS vapor_pressure_kpa, w AS wind_speed_ms,
       CAST((t0 IS NULL AND t IS NOT NULL)::INT + (vp0 IS NULL AND vp IS NOT NULL)::INT
            + (w0 IS NULL AND w IS NOT NULL)::INT AS INTEGER) AS n_carried
FROM c
"""

BACKUP_TEMPERATURE_REGRESSION_FILL_SQL = f"""
WITH r AS (
  SELECT ws.site_id, ws.role, {_bin(HOUR_SECONDS)} AS bin_start,
         CASE WHEN NOT isnan(temp_primary) AND temp_primary <> -9999 THEN temp_primary END AS tp,
         CASE WHEN NOT isnan(temp_secondary) AND temp_secondary <> -9999 THEN temp_secondary END AS tsec
  FROM station_readings sr JOIN weather_stations ws ON ws.station_id = sr.station_id
  WHERE sr.ts IS NOT NULL AND ws.role IN ('main', 'backup')),
h AS (
  SELECT site_id, bin_start,
         coalesce(avg(CASE WHEN role = 'main' THEN tp END), avg(CASE WHEN role = 'main' THEN tsec END)) AS main_temp,
         avg(CASE WHEN role = 'backup' THEN tsec END) AS backup_temp
  FROM r GROUP BY site_id, bin_start),
f AS (
  SELECT site_id,
         CASE WHEN regr_count(main_temp, backup_temp) >= 2 AND var_pop(backup_temp) > 0
              THEN regr_slope(main_temp, backup_temp) END AS slope,
         CASE WHEN regr_count(main_temp, backup_temp) >= 2 AND var_pop(backup_temp) > 0
              THEN regr_intercept(main_temp, backup_temp) END AS intercept
  FROM h WHERE main_temp IS NOT NULL AND backup_temp IS NOT NULL GROUP BY site_id),
j AS (SELECT h.*, f.slope, f.intercept FROM h LEFT JOIN f ON f.site_id = h.site_id)
SELECT site_id, bin_start,
       CASE WHEN main_temp IS NOT NULL THEN main_temp
            WHEN slope IS NOT NULL AND backup_temp IS NOT NULL THEN intercept + slope * backup_temp END AS air_temp_c,
       CASE WHEN main_temp IS NOT NULL THEN 'main'
            WHEN slope IS NOT NULL AND backup_temp IS NOT NULL THEN 'fitted' ELSE 'missing' END AS source,
       slope, intercept
FROM j
"""

STATION_DAILY_VPD_SQL = """
WITH r AS (
  SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS date,
         coalesce(CASE WHEN NOT isnan(temp_secondary) AND temp_secondary <> -9999 THEN temp_secondary END,
                  CASE WHEN NOT isnan(temp_primary) AND temp_primary <> -9999 THEN temp_primary END) AS t,
         CASE WHEN NOT isnan(vapour_pressure) AND vapour_pressure <> -9999 THEN vapour_pressure END AS vp,
         CASE WHEN NOT isnan(rh) AND rh <> -9999 THEN rh END AS rh
  FROM station_readings WHERE ts IS NOT NULL),
e AS (SELECT *, 0.6108e0 * exp(17.27e0 * t / (t + 237.3e0)) AS es FROM r),
a AS (SELECT *, coalesce(vp, rh / 100e0 * es) AS ea FROM e)
SELECT station_id, date, avg(es) AS es_mean, avg(ea) AS ea_mean, avg(es - ea) AS vpd_mean, max(es - ea) AS vpd_max
FROM a GROUP BY station_id, date
"""

WEATHER_MISSINGNESS_BY_SITE_SQL = f"""
SELECT site_id, count(*) AS n,
       100e0 * count_if(air_temp_c IS NULL) / count(*) AS pct_missing_temp,
       100e0 * count_if(atmospheric_pressure_kpa IS NULL) / count(*) AS pct_missing_press,
       100e0 * count_if(relative_humidity_pct IS NULL) / count(*) AS pct_missing_rh,
       100e0 * count_if(vapor_pressure_kpa IS NULL) / count(*) AS pct_missing_vp,
       100e0 * count_if(vpd_kpa IS NULL) / count(*) AS pct_missing_vpd,
       100e0 * count_if(wind_speed_ms IS NULL) / count(*) AS pct_missing_wind,
       100e0 * count_if(fallen_rain_mm IS NULL) / count(*) AS pct_missing_rain
FROM ({SITE_GAP_FILLED_WEATHER_SQL}) GROUP BY site_id
"""
