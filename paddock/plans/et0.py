"""Daily reference evapotranspiration, FAO-56 Penman-Monteith form.

Inputs are the merged weather series (24-hour bins) and the probes' filled
daily lux.  Per UTC date: mean air temperature ``t``, wind ``u2`` and vapour
pressure ``ea`` over the date's bins, and the mean of all probes' filled
lux.  Then ``rs = lux * 0.0079 * exposure / 1e6``, ``rn = 0.77 * rs``, Tetens
``es``, the slope ``delta``, ``gamma = 0.066`` and ET0 in mm/day.  Any
missing input makes the dependent outputs NULL; ET0 is not floored at 0.

Note on ``exposure_seconds``: the default of 8 s leaves the radiation term
about 10,800 times smaller than a whole day of exposure (86,400 s) would,
so ET0 is then driven almost entirely by the aerodynamic term.

Lux is reduced to one row per date (or site and date) before it meets the
weather, so the join never fans out over probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.physics import (
    DEFAULT_EXPOSURE_S,
    NET_RADIATION_FACTOR,
    PSYCHROMETRIC_GAMMA,
    penman_monteith_et0,
    saturation_vapour_pressure,
    solar_radiation_rs,
    vapour_curve_slope,
)
from paddock.functions.time import utc_date
from paddock.plans.gapfill import filled_lux_extract, gap_filled_sensor_days
from paddock.plans.weather import gap_filled_weather, site_gap_filled_weather
from paddock.sources.tables import Tables

ET0_COLUMNS = ["date", "t", "u2", "ea", "lux", "rs", "rn", "delta", "es", "gamma", "et0"]


def _et0_columns(daily: DataFrame, exposure_seconds: float) -> DataFrame:
    out = daily.withColumns({
        "rs": solar_radiation_rs("lux", exposure_seconds),
        "es": saturation_vapour_pressure("t"),
        "gamma": F.lit(PSYCHROMETRIC_GAMMA),
    })
    out = out.withColumns({
        "rn": F.lit(NET_RADIATION_FACTOR) * F.col("rs"),
        "delta": vapour_curve_slope("es", "t"),
    })
    return out.withColumn("et0", penman_monteith_et0("delta", "rn", "gamma", "t", "u2", "es", "ea"))


def daily_et0(weather: DataFrame, filled_lux: DataFrame, keys: list[str] | None = None,
              exposure_seconds: float = DEFAULT_EXPOSURE_S) -> DataFrame:
    """Daily ET0 per ``keys`` (none, or ``["site_id"]``) and UTC date of the weather bins."""
    keys = keys or []
    met = weather.groupBy(*keys, utc_date("datetime_utc").alias("date")).agg(
        F.avg("air_temp_c").alias("t"),
        F.avg("wind_speed_ms").alias("u2"),
        F.avg("vapor_pressure_kpa").alias("ea"),
    )
    lux = filled_lux.groupBy(*keys, "date").agg(F.avg("lux").alias("lux"))
    daily = met.join(lux, [*keys, "date"], "left")
    return _et0_columns(daily, exposure_seconds).select(*keys, *ET0_COLUMNS)


def et0_preview(et0: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` earliest days of the ET0 series, date and ET0 only (a top-n, not a full sort)."""
    return et0.orderBy("date").limit(n).select("date", "et0")


def site_filled_lux(filled_lux: DataFrame, probes: DataFrame) -> DataFrame:
    """Filled daily lux with the probe's ``site_id``; probes missing from the registry are dropped."""
    return filled_lux.join(probes.select("sensor", "site_id"), "sensor")


def write_daily_et0(et0: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the daily ET0 table as CSV ordered by date, missing values as ``NA``."""
    from paddock.sources.sinks import write_table_csv

    write_table_csv(et0.orderBy("date"), path, mode=mode)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _filled_lux(t: Tables) -> DataFrame:
    return filled_lux_extract(gap_filled_sensor_days(t.sensor_readings, t.sensor_archive))


def daily_et0_job(spark: SparkSession, base_dir: str, exposure_seconds: float = DEFAULT_EXPOSURE_S) -> DataFrame:
    t = Tables(spark, base_dir)
    weather = gap_filled_weather(t.station_readings, t.weather_stations)
    return daily_et0(weather, _filled_lux(t), exposure_seconds=exposure_seconds)


def daily_et0_full_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_et0_job(spark, base_dir, exposure_seconds=86_400)


def et0_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return et0_preview(daily_et0_job(spark, base_dir))


def site_daily_et0_job(spark: SparkSession, base_dir: str,
                       exposure_seconds: float = DEFAULT_EXPOSURE_S) -> DataFrame:
    t = Tables(spark, base_dir)
    weather = site_gap_filled_weather(t.station_readings, t.weather_stations)
    lux = site_filled_lux(_filled_lux(t), t.soil_probes)
    return daily_et0(weather, lux, ["site_id"], exposure_seconds)


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

def _et0_sql(weather_sql: str, lux_sql: str, keys: str = "", exposure: float = 8.0) -> str:
    k = f"{keys}, " if keys else ""
    join = " AND ".join([f"l.{x.strip()} = m.{x.strip()}" for x in keys.split(",") if x.strip()] + ["l.date = m.date"])
    return f"""
WITH w AS ({weather_sql}),
m AS (SELECT {k}CAST(timezone('UTC', datetime_utc) AS DATE) AS date, avg(air_temp_c) AS t,
             avg(wind_speed_ms) AS u2, avg(vapor_pressure_kpa) AS ea FROM w GROUP BY ALL),
l AS (SELECT {k}date, avg(lux) AS lux FROM ({lux_sql}) GROUP BY ALL),
j AS (SELECT m.*, l.lux FROM m LEFT JOIN l ON {join}),
r AS (SELECT *, lux * 0.0079e0 * {float(exposure)}e0 / 1e6 AS rs,
             0.6108e0 * exp(17.27e0 * t / (t + 237.3e0)) AS es, 0.066e0 AS gamma FROM j),
s AS (SELECT *, 0.77e0 * rs AS rn, 4098e0 * es / pow(t + 237.3e0, 2) AS delta FROM r)
SELECT {k}date, t, u2, ea, lux, rs, rn, delta, es, gamma,
       (0.408e0 * delta * rn + gamma * (900e0 / (t + 273e0)) * u2 * (es - ea)) / (delta + gamma * (1e0 + 0.34e0 * u2)) AS et0
FROM s
"""


def _sql_inputs():
    from paddock.plans.gapfill import FILLED_LUX_EXTRACT_SQL
    from paddock.plans.weather import GAP_FILLED_WEATHER_SQL, SITE_GAP_FILLED_WEATHER_SQL

    site_lux = f"SELECT f.*, p.site_id FROM ({FILLED_LUX_EXTRACT_SQL}) f JOIN soil_probes p ON p.sensor = f.sensor"
    return GAP_FILLED_WEATHER_SQL, SITE_GAP_FILLED_WEATHER_SQL, FILLED_LUX_EXTRACT_SQL, site_lux


_W, _SW, _L, _SL = _sql_inputs()

DAILY_ET0_SQL = _et0_sql(_W, _L)
DAILY_ET0_FULL_DAY_SQL = _et0_sql(_W, _L, exposure=86400.0)
ET0_PREVIEW_SQL = f"SELECT date, et0 FROM ({DAILY_ET0_SQL}) ORDER BY date LIMIT 6"
SITE_DAILY_ET0_SQL = _et0_sql(_SW, _SL, keys="site_id")
