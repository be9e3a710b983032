"""Season tables of whole farms: forcing without avoidable gaps, water balance, and weather from neighbouring farms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.clean import clean_measure, decimal_text, nan_to_null
from paddock.functions.physics import runoff
from paddock.functions.time import utc_date
from paddock.operators.reshape import to_long
from paddock.plans.et0 import _et0_sql, daily_et0, site_filled_lux
from paddock.plans.forcing import DAILY_STATION_WEATHER_SQL, daily_station_weather
from paddock.plans.gapfill import FILLED_LUX_EXTRACT_SQL, filled_lux_extract, gap_filled_sensor_days
from paddock.plans.ingest import INGEST_SENSOR_EXPORT_SQL, STATION_MEASURES, ingest_sensor_export
from paddock.plans.soil_response import farm_stations
from paddock.plans.weather import SITE_GAP_FILLED_WEATHER_SQL, site_gap_filled_weather
from paddock.sources.tables import Tables

DAILY_WEATHER = ["precipitation", "minimum_temperature", "maximum_temperature", "vp_eff", "u_avg"]
EARTH_RADIUS_KM = 6371.0
#: MJ/m² of a day for each lux of its mean illuminance: 120 lux count as one W/m².
RADIATION_PER_LUX = 86_400 / 120 / 1e6


def farm_daily_weather(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily weather per farm: each value from the main station, else from the backup."""
    daily = daily_station_weather(readings).join(farm_stations(stations), "station_id")
    of = lambda role, c: F.max(F.when(F.col("role") == role, F.col(c)))
    return daily.groupBy("site_id", "date").agg(*[F.coalesce(of("main", c), of("backup", c)).alias(c) for c in DAILY_WEATHER])


def _every_day(rows: DataFrame, key: str) -> DataFrame:
    """One row per key and date from its first to its last date."""
    return rows.groupBy(key).agg(F.min("date").alias("_a"), F.max("date").alias("_b")).select(
        key, F.explode(F.sequence("_a", "_b")).alias("date"))


def daily_soil_water(landed: DataFrame, archive: DataFrame) -> DataFrame:
    """Mean soil water (mm) per probe and UTC day, from the current export, else from the older one.

    A reading counts if both depths lie above 0 and up to 100 %. Repeated rows of the older export count once.
    """
    good = lambda c: F.when((F.col(c) > 0) & (F.col(c) <= 100), F.col(c))
    mean = lambda rows, name: rows.groupBy("sensor", utc_date("ts").alias("date")).agg(F.avg(good("vwc1") + good("vwc2")).alias(name))
    older = archive.where("ts IS NOT NULL").dropDuplicates(["sensor", "ts"]).select(
        "sensor", "ts", decimal_text("vwc1_text").alias("vwc1"), decimal_text("vwc2_text").alias("vwc2"))
    both = mean(landed, "current").join(mean(older, "archive"), ["sensor", "date"], "full")
    source = F.when(F.col("current").isNotNull(), "current").when(F.col("archive").isNotNull(), "archive")
    return both.select("sensor", "date", F.coalesce("current", "archive").alias("soil_moisture"), source.alias("soil_source")).where(
        "soil_moisture IS NOT NULL")


def gap_filled_forcing(weather: DataFrame, soil: DataFrame, lux: DataFrame, probes: DataFrame, keep_gain: bool = False) -> DataFrame:
    """Model forcing for every probe with any soil moisture, on every day of its farm's weather.

    ``weather`` comes from ``farm_daily_weather``, ``soil`` from ``daily_soil_water``, ``lux`` holds filled
    daily means. The gain in soil moisture is against the day before; runoff is unknown without it or rain.
    """
    live = probes.select("sensor", "site_id").join(soil.select("sensor").distinct(), "sensor", "left_semi")
    rows = live.join(_every_day(weather, "site_id"), "site_id").join(weather, ["site_id", "date"], "left").join(
        soil, ["sensor", "date"], "left").join(lux.select("sensor", "date", (F.col("lux") * RADIATION_PER_LUX).alias("srad")), ["sensor", "date"], "left")
    before = F.lag("soil_moisture").over(Window.partitionBy("sensor").orderBy("date"))
    rows = rows.withColumn("gain", F.col("soil_moisture") - before).withColumn("runoff", runoff("precipitation", "gain"))
    return rows.select("sensor", "site_id", "date", "precipitation", "runoff", "minimum_temperature", "maximum_temperature",
                       "soil_moisture", "vp_eff", "u_avg", "srad", "soil_source", *(["gain"] if keep_gain else []))


def farm_water_balance(forcing: DataFrame, et0: DataFrame) -> DataFrame:
    """Rain less evapotranspiration and the mean change in soil water, per farm and day; null if one is unknown.

    ``forcing`` comes from ``gap_filled_forcing`` with its gain, ``et0`` from ``daily_et0`` by farm.
    """
    farm = forcing.groupBy("site_id", "date").agg(
        F.max("precipitation").alias("rain_mm"), F.avg("gain").alias("storage_change_mm"), F.count("gain").alias("n_probes"))
    joined = farm.join(et0.select("site_id", "date", F.col("et0").alias("et0_mm")), ["site_id", "date"], "left")
    return joined.select("site_id", "date", "rain_mm", "et0_mm", "storage_change_mm", "n_probes",
                         (F.col("rain_mm") - F.col("et0_mm") - F.col("storage_change_mm")).alias("balance_mm"))


def sites_within(sites: DataFrame, max_km: float) -> DataFrame:
    """Pairs of sites at most ``max_km`` apart: ``site_id``, ``from_site_id``, ``distance_km``, both ways.

    Sites meet by cells of a grid through the globe whose edge is that distance, so each one is compared
    with its own and the adjacent cells only. Sites without finite coordinates are in no pair.
    """
    edge = max(2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2), 1e-9) * 1.000001
    lat, lon = F.radians("lat"), F.radians("lon")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    known = sites.where("abs(lat) <= 90 AND abs(lon) < double('infinity')").select(
        "site_id", lat.alias("lat"), lon.alias("lon"), *[F.floor(c / edge).alias(n) for n, c in place.items()])
    near = lambda c: F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)).alias(c)
    others = known.select(F.col("site_id").alias("from_site_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), near("x"), "y", "z")
    others = others.select("from_site_id", "lat2", "lon2", "x", near("y"), "z").select("from_site_id", "lat2", "lon2", "x", "y", near("z"))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    pairs = known.join(others, ["x", "y", "z"]).where("site_id <> from_site_id")
    return pairs.select("site_id", "from_site_id", (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).alias("distance_km")).where(
        F.col("distance_km") <= max_km)


def regional_weather_fill(readings: DataFrame, stations: DataFrame, sites: DataFrame, max_km: float = 300) -> DataFrame:
    """Daily weather of every farm in long form; what its stations missed comes from the nearest farm that has it.

    Of farms at one distance the smallest id counts. Filled values are not passed on. ``from_site_id`` and
    ``distance_km`` say where a value comes from; they are null where no farm has one.
    """
    weather = farm_daily_weather(readings, stations).join(sites.select("site_id"), "site_id", "left_semi")
    days = _every_day(weather, "site_id").join(weather, ["site_id", "date"], "left")
    rows = to_long(days, ["site_id", "date"], {c: c for c in DAILY_WEATHER})
    own = rows.where("value IS NOT NULL")
    offers = own.select(F.col("site_id").alias("from_site_id"), "date", "variable", F.col("value").alias("v"))
    found = rows.where("value IS NULL").join(sites_within(sites, max_km), "site_id").join(
        offers, ["from_site_id", "date", "variable"]).groupBy("site_id", "date", "variable").agg(
        F.min(F.struct("distance_km", "from_site_id", "v")).alias("best"))
    filled = rows.where("value IS NULL").drop("value").join(found, ["site_id", "date", "variable"], "left")
    return own.select("site_id", "date", "variable", "value", F.col("site_id").alias("from_site_id"), F.lit(0.0).alias("distance_km")).unionByName(
        filled.select("site_id", "date", "variable", F.col("best.v").alias("value"), "best.from_site_id", "best.distance_km"))


def soil_moisture_revisions(readings: DataFrame) -> DataFrame:
    """Every state that a probe day's mean soil water had, by the day on which readings arrived.

    Each time counts by its latest delivery so far, ties to the larger ``export_row``. An arrival changes
    the day's sum by what its reading adds to the one it replaces, so a state needs only the arrivals up to it.
    """
    good = lambda c: F.when(nan_to_null(c).between(0, 100), F.col(c))
    arrived = readings.where("ts IS NOT NULL").groupBy("sensor", "ts", utc_date("received_at").alias("valid_from")).agg(
        F.max_by(F.struct((good("vwc1") + good("vwc2")).alias("mm")), F.struct("received_at", "export_row")).alias("new"))
    before = Window.partitionBy("sensor", "ts").orderBy("valid_from")
    changes = arrived.withColumns({"old": F.lag("new").over(before)})
    value = lambda c: F.coalesce(F.col(f"{c}.mm"), F.lit(0.0))
    known = lambda c: F.when(F.col(f"{c}.mm").isNotNull(), 1).otherwise(0)
    by_day = changes.groupBy("sensor", utc_date("ts").alias("date"), "valid_from").agg(
        F.sum(F.when(F.col("old").isNull(), 1).otherwise(0)).alias("n"), F.sum(known("new") - known("old")).alias("n_known"),
        F.sum(value("new") - value("old")).alias("mm"))
    order = Window.partitionBy("sensor", "date").orderBy("valid_from")
    total = lambda c: F.sum(c).over(order)
    return by_day.select(
        "sensor", "date", F.row_number().over(order).alias("revision"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        total("n").alias("n_readings"), F.when(total("n_known") > 0, total("mm") / total("n_known")).alias("soil_moisture"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _lux(t: Tables) -> DataFrame:
    return filled_lux_extract(gap_filled_sensor_days(t.sensor_readings, t.sensor_archive))


def gap_filled_forcing_job(spark: SparkSession, base_dir: str, keep_gain: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    soil = daily_soil_water(ingest_sensor_export(t.sensor_readings, t.soil_probes), t.sensor_archive)
    return gap_filled_forcing(farm_daily_weather(t.station_readings, t.weather_stations), soil, _lux(t), t.soil_probes, keep_gain)


def farm_water_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stations = t.weather_stations.join(farm_stations(t.weather_stations).select("station_id"), "station_id", "left_semi")
    clean = t.station_readings.withColumns({c: clean_measure(c) for c in STATION_MEASURES})
    et0 = daily_et0(site_gap_filled_weather(clean, stations), site_filled_lux(_lux(t), t.soil_probes), ["site_id"], 86_400)
    return farm_water_balance(gap_filled_forcing_job(spark, base_dir, keep_gain=True), et0)


def regional_weather_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return regional_weather_fill(t.station_readings, t.weather_stations, t.sites)


def soil_moisture_revisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return soil_moisture_revisions(Tables(spark, base_dir).sensor_readings)


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

_STATIONS_SQL = "SELECT site_id, role, min(station_id) AS station_id FROM weather_stations WHERE role IN ('main', 'backup') GROUP BY ALL"
_DAILY_SQL = f"""
d AS ({DAILY_STATION_WEATHER_SQL}), st AS ({_STATIONS_SQL}),
w AS (SELECT site_id, date, {', '.join(
    f"coalesce(max({c}) FILTER (role = 'main'), max({c}) FILTER (role = 'backup')) AS {c}" for c in DAILY_WEATHER)}
      FROM d JOIN st USING (station_id) GROUP BY ALL),
days AS (SELECT site_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM w GROUP BY site_id)
"""


def _number(c: str) -> str:
    pattern = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"CASE WHEN regexp_full_match(trim({c}), {pattern}) THEN CAST(trim({c}) AS DOUBLE) END"


_FORCING_SQL = f"""
{_DAILY_SQL},
a AS (SELECT DISTINCT ON (sensor, ts) sensor, ts, {_number('vwc1_text')} AS vwc1, {_number('vwc2_text')} AS vwc2 FROM sensor_archive WHERE ts IS NOT NULL),
c AS (SELECT sensor, ts, vwc1, vwc2, 'current' AS source FROM ({INGEST_SENSOR_EXPORT_SQL}) UNION ALL SELECT *, 'archive' FROM a),
s AS (SELECT sensor, CAST(timezone('UTC', ts) AS DATE) AS date, avg(vwc1 + vwc2) FILTER (source = 'current') AS cur,
             avg(vwc1 + vwc2) FILTER (source = 'archive') AS arc
      FROM c WHERE vwc1 > 0 AND vwc1 <= 100 AND vwc2 > 0 AND vwc2 <= 100 GROUP BY ALL),
g AS (SELECT p.sensor, p.site_id, days.date, w.* EXCLUDE (site_id, date), coalesce(cur, arc) AS soil_moisture, l.lux / 120 * 86400 / 1e6 AS srad,
             CASE WHEN cur IS NOT NULL THEN 'current' WHEN arc IS NOT NULL THEN 'archive' END AS soil_source,
             coalesce(cur, arc) - lag(coalesce(cur, arc)) OVER (PARTITION BY p.sensor ORDER BY days.date) AS gain
      FROM soil_probes p JOIN days USING (site_id) LEFT JOIN w ON w.site_id = p.site_id AND w.date = days.date
      LEFT JOIN s ON s.sensor = p.sensor AND s.date = days.date
      LEFT JOIN ({FILLED_LUX_EXTRACT_SQL}) l ON l.sensor = p.sensor AND l.date = days.date WHERE p.sensor IN (SELECT sensor FROM s))
"""

GAP_FILLED_FORCING_SQL = f"""
WITH {_FORCING_SQL}
SELECT sensor, site_id, date, precipitation,
       CASE WHEN precipitation > 0 AND gain IS NOT NULL THEN greatest(0, precipitation - greatest(gain, 0)) END AS runoff,
       minimum_temperature, maximum_temperature, soil_moisture, vp_eff, u_avg, srad, soil_source FROM g
"""

_MASKED = ", ".join(f"CASE WHEN {c} <> -9999 THEN {c} END AS {c}" for c in STATION_MEASURES)
_ET0_SQL = _et0_sql(
    SITE_GAP_FILLED_WEATHER_SQL.replace("FROM station_readings", f"FROM (SELECT station_id, ts, {_MASKED} FROM station_readings "
                                        f"WHERE station_id IN (SELECT station_id FROM ({_STATIONS_SQL})))"),
    f"SELECT f.*, p.site_id FROM ({FILLED_LUX_EXTRACT_SQL}) f JOIN soil_probes p ON p.sensor = f.sensor", "site_id", 86400.0)

FARM_WATER_BALANCE_SQL = f"""
WITH {_FORCING_SQL},
f AS (SELECT site_id, date, max(precipitation) AS rain_mm, avg(gain) AS storage_change_mm, count(gain) AS n_probes FROM g GROUP BY ALL)
SELECT f.site_id, f.date, rain_mm, et0 AS et0_mm, storage_change_mm, n_probes, rain_mm - et0 - storage_change_mm AS balance_mm
FROM f LEFT JOIN ({_ET0_SQL}) e ON e.site_id = f.site_id AND e.date = f.date
"""

_HALF = ("pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)")

REGIONAL_WEATHER_FILL_SQL = f"""
WITH {_DAILY_SQL},
l AS ({' UNION ALL '.join(f"SELECT site_id, days.date, '{c}' AS variable, {c} AS value FROM days LEFT JOIN w USING (site_id, date)" for c in DAILY_WEATHER)}),
o AS (SELECT * FROM l WHERE site_id IN (SELECT site_id FROM sites)),
k AS (SELECT a.site_id, b.site_id AS other, 2 * 6371e0 * asin(sqrt(least(1e0, {_HALF}))) AS km FROM sites a JOIN sites b ON a.site_id <> b.site_id
      WHERE isfinite(a.lat) AND isfinite(a.lon) AND isfinite(b.lat) AND isfinite(b.lon)),
n AS (SELECT o.site_id, o.date, o.variable, x.value, k.other, k.km,
             row_number() OVER (PARTITION BY o.site_id, o.date, o.variable ORDER BY km, other) AS place
      FROM o JOIN k ON k.site_id = o.site_id AND km <= 300 JOIN o x ON x.site_id = k.other AND x.date = o.date AND x.variable = o.variable
      WHERE o.value IS NULL AND x.value IS NOT NULL)
SELECT o.site_id, o.date, o.variable, coalesce(o.value, n.value) AS value, CASE WHEN o.value IS NOT NULL THEN o.site_id ELSE n.other END AS from_site_id,
       CASE WHEN o.value IS NOT NULL THEN 0e0 ELSE n.km END AS distance_km
FROM o LEFT JOIN n ON n.site_id = o.site_id AND n.date = o.date AND n.variable = o.variable AND n.place = 1
"""

SOIL_MOISTURE_REVISIONS_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS date, CAST(timezone('UTC', received_at) AS DATE) AS day FROM sensor_readings WHERE ts IS NOT NULL),
v AS (SELECT DISTINCT sensor, date, day FROM r),
x AS (SELECT v.sensor, v.date, v.day, r.ts, arg_max(CASE WHEN vwc1 BETWEEN 0 AND 100 AND vwc2 BETWEEN 0 AND 100 THEN vwc1 + vwc2 ELSE -1 END,
             ROW(received_at, export_row)) AS mm
      FROM v JOIN r ON r.sensor = v.sensor AND r.date = v.date AND r.day <= v.day GROUP BY ALL)
SELECT sensor, date, CAST(row_number() OVER w AS INTEGER) AS revision, day AS valid_from, lead(day) OVER w AS valid_to,
       count(*) AS n_readings, avg(mm) FILTER (mm >= 0) AS soil_moisture
FROM x GROUP BY sensor, date, day WINDOW w AS (PARTITION BY sensor, date ORDER BY day)
"""
