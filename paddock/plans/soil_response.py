"""How soil reacts to weather: each probe's wetting after rain events, and the weather beside each probe reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.time import MICROS_PER_SECOND
from paddock.operators.events import group_by_pause, join_in_span, with_latest
from paddock.plans.ingest import (INGEST_SENSOR_EXPORT_SQL, INGEST_STATION_READINGS_SQL, ingest_sensor_export,
                                  ingest_station_readings)
from paddock.sources.tables import Tables

HOUR = 3600
LOOKED_UP = ("air_temp_c", "vapour_pressure", "wind")


def farm_stations(stations: DataFrame) -> DataFrame:
    """``site_id, role, station_id``: one main and one backup station per farm, the smallest id of several."""
    return stations.where(F.col("role").isin("main", "backup")).groupBy("site_id", "role").agg(
        F.min("station_id").alias("station_id"))


def rain_events(readings: DataFrame, stations: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Each farm's rain events by its main station: readings with rain, each at most ``dry_hours`` after the last."""
    mains = farm_stations(stations).where("role = 'main'").select("station_id", "site_id")
    return group_by_pause(readings.where("rain > 0").join(mains, "station_id"), ["site_id"], "ts", dry_hours * HOUR,
                          {"rain_mm": F.sum("rain")})


def rain_event_soil_response(station_readings: DataFrame, probe_readings: DataFrame, stations: DataFrame,
                             probes: DataFrame, dry_hours: int = 6, response_hours: int = 24) -> DataFrame:
    """Soil moisture before each rain event and its peak after it, for every probe of the farm and both depths.

    Readings are landed ones.  A VWC counts above 0 and up to 100 %.  The value before is the latest from
    ``response_hours`` before the event up to its start; the peak is the highest after the start, up to
    ``response_hours`` after the end, also if it rains again by then.  Probes without values keep their row.
    """
    events = rain_events(station_readings, stations, dry_hours).join(
        probes.select("site_id", "sensor", "treatment", "topography"), "site_id")
    shifted = lambda c, hours: F.timestamp_micros(F.unix_micros(c) + F.lit(hours * HOUR * MICROS_PER_SECOND))
    near = join_in_span(events.select("sensor", "event_start", "event_end"), probe_readings.select("sensor", "ts", "vwc1", "vwc2"),
                        ["sensor"], shifted("event_start", -response_hours), shifted("event_end", response_hours))
    after = F.col("ts") > F.col("event_start")

    def around(depth: str) -> list[Column]:
        known = F.col(depth).between(0, 100) & (F.col(depth) > 0)
        peak = F.max(F.when(known & after, F.struct(F.col(depth).alias("v"), (-F.unix_micros("ts")).alias("at"))))
        return [F.max_by(depth, F.when(known & ~after, F.col("ts"))).alias(f"_{depth}_before"), peak.alias(f"_{depth}_peak")]

    found = near.groupBy("sensor", "event_start").agg(*around("vwc1"), *around("vwc2"))
    results = [column for d in ("vwc1", "vwc2") for column in (
        F.col(f"_{d}_before").alias(f"{d}_before"), F.col(f"_{d}_peak.v").alias(f"{d}_peak"),
        ((-F.col(f"_{d}_peak.at") - F.unix_micros("event_start")) / F.lit(float(HOUR * MICROS_PER_SECOND))).alias(f"{d}_hours_to_peak"))]
    return events.join(found, ["sensor", "event_start"], "left").select(
        "site_id", "event_start", "event_end", "rain_mm", "sensor", "treatment", "topography", *results)


def probe_readings_with_weather(probe_readings: DataFrame, station_readings: DataFrame, probes: DataFrame,
                                stations: DataFrame, newest_minutes: int = 30, rain_hours: int = 24) -> DataFrame:
    """Every landed probe reading with its farm's weather of the moment.

    Temperature, vapour pressure and wind are each the main station's latest value of the last
    ``newest_minutes``, else the backup's.  Rain is the main station's sum over the last ``rain_hours`` (at
    most 24), else the backup's.
    """
    weather = station_readings.withColumn("air_temp_c", F.coalesce("temp_secondary", "temp_primary")).join(
        farm_stations(stations), "station_id")
    # One row per farm and time; of several values at one time the one with the larger record number counts.
    value = lambda c, role: F.max_by(c, F.when((F.col("role") == role) & F.col(c).isNotNull(), F.col("record_no")))
    series = weather.groupBy("site_id", "ts").agg(
        *[value(c, role).alias(f"{role}_{c}") for role in ("main", "backup") for c in LOOKED_UP],
        *[F.sum(F.when(F.col("role") == role, F.col("rain"))).alias(f"{role}_rain") for role in ("main", "backup")])
    rows = probe_readings.select("sensor", "ts", "vwc1", "vwc2", "lux").join(probes.select("sensor", "site_id"), "sensor")
    found = with_latest(rows, series, ["site_id"], {f"{r}_{c}": newest_minutes * 60 for r in ("main", "backup") for c in LOOKED_UP},
                        {f"{r}_rain": rain_hours * HOUR for r in ("main", "backup")})
    return found.select("sensor", "ts", "site_id", "vwc1", "vwc2", "lux",
                        *[F.coalesce(f"main_{c}", f"backup_{c}").alias(c) for c in LOOKED_UP],
                        F.coalesce("main_rain", "backup_rain").alias("rain_24h_mm"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def rain_event_soil_response_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rain_event_soil_response(ingest_station_readings(t.station_readings, t.weather_stations),
                                    ingest_sensor_export(t.sensor_readings, t.soil_probes), t.weather_stations, t.soil_probes)


def probe_readings_with_weather_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return probe_readings_with_weather(ingest_sensor_export(t.sensor_readings, t.soil_probes),
                                       ingest_station_readings(t.station_readings, t.weather_stations), t.soil_probes, t.weather_stations)


# ---------------------------------------------------------------------------
# DuckDB statements
# ---------------------------------------------------------------------------

_LANDED_SQL = f"""
p AS ({INGEST_SENSOR_EXPORT_SQL}), s AS ({INGEST_STATION_READINGS_SQL}),
st AS (SELECT site_id, role, min(station_id) AS station_id FROM weather_stations WHERE role IN ('main', 'backup') GROUP BY ALL)
"""


def _depth(d: str) -> str:
    valid = f"{d} > 0 AND {d} <= 100"
    after = "ts > event_start AND ts <= event_end + INTERVAL 24 HOUR"
    peak = f"max({d}) FILTER ({valid} AND {after})"
    return (f"arg_max({d}, ts) FILTER ({valid} AND ts <= event_start AND ts >= event_start - INTERVAL 24 HOUR) AS {d}_before, "
            f"{peak} AS {d}_peak, "
            f"epoch_us(arg_max(ts, ROW({d}, -epoch_us(ts))) FILTER ({valid} AND {after})) AS {d}_at")


RAIN_EVENT_SOIL_RESPONSE_SQL = f"""
WITH {_LANDED_SQL},
r AS (SELECT site_id, ts, rain, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 6 * 3600000000, true) AS opens
      FROM s JOIN st USING (station_id) WHERE role = 'main' AND rain > 0 WINDOW w AS (PARTITION BY site_id ORDER BY ts)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id ORDER BY ts) AS event FROM r),
e AS (SELECT site_id, event, min(ts) AS event_start, max(ts) AS event_end, sum(rain) AS rain_mm FROM n GROUP BY ALL),
x AS (SELECT e.site_id, event_start, event_end, rain_mm, b.sensor, treatment, topography, {_depth('vwc1')}, {_depth('vwc2')}
      FROM e JOIN soil_probes b ON b.site_id = e.site_id
      LEFT JOIN p ON p.sensor = b.sensor AND ts BETWEEN event_start - INTERVAL 24 HOUR AND event_end + INTERVAL 24 HOUR GROUP BY ALL)
SELECT site_id, event_start, event_end, rain_mm, sensor, treatment, topography,
       vwc1_before, vwc1_peak, (vwc1_at - epoch_us(event_start)) / 3.6e9 AS vwc1_hours_to_peak,
       vwc2_before, vwc2_peak, (vwc2_at - epoch_us(event_start)) / 3.6e9 AS vwc2_hours_to_peak
FROM x
"""


def _latest(c: str) -> str:
    of = lambda role: (f"(SELECT arg_max({c}, ROW(ts, record_no)) FROM w WHERE w.site_id = q.site_id AND role = '{role}' "
                       f"AND {c} IS NOT NULL AND w.ts BETWEEN q.ts - INTERVAL 30 MINUTE AND q.ts)")
    return f"coalesce({of('main')}, {of('backup')}) AS {c}"


def _rain(role: str) -> str:
    return (f"(SELECT sum(rain) FROM w WHERE w.site_id = q.site_id AND role = '{role}' "
            f"AND w.ts > q.ts - INTERVAL 24 HOUR AND w.ts <= q.ts)")


PROBE_READINGS_WITH_WEATHER_SQL = f"""
WITH {_LANDED_SQL},
w AS (SELECT site_id, role, ts, record_no, coalesce(temp_secondary, temp_primary) AS air_temp_c, vapour_pressure, wind, rain
      FROM s JOIN st USING (station_id)),
q AS (SELECT sensor, ts, site_id, vwc1, vwc2, lux FROM p JOIN soil_probes USING (sensor))
SELECT q.*, {', '.join(_latest(c) for c in LOOKED_UP)}, coalesce({_rain('main')}, {_rain('backup')}) AS rain_24h_mm FROM q
"""
