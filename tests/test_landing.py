import os
import tempfile
from paddock.plans import gapfill as gz
from paddock.plans import weather as wz
from paddock.sources.tables import Tables


def _snapshot(spark, path):
    df = spark.read.parquet(path)
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_gap_fill_and_weather_writers(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="paddock-out-")
    filled = gz.gap_filled_sensor_days(t.sensor_readings, t.sensor_archive)
    paths = gz.write_gap_fill_outputs(filled, out)
    csv = spark.read.option("header", True).csv(paths["csv"])
    assert csv.count() == filled.count()
    assert spark.read.option("header", True).csv(paths["missingness"]).count() == filled.select("sensor").distinct().count()
    merged = wz.gap_filled_weather(t.station_readings, t.weather_stations)
    wpaths = wz.write_gap_filled_weather(merged, out)
    text = "".join(open(os.path.join(wpaths["series"], f)).read()
                   for f in sorted(os.listdir(wpaths["series"])) if f.endswith(".csv"))
    lines = text.splitlines()
    assert lines[0].startswith("datetime_utc,air_temp_c")
