import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paddock.plans import et0 as ez
from paddock.plans import radiation as rz
from tests.compare import utc


def _readings(spark, rows):
    return spark.createDataFrame(rows, "sensor string, ts timestamp, lux double, export_row long")


def test_srad_worked_example(spark):
    rows = [("S", utc("2025-01-01 23:40:00"), 12000.0, 1), ("S", utc("2025-01-01 23:55:00"), 24000.0, 2),
            ("S", utc("2025-01-02 00:10:00"), 12000.0, 3)]
    got = {r["date"].day: r["srad"] for r in rz.srad_per_sensor(_readings(spark, rows)).collect()}
    assert math.isclose(got[1], 0.24) and math.isclose(got[2], 0.09)


def test_srad_missing_lux_ends_interval_and_repeats_add_zero(spark):
    rows = [("S", utc("2025-01-01 10:00:00"), 1200.0, 1), ("S", utc("2025-01-01 10:10:00"), float("nan"), 2),
            ("S", utc("2025-01-01 10:15:00"), 1200.0, 3), ("S", utc("2025-01-01 10:15:00"), 1200.0, 4),
            ("T", utc("2025-01-01 10:00:00"), None, 5), ("S", None, 5.0, 6)]
    got = {(r["sensor"], r["export_row"]): r["interval_s"] for r in rz.reading_intervals(_readings(spark, rows)).collect()}
    assert got == {("S", 1): 600.0, ("S", 2): 600.0, ("S", 3): 300.0, ("S", 4): 0.0, ("T", 5): 600.0}
    srad = {r["sensor"]: r["srad"] for r in rz.srad_per_sensor(_readings(spark, rows)).collect()}
    assert math.isclose(srad["S"], 10 * (600 + 300 + 0) / 1e6) and srad["T"] == 0.0


def test_srad_cap_never_exceeds_uncapped(spark, sf_dir):
    from paddock.sources.tables import Tables
    readings = Tables(spark, sf_dir).sensor_readings
    full = {(r["sensor"], r["date"]): r["srad"] for r in rz.srad_per_sensor(readings).collect()}
    capped = {(r["sensor"], r["date"]): r["srad"] for r in rz.srad_per_sensor(readings, 3600).collect()}
    assert full.keys() == capped.keys()
    assert all(capped[k] <= full[k] + 1e-12 for k in full)


@pytest.mark.parametrize("exposure,rs,rn,et0", [(8, 20000 * 0.0079 * 8 / 1e6, None, 1.488512),
                                                (86400, 13.6512, 10.511424, 3.916662)])
def test_et0_check_values(spark, exposure, rs, rn, et0):
    import datetime as dt
    weather = spark.createDataFrame([(utc("2025-01-01 00:00:00"), 20.0, 2.0, 1.4)],
                                    "datetime_utc timestamp, air_temp_c double, wind_speed_ms double, vapor_pressure_kpa double")
    lux = spark.createDataFrame([("S", dt.date(2025, 1, 1), 20000.0)], "sensor string, date date, lux double")
    r = ez.daily_et0(weather, lux, exposure_seconds=exposure).collect()[0]
    assert math.isclose(r["es"], 2.338281, abs_tol=5e-7)
    assert math.isclose(r["delta"], 0.144740, abs_tol=5e-7)
    assert math.isclose(r["rs"], rs, rel_tol=1e-9)
    if rn is not None:
        assert math.isclose(r["rn"], rn, abs_tol=5e-7)
    assert math.isclose(r["et0"], et0, abs_tol=5e-7)
