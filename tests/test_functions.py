import math

from pyspark.sql import functions as F

from paddock.functions import clean, physics, time as ptime
from tests.compare import utc


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_two_decimal_rounding_is_half_even_on_the_scaled_value(spark):
    assert _one(spark, clean.round2_half_even, 149.015, "double") == 149.01
    assert _one(spark, lambda c: F.round(c, 2), 149.015, "double") == 149.02   # why rint is used
    assert _one(spark, clean.round2_half_even, -35.125, "double") == -35.12
    assert clean.python_round2(-35.12) == -35.12


def test_decimal_text(spark):
    cases = {" 1.5e1 ": 15.0, "0.00": 0.0, "-2.": -2.0, ".5": 0.5, "3.3580e+01": 33.58,
             "NA": None, "": None, "ERR": None, "#N/A": None, "--": None, "null": None, "NaN": None,
             "Infinity": None, "1,5": None, "1d": None}
    for text, want in cases.items():
        assert _one(spark, clean.decimal_text, text, "string") == want, text
    assert _one(spark, clean.unreadable_text, " NA", "string") is False
    assert _one(spark, clean.unreadable_text, "  ", "string") is False
    assert _one(spark, clean.unreadable_text, "n/a", "string") is True


def test_time_text(spark):
    good = ["2025-05-18T00:13:56.000Z", "2025-05-18 00:13:56", " 2025-05-18T00:13:56Z ", "2024-02-29 23:59:59.5"]
    bad = ["2025-13-40T25:61:00Z", "2025-02-30 10:00:00", "2025-05-18 24:00:00", "#########", "n/a",
           "2025-05-18T00:13", "2025-5-18 00:13:56", "2025-05-18  00:13:56"]
    for text in good:
        assert _one(spark, clean.time_text_ntz, text, "string") is not None, text
        assert _one(spark, clean.bad_time_text, text, "string") is False, text
    for text in bad:
        assert _one(spark, clean.bad_time_text, text, "string") is True, text
    assert _one(spark, clean.bad_time_text, "   ", "string") is False
    ts = _one(spark, lambda c: F.unix_micros(clean.time_text_utc(c)), "2025-01-01T10:00:00.000Z", "string")
    assert ts == 1735725600 * 1_000_000


def test_masks(spark):
    assert _one(spark, clean.clean_measure, -9999.0, "double") is None
    assert _one(spark, clean.clean_measure, float("nan"), "double") is None
    assert _one(spark, clean.nonzero, 0.0, "double") is None
    assert _one(spark, clean.in_percent_range, 100.0, "double") == 100.0
    assert _one(spark, clean.in_percent_range, 6553.5, "double") is None
    assert _one(spark, clean.in_percent_range, float("nan"), "double") is None
    assert _one(spark, clean.finite, float("inf"), "double") is None


def test_days_and_bins_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(utc("2025-04-06 13:59:59"),)], "ts timestamp")
    r = df.select(ptime.utc_date("ts").alias("u"), ptime.local_date("ts", "Australia/Sydney").alias("s"),
                  F.unix_micros(ptime.floor_to_step("ts", 600)).alias("b")).collect()[0]
    assert str(r["u"]) == "2025-04-06" and str(r["s"]) == "2025-04-06"
    assert r["b"] == int(utc("2025-04-06 13:50:00").timestamp()) * 1_000_000
    assert ptime.parse_step("10 minutes") == 600 and ptime.parse_step("24 hours") == 86400


def test_runoff_rules(spark):
    rows = [(5.0, None), (5.0, 2.0), (1.0, 4.0), (2.0, -1.0), (0.0, 1.0), (3.0, None)]
    df = spark.createDataFrame(rows, "p double, g double")
    got = [r[0] for r in df.select(physics.runoff("p", "g")).collect()]
    assert got == [None, 3.0, 0.0, 2.0, None, None]


def test_tetens_and_slope(spark):
    df = spark.createDataFrame([(20.0,)], "t double")
    r = df.select(physics.saturation_vapour_pressure("t").alias("es")).select(
        "es", physics.vapour_curve_slope("es", F.lit(20.0)).alias("d")).collect()[0]
    assert math.isclose(r["es"], 2.338281, abs_tol=5e-7) and math.isclose(r["d"], 0.144740, abs_tol=5e-7)
