"""Rain events and lookups in time: hand-worked cases and the SQL of the jobs."""

import pytest

from paddock.operators.events import group_by_pause, with_latest
from paddock.plans import soil_response as sr
from tests.compare import assert_same_rows, spark_rows, utc
from pyspark.sql import functions as F


@pytest.mark.parametrize("job,sql", [(sr.rain_event_soil_response_job, sr.RAIN_EVENT_SOIL_RESPONSE_SQL),
                                     (sr.probe_readings_with_weather_job, sr.PROBE_READINGS_WITH_WEATHER_SQL)])
def test_job_matches_sql(spark, small_dir, job, sql):
    from tests.conftest import duck_for
    assert_same_rows(job(spark, small_dir), duck_for(small_dir), sql)


def test_a_pause_as_long_as_allowed_does_not_end_an_event(spark):
    times = ["2025-01-01 00:00:00", "2025-01-01 06:00:00", "2025-01-01 12:00:01", None]
    rows = spark.createDataFrame([("a", t and utc(t), 1.0) for t in times], "site string, ts timestamp, rain double")
    got = group_by_pause(rows, ["site"], "ts", 6 * 3600, {"mm": F.sum("rain")})
    assert sorted(r[3] for r in spark_rows(got)) == [1.0, 2.0]


def test_latest_values_and_sums_at_their_limits(spark):
    series = spark.createDataFrame([("a", utc("2025-01-01 23:50:00"), 5.0, 1.5), ("a", utc("2025-01-01 23:55:00"), None, 0.2)],
                                   "site string, ts timestamp, temp double, rain double")
    asked = ["2025-01-01 23:49:59", "2025-01-01 23:50:00", "2025-01-02 00:20:00", "2025-01-02 00:20:01", "2025-01-02 23:49:59",
             "2025-01-02 23:50:00", "2025-01-02 23:55:00"]
    rows = spark.createDataFrame([("a", utc(t), t) for t in [*asked, asked[1]]] + [("b", utc(asked[1]), "b"), ("a", None, "none")],
                                 "site string, ts timestamp, name string")
    got = with_latest(rows, series, ["site"], {"temp": 1800}, {"rain": 86400}).select("name", "temp", "rain").collect()
    expected = dict(zip(asked, [(None, None), (5.0, 1.5), (5.0, 1.7), (None, 1.7), (None, 1.7), (None, 0.2), (None, None)]))
    assert len(got) == 10 and {r.name: (r.temp, r.rain) for r in got} == expected | {"b": (None, None), "none": (None, None)}
