import pytest

from paddock.plans import quality as qz
from tests.compare import assert_same_rows, duck_rows, utc

CASES = [
    (qz.daily_observation_counts_job, qz.DAILY_OBSERVATION_COUNTS_SQL),
    (qz.observation_counts_long_job, qz.OBSERVATION_COUNTS_LONG_SQL),
    (qz.site_local_daily_counts_job, qz.SITE_LOCAL_DAILY_COUNTS_SQL),
    (qz.list_sensors_job, qz.LIST_SENSORS_SQL),
    (qz.sensor_health_daily_job, qz.SENSOR_HEALTH_DAILY_SQL),
    (qz.duplicate_readings_report_job, qz.DUPLICATE_READINGS_REPORT_SQL),
    (qz.late_arrivals_report_job, qz.LATE_ARRIVALS_REPORT_SQL),
    (qz.sensor_outage_runs_job, qz.SENSOR_OUTAGE_RUNS_SQL),
    (qz.sensor_latest_status_job, qz.SENSOR_LATEST_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_reporting_probes_within_five_percent(spark, sf_dir, duck):
    got = {r["date"]: (r["n_probes"], r["n_rows"]) for r in qz.reporting_probes_approx_job(spark, sf_dir).collect()}
    _, exact = duck_rows(duck, qz.REPORTING_PROBES_EXACT_SQL)
    assert len(got) == len(exact) > 0
    for date, n_probes, n_rows in exact:
        est, rows = got[date]
        assert rows == n_rows
        assert abs(est - n_probes) <= 0.05 * n_probes


def test_lux_quantiles_rank_error(spark, sf_dir, duck):
    got = {(r["sensor"], r["date"]): r for r in qz.lux_daily_quantiles_approx_job(spark, sf_dir).collect()}
    _, vals = duck_rows(duck, """
        SELECT sensor, CAST(timezone('UTC', ts) AS DATE) AS date, list(lux ORDER BY lux) AS v
        FROM sensor_readings WHERE ts IS NOT NULL AND lux IS NOT NULL AND NOT isnan(lux) GROUP BY ALL""")
    assert len(got) == len(vals) > 0
    import math
    for sensor, date, values in vals:
        row = got[(sensor, date)]
        n = len(values)
        assert row["n_values"] == n
        for p, q in ((0.5, row["lux_p50"]), (0.9, row["lux_p90"])):
            lo = sum(1 for v in values if v < q) + 1
            hi = sum(1 for v in values if v <= q)
            target = math.ceil(p * n)
            assert hi >= lo, "quantile must be one of the day's values"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_observation_counts_follow_sydney_daylight_saving(spark):
    rows = [("WS-a", utc("2025-04-05 13:00:00"), 10.0, 0.0, 0.0),
            ("WS-a", utc("2025-04-06 13:30:00"), 0.0, float("nan"), 5.0),
            ("WS-a", utc("2025-04-06 14:00:00"), None, 20.0, None)]
    df = spark.createDataFrame(rows, "sensor string, ts timestamp, vwc1 double, vwc2 double, lux double")
    got = {str(r["date"]): tuple(r)[2:] for r in qz.daily_observation_counts(df).collect()}
    assert got == {"2025-04-06": (1, 0, 2, 2), "2025-04-07": (0, 1, 0, 1)}


def test_short_labels_and_zero_counting_switch(spark, sf_dir):
    from paddock.sources.tables import Tables
    readings = Tables(spark, sf_dir).sensor_readings
    long = qz.observation_counts_long(qz.daily_observation_counts(readings), qz.SHORT_OBSERVATION_LABELS)
    assert {r["variable"] for r in long.select("variable").distinct().collect()} == {"VWC1", "VWC2", "LUX"}
    strict = qz.daily_observation_counts(readings).agg({"n_vwc1": "sum"}).collect()[0][0]
    loose = qz.daily_observation_counts(readings, zero_is_missing=False).agg({"n_vwc1": "sum"}).collect()[0][0]
    assert loose > strict
