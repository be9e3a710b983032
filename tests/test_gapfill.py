import pytest

from paddock.plans import gapfill as gz
from tests.compare import assert_same_rows

CASES = [
    (gz.gap_filled_sensor_days_job, gz.GAP_FILLED_SENSOR_DAYS_SQL),
    (gz.filled_lux_extract_job, gz.FILLED_LUX_EXTRACT_SQL),
    (gz.missingness_by_sensor_job, gz.MISSINGNESS_BY_SENSOR_SQL),
    (gz.daily_values_long_job, gz.DAILY_VALUES_LONG_SQL),
    (gz.depth_averaged_vwc_job, gz.DEPTH_AVERAGED_VWC_SQL),
    (gz.soil_missingness_report_job, gz.SOIL_MISSINGNESS_REPORT_SQL),
    (gz.interpolated_daily_vwc_job, gz.INTERPOLATED_DAILY_VWC_SQL),
    (gz.treatment_daily_soil_moisture_job, gz.TREATMENT_DAILY_SOIL_MOISTURE_SQL),
    (gz.export_agreement_job, gz.EXPORT_AGREEMENT_SQL),
    (gz.archive_daily_means_job, gz.ARCHIVE_DAILY_MEANS_SQL),
    (gz.sensor_coverage_window_job, gz.SENSOR_COVERAGE_WINDOW_SQL),
    (gz.merged_probe_readings_job, gz.MERGED_PROBE_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_missingness_worked_example(spark):
    import datetime as dt
    d = lambda k: dt.date(2025, 1, k)
    cur = spark.createDataFrame(
        [("S", d(2), 10.0, 20.0, 100.0), ("S", d(4), None, 22.0, 0.0), ("S", d(6), None, None, None)],
        "sensor string, date date, vwc1 double, vwc2 double, lux double")
    arc = spark.createDataFrame(
        [("S", d(3), 11.0, 21.0, 50.0), ("S", d(4), 12.0, 23.0, 60.0)],
        "sensor string, date date, vwc1 double, vwc2 double, lux double")
    filled = gz.fill_from_archive(cur, arc)
    assert filled.count() == 5
    r = gz.missingness_by_sensor(filled).collect()[0]
    assert (r["pct_missing_vwc1_current"], r["pct_missing_vwc2_current"], r["pct_missing_lux_current"]) == (80.0, 60.0, 60.0)
    assert (r["pct_missing_vwc1"], r["pct_missing_vwc2"], r["pct_missing_lux"]) == (40.0, 40.0, 40.0)


def test_interpolation_bridges_only_short_gaps(spark):
    import datetime as dt
    d = lambda k: dt.date(2025, 1, k)
    rows = [("S", d(1), 10.0, 1.0), ("S", d(2), None, None), ("S", d(3), None, None), ("S", d(4), 40.0, None),
            ("S", d(5), None, None), ("S", d(6), None, None), ("S", d(7), None, None), ("S", d(8), None, None),
            ("S", d(9), 90.0, 9.0)]
    df = spark.createDataFrame(rows, "sensor string, date date, vwc1 double, vwc2 double")
    got = {r["date"].day: (r["vwc1_interp"], r["interpolated_1"], r["vwc2_interp"], r["interpolated_2"])
           for r in gz.interpolated_daily_vwc(df).collect()}
    assert got[2][:2] == (20.0, True) and got[3][:2] == (30.0, True)
    assert got[5][:2] == (None, False)          # gap of 4 days is not bridged
    assert got[2][2:] == (None, False)          # vwc2 gap of 7 days is not bridged


def test_daily_means_in_sydney_days(spark):
    from tests.compare import utc
    rows = [("S", utc("2025-03-01 13:30:00"), 10.0, 20.0, 1.0), ("S", utc("2025-03-01 12:30:00"), 30.0, 0.0, 3.0)]
    df = spark.createDataFrame(rows, "sensor string, ts timestamp, vwc1 double, vwc2 double, lux double")
    utc_days = {r["date"].day: r["vwc1"] for r in gz.current_daily_means(df).collect()}
    syd_days = {r["date"].day: r["vwc1"] for r in gz.current_daily_means(df, "Australia/Sydney").collect()}
    assert utc_days == {1: 20.0}
    assert syd_days == {2: 10.0, 1: 30.0}
    assert gz.select_sensors(df, ["S"]).count() == 2 and gz.select_sensors(df, ["s"]).count() == 0
