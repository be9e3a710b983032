import pytest

from paddock.plans import forcing as fz
from tests.compare import assert_same_rows

CASES = [
    (fz.station_forcing_job, fz.STATION_FORCING_SQL),
    (fz.daily_station_weather_job, fz.DAILY_STATION_WEATHER_SQL),
    (fz.sensor_file_quarantine_job, fz.SENSOR_FILE_QUARANTINE_SQL),
    (fz.sensor_file_readings_job, fz.SENSOR_FILE_READINGS_SQL),
    (fz.daily_soil_moisture_job, fz.DAILY_SOIL_MOISTURE_SQL),
    (fz.forcing_per_sensor_job, fz.FORCING_PER_SENSOR_SQL),
    (fz.runoff_consecutive_days_job, fz.RUNOFF_CONSECUTIVE_DAYS_SQL),
    (fz.forcing_by_site_job, fz.FORCING_BY_SITE_SQL),
    (fz.forcing_run_report_job, fz.FORCING_RUN_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_csv_export_reads_back_and_replaces_an_earlier_one(spark, small_dir, tmp_path):
    from tests.conftest import duck_for
    for _ in range(2):
        rows = fz.site_forcing_csv_export_job(spark, small_dir, f"{tmp_path}/farm export")
        assert_same_rows(rows, duck_for(small_dir), fz.SITE_FORCING_CSV_EXPORT_SQL)
