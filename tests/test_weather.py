import pytest
from paddock.plans import weather as wz
from tests.compare import assert_same_rows


@pytest.mark.parametrize("step", [600, 3600])
def test_station_bins_other_steps(spark, sf_dir, duck, step):
    from paddock.sources.tables import Tables
    assert_same_rows(wz.station_bins(Tables(spark, sf_dir).station_readings, step), duck, wz.station_bins_sql(step))


def test_series_without_bins_has_no_percentages(spark):
    empty = spark.createDataFrame([], "datetime_utc timestamp, " + ", ".join(
        f"{c} double" for c in wz.MISSINGNESS_COLUMNS.values()))
    for report in (wz.weather_missingness(empty), wz.weather_missingness_dense(empty)):
        assert report.first().asDict() == {"n": 0} | {f"pct_missing_{k}": None for k in wz.MISSINGNESS_COLUMNS}


STATIONS = "station_id string, site_id long, role string, lat double, lon double"


def test_infinite_bins_are_filled_from_the_backup_on_request(spark):
    from tests.compare import utc
    measures = ("temp_primary", "temp_secondary", "pressure", "rh", "vapour_pressure", "wind", "rain")
    at = utc("2025-01-01 10:00:00")
    readings = spark.createDataFrame(
        [("M", at, float("inf"), None, 101.0, 50.0, 1.0, 2.0, 0.2), ("M", at, 9.0, None, 103.0, 50.0, 1.0, 4.0, 0.4),
         ("B", at, None, 12.0, 90.0, 60.0, 1.5, 9.0, 5.0)],
        "station_id string, ts timestamp, " + ", ".join(f"{c} double" for c in measures))
    stations = spark.createDataFrame([("M", 1, "main", -35.12, 149.02), ("B", 1, "backup", -35.12, 149.02)], STATIONS)
    plain = wz.gap_filled_weather(readings, stations).first()
    assert plain["air_temp_c"] == float("inf") and plain["atmospheric_pressure_kpa"] == 102.0
    masked = wz.gap_filled_weather(readings, stations, mask_infinite=True).first()
    assert masked["air_temp_c"] == 12.0 and masked["wind_speed_ms"] == 3.0
    assert masked["fallen_rain_mm"] == pytest.approx(0.6)
