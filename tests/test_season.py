"""Season tables against their SQL, and neighbouring farms against a plain distance."""

import math

import pytest

from paddock.plans import packages, season
from tests.compare import assert_same_rows

JOBS = ["gap_filled_forcing", "farm_water_balance", "regional_weather_fill", "soil_moisture_revisions"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf_dir, duck, name):
    assert_same_rows(getattr(season, f"{name}_job")(spark, sf_dir), duck, getattr(season, f"{name}_sql".upper()))


def test_sites_within_a_distance_also_over_the_date_line_and_the_pole(spark):
    places = [(1, -35.0, 149.0), (2, -35.0, 150.0), (3, -33.0, 151.0), (4, 0.0, 179.9), (5, 0.0, -179.9), (6, 89.9, 10.0),
              (7, 89.9, -170.0), (8, None, 1.0), (9, float("nan"), 1.0), (10, -35.0, 149.0)]
    got = {(r.site_id, r.from_site_id): r.distance_km for r in season.sites_within(
        spark.createDataFrame(places, "site_id long, lat double, lon double"), 300).collect()}
    expected = {}
    for a, lat, lon in places[:7] + places[9:]:
        for b, lat2, lon2 in places[:7] + places[9:]:
            p, q, r, s = map(math.radians, (lat, lat2, lon, lon2))
            km = 6371 * math.acos(min(1, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(r - s)))
            if a != b and km <= 300:
                expected[a, b] = km
    assert got.keys() == expected.keys() and all(math.isclose(got[k], expected[k], abs_tol=1e-3) for k in got)


def test_packages_are_replaced_and_their_manifest_matches_sql(spark, sf_dir, duck, tmp_path):
    for _ in range(2):
        rows = packages.farm_data_packages_job(spark, sf_dir, str(tmp_path / "packages"))
    assert_same_rows(rows, duck, packages.FARM_DATA_PACKAGES_SQL)
    files = [f.read_text().splitlines() for f in (tmp_path / "packages" / "weather").glob("farm=*/part-*.csv")]
    assert all(f[0].startswith("site_id,datetime_utc,air_temp_c") and f[1:] == sorted(f[1:]) for f in files)
    assert any(",NA" in line for f in files for line in f)
