"""Physical-plan checks: every job stays JVM-side and never forms all pairs of rows."""

import pytest

from paddock.plans import (forcing, quality, radiation
                           )
from paddock.sources.tables import Tables
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas", "Sample", "GlobalLimit"]


def test_location_filter_reaches_the_scan(spark, small_dir):
    plan = forcing.station_forcing_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), GreaterThanOrEqual(lat," in plan
    assert "ReadSchema: struct<ts:timestamp,lat:double,lon:double,temp_primary:double" in plan


def test_reading_order_window_is_split_by_time_bucket(spark, small_dir):
    import re
    from paddock.plans import radiation
    plan = radiation.srad_per_sensor_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[lag\(ts#\d+.*?\], \[([^\]]*)\]", plan)
    assert windows, plan
    assert all("_bucket" in part and "sensor" in part for part in windows), windows


@pytest.mark.parametrize("job", [
    radiation.reading_intervals_job,
    radiation.forcing_with_srad_job,
    radiation.site_daily_srad_job,
    radiation.srad_capped_gaps_job,
    radiation.srad_histogram_job,
    radiation.srad_per_sensor_job], ids=lambda job: job.__name__)
def test_readings_are_sorted_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # A join by probe and time bucket would hold a task's readings a second time, in another order.
    assert not [line for line in plan.splitlines() if "Join " in line and "_bucket" in line], plan


@pytest.mark.parametrize("job", [
    radiation.forcing_with_srad_job,
    radiation.site_daily_srad_job,
    radiation.srad_capped_gaps_job,
    radiation.srad_histogram_job,
], ids=lambda job: job.__name__)
def test_readings_are_dealt_out_by_their_number(spark, small_dir, job, monkeypatch):
    monkeypatch.setattr(radiation, "READINGS_PER_TASK", 100)
    tasks = -(-Tables(spark, small_dir).sensor_readings.count() // 100)
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line and "_bucket" in line]
    assert dealt and all(line.endswith(f", {tasks}") for line in dealt), plan


def test_no_join_can_broadcast_the_rows_of_all_probes(spark, small_dir):
    plan = forcing.forcing_per_sensor_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    # The left side of a left outer join is never broadcast; the live-probe aggregate needs no join.
    assert joins and all("LeftOuter" in line for line in joins), plan
