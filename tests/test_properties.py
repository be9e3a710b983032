"""Properties that must hold for any input, checked on generated readings."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.plans import forcing as fz
from paddock.plans import gapfill as gz
from paddock.plans import radiation as rz
from paddock.plans import weather as wz

BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

vwc = st.one_of(st.none(), st.just(0.0), st.just(float("nan")), st.floats(-5, 120, allow_nan=False))
lux = st.one_of(st.none(), st.just(float("nan")), st.floats(0, 90000, allow_nan=False))
minute = st.integers(0, 60 * 24 * 12)
reading = st.tuples(st.sampled_from(["A", "B", "C"]), minute, vwc, vwc, lux)


def _readings(spark, rows):
    data = [(s, BASE + dt.timedelta(minutes=m), v1, v2, lx, i) for i, (s, m, v1, v2, lx) in enumerate(rows)]
    return spark.createDataFrame(data, "sensor string, ts timestamp, vwc1 double, vwc2 double, lux double, export_row long")


def _archive(spark, rows):
    def text(v):
        return None if v is None else ("ERR" if isinstance(v, float) and math.isnan(v) else f" {v:.3f} ")
    data = [(s, BASE + dt.timedelta(minutes=m), text(v1), text(v2), lx) for s, m, v1, v2, lx in rows]
    return spark.createDataFrame(data, "sensor string, ts timestamp, vwc1_text string, vwc2_text string, lux double")


@SETTINGS
@given(current=st.lists(reading, min_size=1, max_size=40), archive=st.lists(reading, max_size=40))
def test_filling_keeps_present_values_and_never_raises_missingness(spark, current, archive):
    filled = gz.gap_filled_sensor_days(_readings(spark, current), _archive(spark, archive))
    rows = filled.collect()
    for r in rows:
        for v in gz.VARIABLES:
            if r[f"{v}_current"] is not None:
                assert r[v] == r[f"{v}_current"] and not r[f"filled_{v}_from_archive"]
    for m in gz.missingness_by_sensor(filled).collect():
        for v in gz.VARIABLES:
            assert m[f"pct_missing_{v}"] <= m[f"pct_missing_{v}_current"]
    per_sensor = {}
    for r in rows:
        per_sensor.setdefault(r["sensor"], []).append(r["date"])
    for dates in per_sensor.values():
        dates.sort()
        assert len(set(dates)) == len(dates)
        assert (dates[-1] - dates[0]).days + 1 == len(dates)


@SETTINGS
@given(days=st.lists(st.tuples(st.floats(0, 30, allow_nan=False), st.one_of(st.none(), st.floats(0, 150, allow_nan=False))),
                     min_size=1, max_size=20))
def test_runoff_lies_between_zero_and_rain(spark, days):
    first = dt.date(2025, 1, 1)
    station = spark.createDataFrame([(first + dt.timedelta(days=i), p) for i, (p, _) in enumerate(days)],
                                    "date date, precipitation double")
    soil = spark.createDataFrame([("S", first + dt.timedelta(days=i), sm) for i, (_, sm) in enumerate(days)]
                                 + [("S", first, 1.0)] * (all(sm is None for _, sm in days)),
                                 "sensor string, date date, soil_moisture double")
    for r in fz.forcing_per_sensor(fz.forcing_layout(station), soil).collect():
        if r["runoff"] is not None:
            assert 0.0 <= r["runoff"] <= r["precipitation"] + 1e-12
        if r["precipitation"] == 0:
            assert r["runoff"] is None


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["ST-1", "ST-2"]), minute,
                               st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.2, 0.4, 1.0]))),
                     min_size=1, max_size=60))
def test_resampling_conserves_rain(spark, rows):
    data = [(s, BASE + dt.timedelta(minutes=m), r) for s, m, r in rows]
    df = spark.createDataFrame(data, "station_id string, ts timestamp, rain double")
    for c in wz.MEAN_COLUMNS:
        df = df.withColumn(c, F.lit(None).cast("double"))
    expected = sum(r for _, _, r in rows if r is not None and not math.isnan(r))
    for step in (600, 3600, 86400):
        total = wz.station_bins(df, step).agg(F.sum("rain")).collect()[0][0]
        assert math.isclose(total, expected, abs_tol=1e-9)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=50))
def test_radiation_ignores_row_order_and_partitioning(spark, rows):
    df = _readings(spark, rows)
    base = sorted(tuple(r) for r in rz.srad_per_sensor(df).collect())
    shuffled = sorted(tuple(r) for r in rz.srad_per_sensor(df.repartition(5).orderBy(F.rand(3))).collect())
    small_buckets = sorted(tuple(r) for r in rz.daily_srad(rz.reading_intervals(df, bucket_seconds=600)).collect())
    for other in (shuffled, small_buckets):
        assert len(other) == len(base)
        for a, b in zip(base, other):
            assert a[:2] == b[:2] and math.isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-12)
