import datetime as dt
import random

from paddock.plans import imputation as mz
from tests.compare import assert_same_rows


def test_matches_sql(spark, sf_dir, duck):
    assert_same_rows(mz.neighbour_soil_moisture_imputation_job(spark, sf_dir), duck,
                     mz.NEIGHBOUR_SOIL_MOISTURE_IMPUTATION_SQL)


def test_held_out_days_are_recovered_better_than_the_site_mean(spark):
    # Made-up probes for the test: three probes on one farm tracking a common signal.
    rnd = random.Random(7)
    rows, truth = [], {}
    for k in range(120):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=k)
        signal = 25 + 8 * ((k % 30) / 30.0)
        for sensor, (a, b) in {"P1": (2.0, 1.1), "P2": (-3.0, 0.9), "P3": (5.0, 1.0)}.items():
            v = a + b * signal + rnd.gauss(0, 0.3)
            held = sensor == "P1" and k % 10 == 3
            truth[(sensor, day)] = v
            rows.append((sensor, day, None if held else v))
    rows.append(("P4", dt.date(2025, 1, 2), None))       # a probe that never reports
    daily = spark.createDataFrame(rows, "sensor string, date date, vwc_mean double")
    probes = spark.createDataFrame([(s, 1) for s in ("P1", "P2", "P3", "P4")], "sensor string, site_id long")
    out = {(r["sensor"], r["date"]): r for r in mz.neighbour_soil_moisture_imputation(daily, probes).collect()}
    held = [(s, d) for (s, d), r in out.items() if s == "P1" and r["vwc_observed"] is None]
    assert len(held) == 12
    model_err = sum(abs(out[k]["vwc_estimate"] - truth[k]) for k in held) / len(held)
    naive_err = sum(abs(out[k]["neighbour_mean"] - truth[k]) for k in held) / len(held)
    assert all(out[k]["source"] == "imputed" for k in held)
    assert model_err < 1.0 < naive_err
    assert out[("P4", dt.date(2025, 1, 2))]["source"] == "missing"
