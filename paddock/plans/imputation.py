"""Estimating a probe's missing daily soil moisture from the other probes of its farm.

Model: for probe ``p`` on site ``s``, the feature of day ``d`` is the mean
daily VWC of the *other* probes of ``s`` that reported on ``d`` (the
leave-one-out neighbour mean).  A least-squares line
``vwc_p = a + b * neighbour_mean`` is fitted per probe over the days where
``p`` and at least ``min_neighbours`` neighbours reported; on days where
``p`` is missing and neighbours reported, the estimate is the line's value.

The neighbour mean is ``(site_sum - own) / (site_count - own_count)``
from one aggregate per site and day, so no pairs of probes are ever
formed, however many probes a farm has.  The fit uses Spark's ``regr_*``
aggregates; a probe with fewer than ``min_fit_days`` fit days, or whose
neighbour mean never varies, gets no line and no estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.gapfill import depth_averaged_vwc, gap_filled_sensor_days
from paddock.sources.tables import Tables


def neighbour_means(daily: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe and day: own VWC, the mean of the site's other reporting probes and their number."""
    rows = daily.select("sensor", "date", F.col("vwc_mean").alias("vwc")).join(
        probes.select("sensor", "site_id"), "sensor"
    )
    site_day = rows.groupBy("site_id", "date").agg(
        F.sum("vwc").alias("_sum"), F.count("vwc").alias("_n")
    )
    own_n = F.when(F.col("vwc").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    n_others = F.col("_n") - own_n
    others_sum = F.col("_sum") - F.coalesce(F.col("vwc"), F.lit(0.0))
    return rows.join(site_day, ["site_id", "date"]).select(
        "sensor", "site_id", "date", "vwc",
        F.when(n_others > 0, others_sum / n_others).alias("neighbour_mean"),
        n_others.cast("long").alias("n_neighbours"),
    )


def neighbour_soil_moisture_imputation(daily: DataFrame, probes: DataFrame, min_neighbours: int = 1,
                                       min_fit_days: int = 5) -> DataFrame:
    """Observed or estimated daily VWC per probe, with the per-probe neighbour model.

    ``daily`` has ``sensor, date, vwc_mean`` (e.g. the depth-averaged filled
    days).  ``source`` is ``observed``, ``imputed`` or ``missing``.
    """
    feats = neighbour_means(daily, probes)
    fit_rows = feats.where(
        F.col("vwc").isNotNull() & (F.col("n_neighbours") >= min_neighbours)
    )
    fits = fit_rows.groupBy("sensor").agg(
        F.regr_count("vwc", "neighbour_mean").alias("n_fit_days"),
        F.var_pop("neighbour_mean").alias("_var"), F.avg("neighbour_mean").alias("_mean"),
        F.regr_slope("vwc", "neighbour_mean").alias("_b"),
        F.regr_intercept("vwc", "neighbour_mean").alias("_a"),
        F.regr_r2("vwc", "neighbour_mean").alias("_r2"),
    )
    # Neighbours that never vary give no line; summing them leaves a variance of rounding noise.
    varies = F.col("_var") > 1e-12 * (1 + F.col("_mean") * F.col("_mean"))
    usable = (F.col("n_fit_days") >= min_fit_days) & varies
    fits = fits.select(
        "sensor", "n_fit_days",
        F.when(usable, F.col("_b")).alias("slope"),
        F.when(usable, F.col("_a")).alias("intercept"),
        F.when(usable, F.col("_r2")).alias("r2"),
    )
    joined = feats.join(fits, "sensor", "left")
    can_impute = (
        F.col("vwc").isNull() & F.col("slope").isNotNull()
        & (F.col("n_neighbours") >= min_neighbours) & F.col("neighbour_mean").isNotNull()
    )
    estimate = F.col("intercept") + F.col("slope") * F.col("neighbour_mean")
    return joined.select(
        "sensor", "site_id", "date",
        F.col("vwc").alias("vwc_observed"),
        "neighbour_mean", "n_neighbours",
        F.when(F.col("vwc").isNotNull(), F.col("vwc")).when(can_impute, estimate).alias("vwc_estimate"),
        F.when(F.col("vwc").isNotNull(), F.lit("observed"))
        .when(can_impute, F.lit("imputed")).otherwise(F.lit("missing")).alias("source"),
        "slope", "intercept", "r2", F.coalesce("n_fit_days", F.lit(0)).cast("long").alias("n_fit_days"),
    )


def neighbour_soil_moisture_imputation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    daily = depth_averaged_vwc(gap_filled_sensor_days(t.sensor_readings, t.sensor_archive))
    return neighbour_soil_moisture_imputation(daily, t.soil_probes)


def _imputation_sql() -> str:
    from paddock.plans.gapfill import DEPTH_AVERAGED_VWC_SQL

    return f"""
WITH d AS (SELECT x.sensor, p.site_id, x.date, x.vwc_mean AS vwc
           FROM ({DEPTH_AVERAGED_VWC_SQL}) x JOIN soil_probes p ON p.sensor = x.sensor),
s AS (SELECT site_id, date, sum(vwc) AS sm, count(vwc) AS n FROM d GROUP BY site_id, date),
f AS (SELECT d.*, s.n - CASE WHEN d.vwc IS NULL THEN 0 ELSE 1 END AS n_neighbours,
             CASE WHEN s.n - CASE WHEN d.vwc IS NULL THEN 0 ELSE 1 END > 0
                  THEN (s.sm - coalesce(d.vwc, 0)) / (s.n - CASE WHEN d.vwc IS NULL THEN 0 ELSE 1 END) END AS neighbour_mean
      FROM d JOIN s ON s.site_id = d.site_id AND s.date = d.date),
m AS (SELECT sensor, regr_count(vwc, neighbour_mean) AS n_fit_days, var_pop(neighbour_mean) AS v,
             regr_slope(vwc, neighbour_mean) AS b, regr_intercept(vwc, neighbour_mean) AS a, regr_r2(vwc, neighbour_mean) AS r2
      FROM f WHERE vwc IS NOT NULL AND n_neighbours >= 1 GROUP BY sensor),
k AS (SELECT sensor, n_fit_days,
             CASE WHEN n_fit_days >= 5 AND v > 0 THEN b END AS slope,
             CASE WHEN n_fit_days >= 5 AND v > 0 THEN a END AS intercept,
             CASE WHEN n_fit_days >= 5 AND v > 0 THEN r2 END AS r2 FROM m),
j AS (SELECT f.*, k.slope, k.intercept, k.r2, k.n_fit_days,
             (f.vwc IS NULL AND k.slope IS NOT NULL AND f.n_neighbours >= 1 AND f.neighbour_mean IS NOT NULL) AS imp
      FROM f LEFT JOIN k ON k.sensor = f.sensor)
SELECT sensor, site_id, date, vwc AS vwc_observed, neighbour_mean, n_neighbours,
       CASE WHEN vwc IS NOT NULL THEN vwc WHEN imp THEN intercept + slope * neighbour_mean END AS vwc_estimate,
       CASE WHEN vwc IS NOT NULL THEN 'observed' WHEN imp THEN 'imputed' ELSE 'missing' END AS source,
       slope, intercept, r2, coalesce(n_fit_days, 0) AS n_fit_days
FROM j
"""


NEIGHBOUR_SOIL_MOISTURE_IMPUTATION_SQL = _imputation_sql()
