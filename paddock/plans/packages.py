"""Publishing each farm's season as a package of CSV tables, with a manifest taken from the written files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.et0 import ET0_COLUMNS, SITE_DAILY_ET0_SQL, site_daily_et0_job
from paddock.plans.gapfill import (FILLED_LUX_COLUMNS, FILLED_LUX_EXTRACT_SQL, GAP_FILLED_COLUMNS,
                                   GAP_FILLED_SENSOR_DAYS_SQL, MISSINGNESS_BY_SENSOR_SQL, filled_lux_extract, gap_filled_sensor_days, missingness_by_sensor)
from paddock.plans.weather import MERGED_COLUMNS, SITE_GAP_FILLED_WEATHER_SQL, site_gap_filled_weather_job
from paddock.session import new_shared_folder
from paddock.sources.sinks import write_keyed_csv, write_table_csv
from paddock.sources.tables import Tables

#: Each table of a package: the order of its rows, and the column that dates them.
PACKAGE_TABLES = {
    "sensor_days": (["sensor", "date"], "date"),
    "lux": (["sensor", "date"], "date"),
    "missingness": (["sensor"], None),
    "weather": (["datetime_utc"], "datetime_utc"),
    "et0": (["date"], "date"),
}


def publish_farm_packages(tables: dict[str, DataFrame], sites: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``PACKAGE_TABLES`` of every farm under ``out_dir/<table>/farm=<site_id>`` and a manifest beside them.

    Each table needs a column ``farm``, which names its folder and is not in the files. Missing values are
    written as ``NA``. A package published there before is replaced. The manifest counts what the files hold:
    rows, ``NA`` cells, first and last date, with a row for every farm of ``sites`` and table.
    """
    counted = []
    for name, (order, dated_by) in PACKAGE_TABLES.items():
        path = f"{out_dir}/{name}"
        in_package = tables[name].join(sites.select(F.col("site_id").alias("farm")), "farm", "left_semi")
        write_keyed_csv(in_package, path, ["farm"], order, mode="overwrite")
        columns = [c for c in in_package.columns if c != "farm"]
        files = sites.sparkSession.read.schema(", ".join(f"`{c}` string" for c in columns) + ", farm long").option("header", True).csv(path)
        missing = sum((F.when(F.col(c) == "NA", 1).otherwise(0) for c in columns), F.lit(0))
        # Dates and times in ISO form sort as text, and a time's first ten characters are its UTC date.
        date = F.when(F.col(dated_by) != "NA", F.left(dated_by, F.lit(10)).cast("date")) if dated_by else F.lit(None).cast("date")
        counted.append(files.groupBy(F.col("farm").alias("site_id")).agg(
            F.count("*").alias("n_rows"), F.sum(missing).cast("long").alias("n_missing"), F.min(date).alias("first_date"),
            F.max(date).alias("last_date")).withColumn("dataset", F.lit(name)))
    found = counted[0]
    for more in counted[1:]:
        found = found.unionByName(more)
    every = sites.select("site_id", F.explode(F.array(*map(F.lit, PACKAGE_TABLES))).alias("dataset"))
    manifest = every.join(found, ["site_id", "dataset"], "left").na.fill(0, ["n_rows", "n_missing"]).select(
        "site_id", "dataset", "n_rows", "n_missing", "first_date", "last_date")
    write_table_csv(manifest, f"{out_dir}/manifest", mode="overwrite")
    return sites.sparkSession.read.schema(manifest.schema).option("header", True).option("nullValue", "NA").csv(f"{out_dir}/manifest")


def farm_data_packages_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the packages of all farms; by default into a new shared folder."""
    t = Tables(spark, base_dir)
    filled = gap_filled_sensor_days(t.sensor_readings, t.sensor_archive)
    of_probe = {"sensor_days": filled, "lux": filled_lux_extract(filled), "missingness": missingness_by_sensor(filled)}
    farms = t.soil_probes.select("sensor", F.col("site_id").alias("farm"))
    of_farm = {"weather": site_gap_filled_weather_job(spark, base_dir), "et0": site_daily_et0_job(spark, base_dir)}
    tables = {n: d.join(farms, "sensor") for n, d in of_probe.items()} | {n: d.withColumn("farm", F.col("site_id")) for n, d in of_farm.items()}
    return publish_farm_packages(tables, t.sites, out_dir or new_shared_folder(spark, "farm-packages"))


def _manifest_part(name: str, sql: str, columns: list[str], site: str, first: str, last: str) -> str:
    missing = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in columns)
    return f"""
SELECT site_id, '{name}' AS dataset, count(*) AS n, sum({missing}) AS m, {first} AS a, {last} AS b FROM ({sql}) {site} GROUP BY site_id"""


def _manifest_sql() -> str:
    probe, day = "JOIN soil_probes USING (sensor)", ("min(date)", "max(date)")
    time = tuple(f"CAST(timezone('UTC', {f}(datetime_utc)) AS DATE)" for f in ("min", "max"))
    parts = [("sensor_days", GAP_FILLED_SENSOR_DAYS_SQL, GAP_FILLED_COLUMNS, probe, *day),
             ("lux", FILLED_LUX_EXTRACT_SQL, FILLED_LUX_COLUMNS, probe, *day),
             ("missingness", MISSINGNESS_BY_SENSOR_SQL, ["sensor"], probe, "CAST(NULL AS DATE)", "CAST(NULL AS DATE)"),
             ("weather", SITE_GAP_FILLED_WEATHER_SQL, MERGED_COLUMNS, "", *time), ("et0", SITE_DAILY_ET0_SQL, ET0_COLUMNS, "", *day)]
    names = ", ".join(f"'{p[0]}'" for p in parts)
    return f"""
WITH f AS ({' UNION ALL '.join(_manifest_part(*p) for p in parts)}),
e AS (SELECT site_id, unnest([{names}]) AS dataset FROM sites)
SELECT site_id, dataset, coalesce(n, 0) AS n_rows, CAST(coalesce(m, 0) AS BIGINT) AS n_missing, a AS first_date, b AS last_date
FROM e LEFT JOIN f USING (site_id, dataset)
"""


FARM_DATA_PACKAGES_SQL = _manifest_sql()
