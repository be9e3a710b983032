"""CSV and Parquet writers for the result tables.

Spark writes a folder of part files.  Row order inside the output follows
the DataFrame's partitions, so writers that promise an order sort first
(a range-partitioned global sort; each part file holds one sorted range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table_csv(df: DataFrame, path: str, null_value: str = "NA", mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header; NULL is written as ``null_value``.

    An existing output is kept (the write fails) unless ``mode="overwrite"``.
    """
    (df.write.mode(mode)
       .option("header", True)
       .option("nullValue", null_value)
       .option("emptyValue", "")
       .csv(path))


#: Times in full, always in UTC, so that files do not depend on the session's time zone.
UTC_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def utc_text(ts: str) -> Column:
    """An instant as UTC text in the form of ``UTC_TIME``."""
    return F.expr(f"date_format(TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, "
                  f"CAST(unix_micros({ts}) AS DECIMAL(24, 6)) / 1000000), \"{UTC_TIME}\")")


def write_keyed_csv(df: DataFrame, path: str, keys: list[str], order: list[str], mode: str = "errorifexists") -> None:
    """Write one CSV table per key combination under ``path/<key>=<value>/``, in ``order``; missing is ``NA``.

    Each table is one file with a header, also if it is large, since a task writes its rows in order.
    """
    times = {f.name: utc_text(f.name) for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    sorted_rows = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    write = sorted_rows.withColumns(times).write if times else sorted_rows.write
    (write.mode(mode).partitionBy(*keys)
        .option("header", True).option("nullValue", "NA").option("emptyValue", "").csv(path))


def read_keyed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_keyed_csv`` wrote from a table with ``schema``."""
    times = {f.name: F.to_timestamp(f.name) for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType) for f in schema.fields])
    rows = spark.read.schema(as_text).option("header", True).option("enforceSchema", False).option("nullValue", "NA").csv(path)
    return (rows.withColumns(times) if times else rows).select(*schema.names)


def _with_csv_headers(df: DataFrame, headers: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(h) for c, h in zip(df.columns, headers)])


def write_forcing_csv(forcing: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one forcing table in the model's file format.

    A leading unnamed column holds the 0-based row index in date order, then
    the 11 forcing headers follow; missing values are empty fields.  The
    index comes from ``row_number`` over the date order: a forcing table has
    one row per day, so this window is day-sized.
    """
    from paddock.plans.forcing import FORCING_COLUMNS, FORCING_HEADERS

    indexed = forcing.select(
        (F.row_number().over(Window.orderBy("date")) - 1).alias("_index"), *FORCING_COLUMNS
    )
    out = _with_csv_headers(indexed, [""] + FORCING_HEADERS).coalesce(1)
    (out.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path))


def write_forcing_per_sensor(forcing: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every probe's forcing table under ``path/sensor=<id>/`` in the model's file format.

    Rows are hash-partitioned by probe, so each probe's table is written by
    one task as one part file, sorted by date, with its 0-based index.
    """
    from paddock.plans.forcing import FORCING_COLUMNS, FORCING_HEADERS

    w = Window.partitionBy("sensor").orderBy("date")
    indexed = forcing.select(
        "sensor", (F.row_number().over(w) - 1).alias("_index"), *FORCING_COLUMNS
    )
    out = indexed.select(
        "sensor", *[F.col(c).alias(h) for c, h in zip(["_index"] + FORCING_COLUMNS, [""] + FORCING_HEADERS)]
    )
    (out.repartition("sensor").sortWithinPartitions("sensor", "Date")
        .write.mode(mode)
        .partitionBy("sensor")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path))
