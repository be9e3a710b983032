"""Declared schemas and readers for the landed Parquet tables.

Tables are read with an explicit schema so a drifting file cannot change a
column's type under a job, and so Spark skips schema inference on large
directories.  Timestamps are UTC instants (``TimestampType``); every day or
bin derived from them goes through ``paddock.functions.time`` so results do
not depend on the session time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "sites": _schema(
        ("site_id", _L), ("site_name", _S), ("state", _S), ("timezone", _S),
        ("lat", _D), ("lon", _D), ("elevation_m", _D), ("established", T.DateType()),
    ),
    "weather_stations": _schema(
        ("station_id", _S), ("site_id", _L), ("role", _S), ("lat", _D), ("lon", _D),
        ("installed_at", _TS), ("has_primary_thermometer", T.BooleanType()), ("model", _S),
    ),
    "soil_probes": _schema(
        ("sensor", _S), ("site_id", _L), ("label", _S), ("treatment", _S),
        ("topography", _S), ("replicate", T.IntegerType()), ("depth1_cm", _D),
        ("depth2_cm", _D), ("installed_at", _TS), ("removed_at", _TS), ("notes", _S),
    ),
    "station_readings": _schema(
        ("station_id", _S), ("ts", _TS), ("lat", _D), ("lon", _D),
        ("temp_primary", _D), ("temp_secondary", _D), ("rain", _D),
        ("vapour_pressure", _D), ("wind", _D), ("pressure", _D), ("rh", _D),
        ("received_at", _TS), ("record_no", _L),
    ),
    "sensor_readings": _schema(
        ("sensor", _S), ("ts", _TS), ("vwc1", _D), ("vwc2", _D), ("lux", _D),
        ("received_at", _TS), ("export_row", _L),
    ),
    "sensor_archive": _schema(
        ("sensor", _S), ("ts", _TS), ("vwc1_text", _S), ("vwc2_text", _S), ("lux", _D),
    ),
    "sensor_file_rows": _schema(
        ("file_name", _S), ("line_no", _L), ("time_text", _S), ("vwc1_pct", _D),
        ("vwc2_pct", _D), ("vwc1_frac", _D), ("vwc2_frac", _D),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one farm table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the farm tables of one data set.

    ``Tables(spark, base_dir).sensor_readings`` is a fresh lazy scan each
    time; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
