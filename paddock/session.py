"""Session settings sized for the farm jobs.

The jobs never change the caller's session; ``scale_conf`` proposes
settings for a given input size and core count, to be passed to the
session builder or applied with ``apply_conf``:

* adaptive execution with partition coalescing and skew-join splitting, so
  a probe or station holding a large share of rows is split at run time;
* shuffle partitions sized so each holds about ``shuffle_partition_bytes``
  of shuffled data, which keeps sort and aggregation buffers in memory;
* a broadcast threshold that covers the registries (sites, stations,
  probes) and the day-sized station tables, but never a reading table;
* the RocksDB state store for the streaming aggregates, whose state (one
  row per probe-day or station-bin) can outgrow executor memory.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_conf(input_bytes: int, cores: int, shuffle_partition_bytes: int = 256 * MB,
               shuffle_fraction: float = 0.3) -> dict[str, str]:
    """Settings for jobs reading ``input_bytes`` of Parquet on ``cores`` executor cores.

    ``shuffle_fraction`` is the share of the input expected to cross a
    shuffle; partial aggregation keeps it well below 1 for these jobs.
    """
    shuffled = max(1, int(input_bytes * shuffle_fraction))
    partitions = max(2 * cores, math.ceil(shuffled / shuffle_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (the state-store provider only affects new queries)."""
    for key, value in conf.items():
        spark.conf.set(key, value)


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """An unused path in the folder that ``spark.checkpoint.dir`` names, else in the warehouse.

    All machines of a cluster share both.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
