"""Bounded carry-forward over a regular time grid.

A value may be carried at most ``max_steps`` grid steps, so instead of an
ordered window over the whole series (one task for an unpartitioned series)
each known value is offered to the next ``max_steps`` bins: the rows are
exploded ``max_steps`` times, grouped by target bin, and the nearest offer
wins.  The work is hash-partitioned by bin and grows only by the constant
factor ``max_steps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.time import MICROS_PER_SECOND


def carry_forward(df: DataFrame, time_col: str, columns: list[str], step_seconds: int,
                  max_steps: int, keys: list[str] | None = None,
                  count_col: str = "n_carried") -> DataFrame:
    """Fill NULLs of ``columns`` from the latest earlier row at most ``max_steps`` steps back.

    Each column is filled separately from the input values (carried values
    are never carried again).  ``count_col`` counts the columns filled in
    the row.  ``keys`` partition independent series (for example a site).
    """
    keys = keys or []
    step = int(step_seconds) * MICROS_PER_SECOND
    offsets = F.explode(F.slice(F.sequence(F.lit(1), F.lit(max(int(max_steps), 1))), 1, max(int(max_steps), 0))).alias("_k")
    offers = (
        df.select(*keys, time_col, *columns, offsets)
        .withColumn(
            "_target",
            F.timestamp_micros(F.unix_micros(F.col(time_col)) + F.col("_k").cast("long") * F.lit(step)),
        )
        .groupBy(*keys, "_target")
        .agg(*[
            F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("_k"), F.col(c).alias("v")))).alias(f"_o_{c}")
            for c in columns
        ])
        .withColumnRenamed("_target", time_col)
    )
    joined = df.join(offers, [*keys, time_col], "left")
    carried = {c: F.col(c).isNull() & F.col(f"_o_{c}").isNotNull() for c in columns}
    n = sum((F.when(cond, 1).otherwise(0) for cond in carried.values()), F.lit(0))
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_o_{c}.v")).alias(c) if c in columns else F.col(c) for c in df.columns],
        n.cast("int").alias(count_col),
    )
