"""Wide-to-long reshaping that keeps NULL values as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: list[str], columns: dict[str, str],
            variable: str = "variable", value: str = "value") -> DataFrame:
    """One row per input row and entry of ``columns`` (label -> source column).

    NULL values are kept, so the output has exactly ``len(columns)`` times
    the input's rows.  The rows are produced by ``inline`` over an array of
    structs, a projection that needs no shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(label).alias(variable), F.col(src).alias(value))
        for label, src in columns.items()
    ])
    return df.select(*ids, F.inline(pairs))
