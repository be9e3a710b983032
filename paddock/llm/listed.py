"""Picking the rows whose key a list may hold.

A join with a list that is too long to broadcast moves all rows between machines, texts included. Where the
list names only a few of them, the others can be told apart first and stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each listed key (one in so many other rows is picked as well), and the most bits of all (64 MB).
BITS_A_KEY, MOST_BITS = 64, 1 << 29
#: Bits of one of Spark's bitmaps.
PAGE = 8 * 4096


def mark_listed(rows: DataFrame, key: str, listed: DataFrame, name: str) -> DataFrame:
    """Add the boolean column ``name``, true for all rows whose ``key`` is in ``listed`` and for few others.

    Tasks look keys up in a bitmap of the listed ones' hashes; a longer list than it has room for only marks
    more of the other rows. Null keys are never marked. ``listed`` is read twice.
    """
    bits = min(MOST_BITS, max(PAGE, BITS_A_KEY * listed.count()))

    def place(column: str):
        return F.pmod(F.xxhash64(column), F.lit(bits))

    pages = (listed.select(F.floor(place(key) / PAGE).alias("_page"), (place(key) % PAGE).alias("_bit"))
             .repartition("_page").groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    at = place(key) % PAGE
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.col(key).isNotNull() & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("_page", F.floor(place(key) / PAGE)).join(F.broadcast(pages), "_page", "left")
            .select(*rows.columns, found.alias(name)))
