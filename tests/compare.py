"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def utc(text: str) -> dt.datetime:
    """An aware UTC instant from ``YYYY-MM-DD HH:MM:SS`` text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with timestamps as epoch microseconds and NTZ timestamps as text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return (v - EPOCH) // dt.timedelta(microseconds=1)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return v


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_duck_value(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) and not math.isnan(v) else str(v) if isinstance(v, float) else v)) for v in row)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str, min_rows: int = 1) -> list[tuple]:
    """Assert that ``df`` and the statement return the same multiset of rows."""
    got = spark_rows(df)
    names, want = duck_rows(con, sql)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    assert len(got) >= min_rows, f"expected at least {min_rows} rows, got {len(got)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert all(_same(a, b) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"
    return got
