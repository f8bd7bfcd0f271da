"""Order-free comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{base}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).value if v.tzinfo else v.value
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).value
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    return Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(a: Counter, b: Counter, n: int = 5):
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return only_a, only_b
