"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

from orderflow.schemas import TABLES


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")  # outputs must not depend on the session zone
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def sql_rows(root: str, sql: str):
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def differences(spark_df, root: str, sql: str, limit: int = 5):
    """Rows only on the Spark side and only on the SQL side (empty when equal)."""
    cols, expected = sql_rows(root, sql)
    got = [tuple(norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    a, b = Counter(got), Counter(expected)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return only_spark, only_sql, len(got), len(expected)
