"""Heavy hitters in bounded memory, from Spark's frequent-items sketch."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Keys whose share of rows is at least ``support``, with estimated counts.

    Returned: every key with true count >= ``support * N`` (N = all rows); no
    key below ``(support - error) * N``; each estimate within ``error * N`` of
    the truth (an overestimate).  A sketch of ``m`` counters errs by at most
    ``3.5 * N / m``, however its parts were merged, which sets their number.
    Null keys count towards N only.
    """
    counters = ceil(3.5 / error)
    most = min(counters, ceil(1 / max(support - error, error)))
    sketch = F.expr(f"approx_top_k(`{key}`, {most}, {counters})")
    found = df.select(F.col(key).cast("string").alias(key)).agg(sketch.alias("top"), F.count("*").alias("total"))
    return found.select("total", F.inline("top").alias(key, "n")).where(
        F.col(key).isNotNull() & (F.col("n") >= support * F.col("total"))).select(key, "n")
