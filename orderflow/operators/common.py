"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: list[str], order: list[str], alias: str = "_first") -> DataFrame:
    """The first row per ``key`` by ``order`` (ties broken by the remaining columns).

    Written as ``min`` over a struct so it is an aggregate with map-side
    partial aggregation: a hot key is reduced on each mapper before the
    shuffle instead of being sorted as one giant group.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias(alias)
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"{alias}.{c}").alias(c) for c in order + rest])


def ts(value: str) -> Column:
    """A UTC timestamp literal from ISO text such as ``2025-07-01T00:00:00Z``."""
    return F.lit(value).cast("timestamp")


def blocked_running(df: DataFrame, group_cols: list[str], order_col: str, values: dict[str, str], how: str,
                    block_size: int, inclusive: bool = True) -> DataFrame:
    """Running ``max`` or ``sum`` of columns along ``order_col`` within ``group_cols``.

    A plain running window puts a whole group (say, one log partition) into
    one task.  Here rows are cut into blocks of ``block_size`` consecutive
    order values: each block is reduced to one row, the prefix over those
    few rows is a tiny window, and the rest runs per block in parallel.
    ``values`` maps an input column to its output column.  With
    ``inclusive=False`` a row's own value is left out (``null`` when nothing
    precedes it).
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)))
    per_block = d.groupBy(*group_cols, blk).agg(*[agg(c).alias(f"_bt_{c}") for c in values])
    w_blocks = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*group_cols, blk, *[agg(f"_bt_{c}").over(w_blocks).alias(f"_pre_{c}") for c in values])
    d = d.join(prefix, [*group_cols, blk], "left")
    end = 0 if inclusive else -1
    w_rows = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    outs = []
    for c, out in values.items():
        within = agg(c).over(w_rows)
        if how == "max":
            outs.append(F.greatest(F.col(f"_pre_{c}"), within).alias(out))
        else:
            outs.append((F.coalesce(F.col(f"_pre_{c}"), F.lit(0)) + F.coalesce(within, F.lit(0))).alias(out))
    keep = [c for c in df.columns]
    return d.select(*keep, *outs)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it is at most ``max_rows`` rows.

    Above the bound the plain DataFrame is returned and the planner picks a
    shuffle join.  The check reads at most ``max_rows + 1`` rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def blocked_row_number(df: DataFrame, group_cols: list[str], time_col: str, tiebreak: list[str],
                       block_us: int = 60_000_000, out: str = "offset") -> DataFrame:
    """0-based position of each row within ``group_cols`` ordered by ``time_col`` then ``tiebreak``.

    A plain ``row_number`` sorts a whole group in one task, so a hot group
    (one busy log partition) would be one task.  Rows are cut into time
    blocks of ``block_us``: rows per block are counted, a small window over
    the block counts gives each block's starting position, and rows are
    numbered within each block in parallel.
    """
    t = F.unix_micros(time_col)
    d = df.withColumn("_blk", F.floor(t / F.lit(block_us)))
    counts = d.groupBy(*group_cols, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    w_blocks = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group_cols, "_blk", F.coalesce(F.sum("_c").over(w_blocks), F.lit(0)).alias("_start"))
    d = d.join(starts, [*group_cols, "_blk"], "left")
    w_rows = Window.partitionBy(*group_cols, "_blk").orderBy(time_col, *tiebreak)
    return d.withColumn(out, (F.col("_start") + F.row_number().over(w_rows) - 1).cast("long")).drop("_blk", "_start")
