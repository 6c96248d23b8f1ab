"""Live views of the event log, kept current as records arrive.

Four views, each its own streaming query with its own checkpoint so each
resumes on its own after a stop:

* ``orders_per_minute`` -- order-placed records per (minute, record key),
  late records dropped with zero grace by the rule of the batch ``drop_late``:
  records are compared in offset order within a micro-batch, and with the
  time that their log partition had reached before it.  Each batch writes
  its count deltas.
* ``top_products`` / ``payment_outcomes`` / ``confirmed_revenue`` --
  streaming aggregations in update mode; each batch writes the updated
  totals.

``view_snapshot`` reads a view while the streams run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import analytics
from orderflow.schemas import MONEY_SUM, PAYMENT_PROCESSED
from orderflow.sources.codec import decode_events
from orderflow.sources.topics import distinct_records
from orderflow.streaming.sinks import (
    batch_log_writer, batches_since_compaction, compact_batch_log, numbered, read_batch_log, start_until_idle,
)

VIEWS = ["orders_per_minute", "top_products", "payment_outcomes", "confirmed_revenue"]

_REACHED = "partition int, reached long"


def view_streams(records: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """The four view streams over a streaming ``records`` DataFrame, with output modes."""
    good = decode_events(records).filter(F.col("event_id").isNotNull())
    lines = analytics.order_lines(good)
    return {
        "orders_per_minute": (distinct_records(analytics.placed_positions(records), ["partition", "offset"]), "append"),
        "top_products": (lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "update"),
        "payment_outcomes": (analytics.payment_outcomes(analytics.outcome_stream(records)), "update"),
        "confirmed_revenue": (good.filter(F.col("topic") == PAYMENT_PROCESSED).agg(
            F.sum("total_price").cast(MONEY_SUM).alias("revenue")), "update"),
    }


def _minute_deltas(path: str):
    """Count each micro-batch's on-time records; a small table carries on the stream time of each log partition."""
    write, times = batch_log_writer(f"{path}/log"), f"{path}/stream_time"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [i for i in numbered(spark, times, "batch_id", finished=True) if i < batch_id]
        before = (spark.read.schema(_REACHED).parquet(f"{times}/batch_id={earlier[-1]}") if earlier
                  else spark.createDataFrame([], _REACHED))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            flagged = analytics.flag_late(batch, before=before)
            write(analytics.orders_per_minute_by_key(flagged), batch_id)
            reached = batch.select("partition", F.unix_micros("timestamp").alias("reached")).unionByName(before)
            reached.groupBy("partition").agg(F.max("reached").alias("reached")).coalesce(1).write.mode("overwrite").parquet(
                f"{times}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return sink


# How each view's batch log folds: key columns, value columns, and whether batches replace or add up.
_FOLD = {
    "orders_per_minute": (["window_start", "key"], ["n"], "sum"),
    "top_products": (["product_id"], ["n"], "latest"),
    "payment_outcomes": (["outcome"], ["n"], "latest"),
    "confirmed_revenue": ([], ["revenue"], "latest"),
}


def run_live_views(spark: SparkSession, records: DataFrame, path: str, views: list[str] | None = None,
                   compact_every: int = 100) -> None:
    """Bring the views under ``path`` up to date with ``records`` (a stream), then stop.

    Each view keeps its state under ``path/<view>/_checkpoint`` and its
    output under ``path/<view>/log``.  A log that has grown by
    ``compact_every`` batches since it was last folded is folded again, so
    reading a view never scans more than that many batches.
    """
    streams = view_streams(records)
    running = []
    for name in views or VIEWS:  # independent queries: run them side by side
        stream, mode = streams[name]
        log = f"{path}/{name}/log"
        sink = _minute_deltas(f"{path}/{name}") if name == "orders_per_minute" else batch_log_writer(log)
        running.append(start_until_idle(stream, sink, f"{path}/{name}/_checkpoint", mode))
    for q in running:
        q.awaitTermination()
    for name in views or VIEWS:
        log = f"{path}/{name}/log"
        if batches_since_compaction(spark, log) >= compact_every:
            key, values, how = _FOLD[name]
            compact_batch_log(spark, log, key, values, how)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def view_snapshot(spark: SparkSession, path: str, name: str, key: str | None = None) -> DataFrame:
    """Current contents of view ``name``, whole or for one key.

    ``top_products`` and ``payment_outcomes`` give ``(key, n)``;
    ``orders_per_minute`` gives ``(window_start, key, n)``;
    ``confirmed_revenue`` gives one ``revenue`` row, 0 before any payment.
    A view that was never started is an error.
    """
    if name not in VIEWS:
        raise ValueError(f"unknown view: {name}")
    if not _exists(spark, f"{path}/{name}/_checkpoint"):
        raise RuntimeError(f"view {name} has not been started under {path}")
    log_path = f"{path}/{name}/log"
    log = read_batch_log(spark, log_path) if _exists(spark, log_path) else None
    if name == "confirmed_revenue":
        if log is None:
            return spark.range(1).select(F.lit(0).cast(MONEY_SUM).alias("revenue"))
        total = log.agg(F.max_by("revenue", "batch_id").alias("revenue"))
        return total.select(F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    if name == "orders_per_minute":
        if log is None:
            return spark.createDataFrame([], "window_start timestamp, key string, n bigint")
        out = log.groupBy("window_start", "key").agg(F.sum("n").cast("bigint").alias("n"))
    else:
        col = "product_id" if name == "top_products" else "outcome"
        if log is None:
            return spark.createDataFrame([], "key string, n bigint")
        out = log.groupBy(F.col(col).alias("key")).agg(F.max_by("n", "batch_id").alias("n"))
    return out if key is None else out.filter(F.col("key") == key)


def live_views_table(spark: SparkSession, path: str) -> DataFrame:
    """All four views as one table: ``view, window_start, key, n, revenue``."""
    minute = view_snapshot(spark, path, "orders_per_minute").select(
        F.lit("orders_per_minute").alias("view"), "window_start", "key", "n",
        F.lit(None).cast(MONEY_SUM).alias("revenue"))
    parts = [minute]
    for name in ("top_products", "payment_outcomes"):
        parts.append(view_snapshot(spark, path, name).select(
            F.lit(name).alias("view"), F.lit(None).cast("timestamp").alias("window_start"), "key", "n",
            F.lit(None).cast(MONEY_SUM).alias("revenue")))
    parts.append(view_snapshot(spark, path, "confirmed_revenue").select(
        F.lit("confirmed_revenue").alias("view"), F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("bigint").alias("n"), "revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
