"""The live analytics: per-minute order counts, product counts, payment outcomes, revenue.

All of them are plain aggregations (counts and one exact sum), so they run
the same over a batch or a stream and Spark combines them map-side before
the shuffle; a hot product or the single revenue total never lands on one
task unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.common import blocked_running
from orderflow.schemas import MONEY_SUM, ORDER_FAILED, ORDER_PLACED, PAYMENT_PROCESSED
from orderflow.sources.topics import distinct_records

MINUTE_US = 60_000_000
OUTCOMES = {PAYMENT_PROCESSED: "SUCCESS", ORDER_FAILED: "FAILED"}


def drop_late(records: DataFrame, size_us: int = MINUTE_US, block_size: int = 1 << 20) -> DataFrame:
    """Flag order-placed records that arrive after their window closed (zero grace).

    Per log partition, in offset order, stream time is the largest
    timestamp of the earlier records; a record is late when its window ends
    at or before that.  Values are not parsed, so corrupt ones count.  The
    running maximum is computed in blocks of ``block_size`` offsets so a
    single-partition topic still spreads over many tasks.
    """
    return flag_late(distinct_records(placed_positions(records)), size_us, block_size)


def placed_positions(records: DataFrame) -> DataFrame:
    """Position, key and time of the order-placed records that have a key and a value."""
    return records.filter((F.col("topic") == ORDER_PLACED) & F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", "key", "timestamp")


def flag_late(placed: DataFrame, size_us: int = MINUTE_US, block_size: int = 1 << 20,
              before: DataFrame | None = None) -> DataFrame:
    """The rule of ``drop_late`` for ``placed_positions`` that hold each position once.

    A part of a log takes the stream time reached ``before`` it: one row per
    log partition with ``partition`` and ``reached`` (microseconds).
    """
    r = placed.withColumn("_t", F.unix_micros("timestamp"))
    r = blocked_running(r, ["partition"], "offset", {"_t": "_stream_time"}, "max", block_size, inclusive=False)
    if before is not None:
        r = r.join(F.broadcast(before), "partition", "left").withColumn("_stream_time", F.greatest("_stream_time", "reached"))
    start = F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us))
    late = F.coalesce(start + F.lit(size_us) <= F.col("_stream_time"), F.lit(False))
    return r.select("partition", "offset", "key", "timestamp", F.timestamp_micros(start).alias("window_start"),
                    late.alias("late"))


def orders_per_minute_by_key(flagged: DataFrame) -> DataFrame:
    """On-time order-placed records per (minute, record key)."""
    return flagged.filter(~F.col("late")).groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("n"))


def orders_per_minute(flagged: DataFrame) -> DataFrame:
    """On-time order-placed records per minute."""
    return flagged.filter(~F.col("late")).groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))


def current_minute(by_key: DataFrame, as_of: Column, size_us: int = MINUTE_US) -> DataFrame:
    """Per key, the count of the latest window starting in ``[as_of - size, as_of]``.

    A key in both windows takes the later window's count (not the sum).
    """
    lo = F.timestamp_micros(F.unix_micros(as_of) - F.lit(size_us))
    recent = by_key.filter((F.col("window_start") >= lo) & (F.col("window_start") <= as_of))
    return recent.groupBy("key").agg(F.max_by("n", "window_start").alias("n"))


def order_lines(events: DataFrame) -> DataFrame:
    """One row per line item of each good order-placed record; empty lists give none."""
    placed = events.filter(F.col("topic") == ORDER_PLACED)
    lines = placed.select("partition", "offset", "order_id", F.posexplode("items").alias("line_no", "item"))
    return lines.select("partition", "offset", F.col("line_no").cast("int").alias("line_no"), "order_id",
                        F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity"),
                        F.col("item.price_per_item").alias("price_per_item"))


def top_products(lines: DataFrame) -> DataFrame:
    """Line items per product, all time; quantity ignored, unsorted, unlimited."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def top_products_ranked(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent products (ties by product id), with rank 1..k."""
    top = counts.orderBy(F.desc("n"), F.asc("product_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("product_id"))).alias("rank"),
                      "product_id", "n")


def outcome_stream(records: DataFrame) -> DataFrame:
    """Payment-processed records labelled SUCCESS and order-failed FAILED, merged.

    Payloads are not parsed; duplicates at other offsets stay.
    """
    r = records.filter(F.col("topic").isin(list(OUTCOMES)) & F.col("value").isNotNull())
    r = distinct_records(r.select("topic", "partition", "offset", "key", "timestamp"))
    label = F.when(F.col("topic") == PAYMENT_PROCESSED, "SUCCESS").otherwise("FAILED")
    return r.select(label.alias("outcome"), "partition", "offset", "key", "timestamp")


def payment_outcomes(outcomes: DataFrame) -> DataFrame:
    """All-time count per outcome; an outcome never seen has no row."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def confirmed_revenue(events: DataFrame) -> DataFrame:
    """Exact sum of payment-processed totals; 0 when there are none."""
    processed = events.filter(F.col("topic") == PAYMENT_PROCESSED)
    return processed.agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def processing_lag(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Backlog as the load-test poller computes it: line items minus outcomes.

    Both totals come from one aggregation over the union of the inputs.
    """
    tagged = lines.select(F.lit(1).alias("_line")).unionByName(outcomes.select(F.lit(0).alias("_line")))
    totals = tagged.agg(F.sum("_line").alias("orders"), F.count_if(F.col("_line") == 0).alias("payments"))
    return totals.select(F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                         F.col("payments").cast("bigint").alias("payments")).withColumn(
        "lag", F.col("orders") - F.col("payments"))
