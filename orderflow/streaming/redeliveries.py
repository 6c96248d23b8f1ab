"""Redelivered payment events, and what keeps each from charging its customer a second time.

A log may deliver an event again at a later offset.  A paid order is guarded
by its idempotency key for a day and by its finished payment from then on; a
failed order has only the payment.  Spark's streaming state holds, per order,
its deliveries and when it was paid or failed, so a restart forgets none of
them.  Every delivery is judged at its own time: keys expire by the log's
clock, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schemas import ORDER_FAILED, ORDER_PLACED, PAYMENT_PROCESSED, PAYMENT_RETRY
from orderflow.streaming.sinks import batch_log_writer, latest_per_key, read_batch_log, run_until_idle

KEY_LIFETIME = "24 hours"
_DELIVERY = ["topic", "partition", "offset", "timestamp", "event_id", "attempts"]
_ORDERS = ("order_id string, deliveries array<struct<topic: string, partition: int, offset: bigint, timestamp: timestamp, "
           "event_id: string, attempts: int>>, paid array<timestamp>, ended timestamp")


def order_histories(events: DataFrame) -> DataFrame:
    """Per order, its payment inputs as delivered, its payment times and when it was first paid or failed.

    ``events`` are good events; copies of one log position count once.
    """
    topic = F.col("topic")
    return events.groupBy("order_id").agg(
        F.collect_set(F.when(topic.isin(ORDER_PLACED, PAYMENT_RETRY), F.struct(*_DELIVERY))).alias("deliveries"),
        F.collect_set(F.when(topic == PAYMENT_PROCESSED, F.col("occurred_at"))).alias("paid"),
        F.min(F.when(topic.isin(PAYMENT_PROCESSED, ORDER_FAILED), F.col("occurred_at"))).alias("ended"))


def stopped_redeliveries(orders: DataFrame) -> DataFrame:
    """The deliveries after an event's first, with ``stopped_by``: ``key``, ``payment`` or null."""
    at = F.col("d.timestamp")
    live = F.exists("paid", lambda paid: (paid <= at) & (at < paid + F.expr(f"INTERVAL {KEY_LIFETIME}")))
    each = orders.select("order_id", "paid", "ended", F.explode("deliveries").alias("d")).select(
        "d.*", "order_id", F.when(live, "key").when(F.col("ended") <= at, "payment").alias("stopped_by"))
    position = F.struct("timestamp", "partition", "offset")
    first = each.groupBy("topic", "event_id").agg(F.min(position).alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    return each.join(first, ["topic", "event_id"]).filter(position != F.col("_first")).select(
        "topic", "partition", "offset", "order_id", "attempts", "timestamp", "stopped_by")


def watch_orders(events: DataFrame, path: str) -> None:
    """Bring the order histories under ``path`` up to date with a stream of good events."""
    run_until_idle(order_histories(events), batch_log_writer(f"{path}/orders"), f"{path}/_checkpoint", "update")


def guarded(spark: SparkSession, path: str) -> DataFrame:
    """All redeliveries met so far, judged by everything known now."""
    schema = spark.createDataFrame([], f"{_ORDERS}, batch_id int").schema
    orders = read_batch_log(spark, f"{path}/orders", schema)
    return stopped_redeliveries(latest_per_key(orders, ["order_id"], ["deliveries", "paid", "ended"]))
