"""Streaming intake, outbox relay and customer notifications."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import orders as order_ops
from orderflow.operators.common import blocked_row_number
from orderflow.operators.maintenance import quarantine_dead_letters
from orderflow.operators.notifications import MESSAGES, notifications
from orderflow.schemas import ORDER_REQUESTS
from orderflow.sources.codec import decode_events
from orderflow.sources.store import commit_with_outbox
from orderflow.sources.tables import exists

#: Partitions of each topic in a relayed log, whatever the session's settings are.
LOG_PARTITIONS = 64


def intake_sink(spark: SparkSession, store: str):
    """``foreachBatch`` function accepting one micro-batch of requests.

    Orders, outbox rows, rejections and per-request decisions of the batch
    go to the store in one commit.  A request id that an earlier batch met is
    skipped however much later its resend arrives, by an index that holds a
    narrow row per request and batch: when it was received and what would be
    decided on that copy.  A replayed batch replaces its own output and index
    entries.
    """
    index = request_index(store)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = order_ops.counted_requests(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if counted.isEmpty():
                return
            fresh = counted
            if exists(spark, index):
                seen = spark.read.parquet(index).filter(F.col("batch_id") < batch_id).select("request_id")
                fresh = counted.join(seen, "request_id", "left_anti")
            out = order_ops.accept_orders(fresh)
            commit_with_outbox(spark, store, {
                "decisions": (out["decisions"], "request_id"),
                "orders": (out["orders"], "order_id"),
                "outbox": (out["outbox"], "id"),
                "rejections": (out["rejections"], "request_id"),
            }, batch_id=batch_id, skip_stored=False)
            judged = order_ops.accept_orders(counted)["decisions"].join(counted.select("request_id", "received_at"), "request_id")
            judged.write.mode("overwrite").parquet(f"{index}/batch_id={batch_id}")
        finally:
            counted.unpersist()

    return sink


def request_index(store: str) -> str:
    """Folder of the requests met by the intake of ``store``, with a decision per copy."""
    return f"{store.rstrip('/')}_request_index"


def accepted_requests(spark: SparkSession, store: str) -> DataFrame:
    """One decision per request, with the content and time of its earliest copy.

    Whether there is an order was settled when the request was first met.  A
    copy that arrives later but was received earlier corrects customer, total
    and time, unless it would have been decided the other way.
    """
    decisions = order_ops.accept_orders(spark.createDataFrame([], ORDER_REQUESTS))["decisions"]
    if not exists(spark, request_index(store)):
        return decisions  # no request has arrived yet
    stored = decisions.withColumns({"received_at": F.current_timestamp(), "batch_id": F.lit(0)}).schema
    met = spark.read.schema(stored).parquet(request_index(store))
    earliest = F.min_by(F.struct(*decisions.columns[1:]), F.struct("received_at", "batch_id")).alias("decision")
    outcomes = met.groupBy("request_id", F.col("order_id").isNotNull().alias("_accepted")).agg(
        earliest, F.min(F.struct("batch_id", "received_at")).alias("_met"))
    return outcomes.groupBy("request_id").agg(F.min_by("decision", "_met").alias("decision")).select("request_id", "decision.*")


def relay_records(outbox: DataFrame) -> DataFrame:
    """Outbox rows as log records: topic, key, value, eventType header, time."""
    headers = F.array(F.struct(F.lit("id").alias("key"), F.encode(F.col("id").cast("string"), "UTF-8").alias("value")),
                      F.struct(F.lit("eventType").alias("key"), F.encode(F.col("type"), "UTF-8").alias("value")))
    return outbox.select(F.col("id").alias("outbox_id"), F.col("aggregatetype").alias("topic"),
                         F.col("aggregateid").alias("key"), F.col("payload").alias("value"),
                         F.col("type").alias("event_type"), F.col("createdat").alias("timestamp"),
                         headers.alias("headers"))


def relay_sink(log: str, partitions: int = LOG_PARTITIONS):
    """Append each batch to the log, partitioned by topic, with offsets per log partition.

    Keys hash into ``partitions`` log partitions (all events of one order in
    one partition), a number that must stay the same for one log.  Offsets are the batch id in the high bits and the rank
    by creation time within the batch, topic and partition in the low bits,
    so they grow with time and a replayed batch writes the same offsets.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        parted = batch.withColumn("partition", log_partition(F.col("key"), partitions))
        ranked = blocked_row_number(parted, ["topic", "partition"], "timestamp", ["outbox_id"], out="_pos")
        ranked = ranked.withColumn("offset", F.lit(batch_id).cast("long") * F.lit(1 << 32) + F.col("_pos")).drop("_pos")
        ranked.write.mode("overwrite").partitionBy("topic").parquet(f"{log}/batch_id={batch_id}")

    return sink


def log_partition(key, partitions: int):
    """Log partition of a record key: a stable hash, so one order stays in one partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def notify_sink(path: str):
    """Write each batch's messages, and its undecodable records to dead letters."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        notifications(batch).write.mode("overwrite").parquet(f"{path}/messages/batch_id={batch_id}")
        quarantine_dead_letters(batch).write.mode("overwrite").parquet(f"{path}/dead_letters/batch_id={batch_id}")
        batch.unpersist()

    return sink


def notification_inputs(records: DataFrame) -> DataFrame:
    """Decoded records of the notifying topics (stream-deduplicated by log position)."""
    return decode_events(records, list(MESSAGES), with_declared=True)


def route_outbox(outbox: DataFrame, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Batch relay of outbox rows into log records (record schema).

    The partition is a hash of the key, so all events of one order share a
    partition, and offsets rank rows by creation time within each topic and
    partition.  The ranking runs per time block, so even a hot partition
    spreads over many tasks.
    """
    recs = relay_records(outbox).withColumn("partition", log_partition(F.col("key"), partitions))
    return blocked_row_number(recs, ["topic", "partition"], "timestamp", ["outbox_id"]).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "headers")
