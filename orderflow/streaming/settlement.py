"""Incremental settlement of payments from two streams: placed orders and charge decisions.

The final payment row of an order depends only on per-order minima: its
first placement by ``(timestamp, partition, offset)`` (customer and stated
total) and, per charge 1..M, the earliest decision (approval first on a
tie).  The stream keeps exactly those minima as Spark's own aggregation
state, keyed by ``order_id`` and updated in place each micro-batch
(partial aggregation first, so a hot order is combined before the
shuffle).  The closed-form transition table is then a projection.

Consequences:

* records and decisions may arrive in any order and any batch split; an
  order missing its next decision waits (never read as a decline);
* redelivered records and repeated decisions do not change a minimum, so
  they count once without a separate deduplication state;
* the state of settled orders is kept (no watermark), so a record arriving
  much later is still recognised.

Each micro-batch writes the changed payment rows to an upsert log keyed by
``order_id`` and the events those rows imply (retry events 1..r and the
terminal event) under deterministic event ids, leaving out events that an
earlier batch wrote; both writes replace their own batch folder, so a
replayed batch repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.ids import derived_uuid
from orderflow.operators.common import broadcast_if_small
from orderflow.operators.payments import SETTLED_COLUMNS, _decision_code, settled_from_minima, settlement_outbox
from orderflow.schemas import ORDER_PLACED
from orderflow.streaming.sinks import batches_since_compaction, compact_batch_log, latest_per_key, read_batch_log


def settlement_minima(placed: DataFrame, decisions: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per-order minima over both inputs (batch or stream)."""
    m = max_attempts
    first = F.struct(F.unix_micros("timestamp").alias("ts"), F.col("partition").alias("part"),
                     F.col("offset").alias("off"), "customer_id", "total_price")
    none = F.lit(None).cast("long")
    o = placed.filter(F.col("topic") == ORDER_PLACED).select(
        "order_id", first.alias("first"), *[none.alias(f"c{n}") for n in range(1, m + 1)])
    code = _decision_code()
    d = decisions.filter(F.col("attempt_no").between(1, m)).select(
        "order_id", F.lit(None).cast(o.schema["first"].dataType).alias("first"),
        *[F.when(F.col("attempt_no") == n, code).alias(f"c{n}") for n in range(1, m + 1)])
    both = o.unionByName(d)
    return both.groupBy("order_id").agg(F.min("first").alias("first"),
                                        *[F.min(f"c{n}").alias(f"c{n}") for n in range(1, m + 1)])


def settlement_changes(placed: DataFrame, decisions: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Payment rows of the orders each micro-batch changed (update output mode)."""
    return settled_from_minima(settlement_minima(placed, decisions, max_attempts), max_attempts)


def _event_rows(settled: DataFrame) -> DataFrame:
    ev = settlement_outbox(settled)
    eid = derived_uuid("event:payment", F.col("order_id"), F.col("topic"), F.coalesce(F.col("attempts"), F.lit(0)))
    return ev.select(eid.alias("event_id"), "order_id", "topic", "attempts")


def settlement_sink(path: str):
    """Write each batch's payment upserts and implied events, idempotently per batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{path}/payments/batch_id={batch_id}")
        events = _event_rows(batch)
        if batch_id > 0:
            written = read_batch_log(batch.sparkSession, f"{path}/events", events.schema).filter(
                F.col("batch_id") < batch_id).select("event_id")
            again = written.join(broadcast_if_small(events.select("event_id")), "event_id", "left_semi")
            events = events.join(again, "event_id", "left_anti")
        events.write.mode("overwrite").parquet(f"{path}/events/batch_id={batch_id}")
        batch.unpersist()

    return sink


def current_payments(spark: SparkSession, path: str) -> DataFrame:
    """The payments table: the latest row of each order in the upsert log."""
    log = read_batch_log(spark, f"{path}/payments")
    cols = [c for c in SETTLED_COLUMNS if c != "order_id"]
    return latest_per_key(log, ["order_id"], cols).select(*SETTLED_COLUMNS)


def emitted_events(spark: SparkSession, path: str) -> DataFrame:
    """Every event the settlement emitted; each was written once."""
    return read_batch_log(spark, f"{path}/events").drop("batch_id")


def fold_logs(spark: SparkSession, path: str, compact_every: int = 100) -> None:
    """Fold the payment upsert log and the event log once they grew by ``compact_every`` batches."""
    if batches_since_compaction(spark, f"{path}/payments") >= compact_every:
        compact_batch_log(spark, f"{path}/payments", ["order_id"], [c for c in SETTLED_COLUMNS if c != "order_id"])
    if batches_since_compaction(spark, f"{path}/events") >= compact_every:
        compact_batch_log(spark, f"{path}/events", ["event_id"], ["order_id", "topic", "attempts"])
