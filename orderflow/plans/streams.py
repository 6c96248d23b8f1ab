"""Streaming jobs over a folder of stored tables.

Each job reads its inputs as streams, processes everything available
(``availableNow``: micro-batches of a bounded number of files), writes through
checkpointed idempotent sinks under the folder ``path``, and returns the
result read back from what the sinks stored.  A job that runs again with the
same ``path`` resumes from its checkpoints and reads only new input; without
one it starts afresh in a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.ids import derived_uuid
from orderflow.operators import analytics
from orderflow.operators.payments import backfill_payments
from orderflow.schemas import ORDER_FAILED, ORDER_PLACED, PAYMENT_PROCESSED, PAYMENT_RETRY, RECORDS
from orderflow.session import run_folder
from orderflow.sources.store import commit_with_outbox as store_commit, read_view
from orderflow.sources.tables import exists, read_table
from orderflow.sources.topics import distinct_records, log_ends
from orderflow.sources.codec import decode_events, good_events
from orderflow.streaming import delay_topic, intake, latency_summaries, payments_table, redeliveries, settlement, views
from orderflow.streaming.sinks import batch_log_writer, read_batch_log, run_until_idle


#: Files that one micro-batch reads at most, so that a first run over a long log stays bounded.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table, streaming=True, max_files_per_trigger=FILES_PER_BATCH)


def _records_stream(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "topic_records")


def live_views(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Keep the four live views current from the log read as a stream; return all their entries."""
    path = path or run_folder(spark, "live_views")
    views.run_live_views(spark, _records_stream(spark, root), path)
    return views.live_views_table(spark, path)


def view_snapshot(spark: SparkSession, root: str, name: str = "top_products", key: str | None = None,
                  path: str | None = None) -> DataFrame:
    """Bring one live view up to date and read its current entries (or one key's)."""
    path = path or run_folder(spark, "live_views")
    views.run_live_views(spark, _records_stream(spark, root), path, [name])
    return views.view_snapshot(spark, path, name, key)


def top_products_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Product line-item counts kept by a stream across restarts."""
    snap = view_snapshot(spark, root, "top_products", path=path)
    return snap.select(F.col("key").alias("product_id"), "n")


def payment_outcomes_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """SUCCESS and FAILED counts kept by a stream across restarts."""
    snap = view_snapshot(spark, root, "payment_outcomes", path=path)
    return snap.select(F.col("key").alias("outcome"), "n")


def confirmed_revenue_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Exact confirmed revenue kept by a stream across restarts."""
    return view_snapshot(spark, root, "confirmed_revenue", path=path)


def orders_per_minute_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Per-minute counts kept by a stream that drops each record whose minute had closed when it arrived."""
    by_key = view_snapshot(spark, root, "orders_per_minute", path=path)
    return by_key.groupBy("window_start").agg(F.sum("n").alias("n"))


def redelivery_guard(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Redelivered payment events, each with what stops it from charging the customer a second time."""
    path = path or run_folder(spark, "redelivery_guard")
    topics = [ORDER_PLACED, PAYMENT_RETRY, PAYMENT_PROCESSED, ORDER_FAILED]
    redeliveries.watch_orders(good_events(_records_stream(spark, root), topics, dedupe=False), path)
    return redeliveries.guarded(spark, path)


def settle_payments_stream(spark: SparkSession, root: str, max_attempts: int = 3,
                           path: str | None = None) -> DataFrame:
    """Payments settled incrementally from the log and the gateway log read as streams."""
    path = path or run_folder(spark, "settle_payments_stream")
    # Minima ignore copies, so the records need no deduplication state here.
    placed = decode_events(_records_stream(spark, root), [ORDER_PLACED], dedupe=False).filter(
        F.col("event_id").isNotNull())
    decisions = _stream(spark, root, "charge_decisions")
    changes = settlement.settlement_changes(placed, decisions, max_attempts)
    run_until_idle(changes, settlement.settlement_sink(path), f"{path}/_checkpoint", "update")
    settlement.fold_logs(spark, path)
    return settlement.current_payments(spark, path)


def accept_orders_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Requests accepted from a stream, each request once across micro-batches and restarts."""
    path = path or run_folder(spark, "accept_orders_stream")
    requests = _stream(spark, root, "order_requests")
    run_until_idle(requests, intake.intake_sink(spark, f"{path}/store"), f"{path}/_checkpoint", "append")
    return intake.accepted_requests(spark, f"{path}/store")


def relay_outbox(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Outbox rows relayed to log topics by a stream, each row exactly once."""
    path = path or run_folder(spark, "relay_outbox")
    outbox = _stream(spark, root, "outbox_events")
    relayed = intake.relay_records(outbox)
    run_until_idle(relayed, intake.relay_sink(f"{path}/log"), f"{path}/_checkpoint", "append")
    return read_batch_log(spark, f"{path}/log", relayed.schema).select("outbox_id", "topic", "key", "value", "event_type", "timestamp")


def notify_customers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Customer messages rendered by a stream; undecodable records go to dead letters."""
    path = path or run_folder(spark, "notify_customers")
    decoded = intake.notification_inputs(_records_stream(spark, root))
    run_until_idle(decoded, intake.notify_sink(path), f"{path}/_checkpoint", "append")
    return read_batch_log(spark, f"{path}/messages").select(
        "topic", "partition", "offset", "order_id", "customer_id", "message")


def follow_topics(spark: SparkSession, root: str, path: str, topics=(ORDER_PLACED, PAYMENT_RETRY)) -> DataFrame:
    """Records added to ``topics`` since the first run with ``path``, which starts at the log's present end.

    The ends found by the first run are stored beside the stream's
    checkpoint, so a later run goes on where the last one stopped.
    """
    ends = f"{path}/ends"
    if not exists(spark, f"{ends}/_SUCCESS"):
        log_ends(read_table(spark, root, "topic_records"), topics).write.mode("overwrite").parquet(ends)
    start = spark.read.schema("topic string, partition int, end long").parquet(ends)
    added = _records_stream(spark, root).filter(F.col("topic").isin(list(topics))).join(
        start, ["topic", "partition"], "left").filter(F.col("end").isNull() | (F.col("offset") > F.col("end")))
    run_until_idle(distinct_records(added.select(*RECORDS.fieldNames())), batch_log_writer(f"{path}/log"),
                   f"{path}/_checkpoint", "append")
    return read_batch_log(spark, f"{path}/log", RECORDS).select(*RECORDS.fieldNames())


def retry_delay_topic(spark: SparkSession, root: str, as_of: str = "2025-06-29T18:00:00Z", path: str | None = None) -> DataFrame:
    """Payment retries held in a delay topic and released once each when due; all released by ``as_of``."""
    path = path or run_folder(spark, "retry_delay_topic")
    delay_topic.hold_retries(_records_stream(spark, root), path)
    return delay_topic.release_due(spark, path, as_of)


def payments_table_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The payments table kept current from the payment events of the log, rewriting only buckets with news."""
    path = path or run_folder(spark, "payments_table_stream")
    payments_table.start_table(backfill_payments(read_table(spark, root, "payments"), read_table(spark, root, "payments_archive")), path)
    events = good_events(_records_stream(spark, root), [PAYMENT_RETRY, PAYMENT_PROCESSED, ORDER_FAILED], dedupe=False)
    payments_table.keep_current(events, path)  # minima and maxima ignore copies
    return payments_table.payments_table(spark, path)


def latency_rollup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Request latency per hour, day and month from stored hourly summaries; a later run reads only new requests."""
    path = path or run_folder(spark, "latency_rollup")
    latency_summaries.add_requests(_stream(spark, root, "http_requests"), path)
    return latency_summaries.latency_report(spark, path)


def commit_with_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Accept the requests, commit orders and outbox rows together, then replay the commit.

    Returns the row count of each stored table after the first commit and
    after the replay; a correct store shows the same counts twice.
    """
    from orderflow.operators import orders as order_ops
    store = f"{run_folder(spark, 'commit_with_outbox')}/store"
    out = order_ops.accept_orders(read_table(spark, root, "order_requests"))
    parts = {"orders": (out["orders"], "order_id"), "outbox": (out["outbox"], "id"),
             "rejections": (out["rejections"], "request_id")}
    counts = []
    for attempt in ("first", "replay"):
        store_commit(spark, store, parts)
        for kind in parts:
            counts.append((attempt, kind, read_view(spark, store, kind, parts[kind][0]).count()))
    return spark.createDataFrame(counts, "commit string, kind string, rows bigint")


def order_flow_end_to_end(spark: SparkSession, root: str, max_attempts: int = 3) -> DataFrame:
    """One scheduled run of the whole flow, over the request log and the gateway log.

    Requests are accepted into the store (orders, outbox, rejections in one
    commit), the outbox is relayed into the event log, placed orders are
    settled against the charge decisions, the payment events go back to the
    log, notifications are rendered and the four aggregates computed.  Each
    stage writes a table under one run folder; the result lists each table
    with its row count (and the confirmed revenue).  Charge results come from
    ``request_charges``, which files them by request; an order without a
    result yet has no payment.
    """
    from orderflow.operators import analytics, notifications, orders as order_ops, payments
    from orderflow.sources import codec
    from orderflow.streaming.intake import route_outbox

    run = run_folder(spark, "order_flow_end_to_end")
    out = order_ops.accept_orders(read_table(spark, root, "order_requests"))
    store_commit(spark, f"{run}/store", {"orders": (out["orders"], "order_id"), "outbox": (out["outbox"], "id"),
                                         "rejections": (out["rejections"], "request_id")})
    stored_orders = read_view(spark, f"{run}/store", "orders", out["orders"])
    stored_outbox = read_view(spark, f"{run}/store", "outbox", out["outbox"])
    route_outbox(stored_outbox).write.partitionBy("topic").parquet(f"{run}/log/placed")

    log = spark.read.schema(RECORDS).parquet(f"{run}/log/placed")
    placed = codec.good_events(log, [ORDER_PLACED], dedupe=False)  # relayed here: one record per outbox row
    gateway = read_table(spark, root, "request_charges").select(
        derived_uuid("order", F.col("request_id")).alias("order_id"), "attempt_no", "approved", "decided_at")
    settled = payments.settle_payments(placed, gateway, max_attempts)
    settled.write.parquet(f"{run}/payments")
    settled = spark.read.parquet(f"{run}/payments")

    payment_outbox = payments.settlement_tables(placed, gateway, settled)["outbox"]
    route_outbox(payment_outbox).write.partitionBy("topic").parquet(f"{run}/log/payments")

    full_log = log.unionByName(spark.read.schema(RECORDS).parquet(f"{run}/log/payments"))
    good = codec.good_events(full_log, dedupe=False)
    notifications.notifications(good).write.parquet(f"{run}/notifications")
    flagged = analytics.drop_late(full_log)
    aggregates = {
        "orders_per_minute": analytics.orders_per_minute_by_key(flagged),
        "top_products": analytics.top_products(analytics.order_lines(good)),
        "payment_outcomes": analytics.payment_outcomes(analytics.outcome_stream(full_log)),
        "confirmed_revenue": analytics.confirmed_revenue(good),
    }
    for name, df in aggregates.items():
        df.write.parquet(f"{run}/views/{name}")
    revenue = spark.read.parquet(f"{run}/views/confirmed_revenue").select(F.first("revenue").alias("revenue"))
    tables = {
        "orders": stored_orders, "outbox": stored_outbox,
        "rejections": read_view(spark, f"{run}/store", "rejections", out["rejections"]), "log": full_log, "payments": settled,
        "notifications": spark.read.parquet(f"{run}/notifications"),
        **{f"view:{n}": spark.read.parquet(f"{run}/views/{n}") for n in aggregates},
    }
    counts = None
    for name, df in tables.items():
        c = df.select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(revenue.withColumn("table", F.lit("view:confirmed_revenue")), "table", "left")
