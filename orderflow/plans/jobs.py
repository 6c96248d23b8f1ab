"""Batch jobs over a folder of stored tables.

Each job is ``job(spark, root) -> DataFrame`` where ``root`` holds one
Parquet folder per table (``<root>/<table>.parquet``).  Jobs compose the
operators; parameters that a scheduler would pass (times, limits) are
keyword arguments with the defaults used for the monthly reports.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.ids import derived_uuid
from orderflow.operators import analytics, audits, dead_letters, maintenance, monitoring, notifications, orders, payments, retries, sales
from orderflow.operators.common import first_per_key, ts
from orderflow.operators.sketches import heavy_hitters
from orderflow.schemas import LIVE_TOPICS, ORDER_FAILED, ORDER_PLACED, PAYMENT_PROCESSED, PAYMENT_RETRY, RECORD_KEY
from orderflow.session import run_folder
from orderflow.sources import codec
from orderflow.sources.store import commit_with_outbox, read_view
from orderflow.sources.tables import exists, read_table
from orderflow.sources.topics import repartition_topics as spread_topics, topic_scan as scan_topics, topic_tail as tail_of_topics

SNAPSHOT_AT = "2025-06-29T18:00:00Z"   # when the payments snapshot was taken
END_OF_LOG = "2025-07-01T00:00:00Z"    # end of the log's span
KEYS_AT = "2025-06-30T00:00:00Z"


def _snapshot(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot table under a fresh run folder and read it back."""
    path = f"{run_folder(spark, name)}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)  # without rows there may be no file


@contextmanager
def _shared(df: DataFrame):
    """Persist ``df`` while several outputs of one commit read it, then release it.

    Memory-and-disk storage; a lost block is recomputed from lineage.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _append_dead_letters(spark: SparkSession, name: str, dead: DataFrame) -> None:
    """Append dead-letter records (record schema) to a log partitioned by topic."""
    dead.write.mode("append").partitionBy("topic").parquet(f"{run_folder(spark, name)}/dead_letters")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def _good(spark: SparkSession, root: str, topics=None, with_declared: bool = False) -> DataFrame:
    """Good events, copies of one log position kept (parsed in place, nothing shuffled).

    Jobs whose result ignores repeats use this as is; the others deduplicate
    their own narrow projection with ``_once``.
    """
    return codec.good_events(_records(spark, root), topics, with_declared=with_declared, dedupe=False)


def _once(df: DataFrame) -> DataFrame:
    """One row per log position: ``df`` keeps the position columns, and copies are identical."""
    return df.distinct()


# ------------------------------------------------------------------ sources

def topic_scan(spark: SparkSession, root: str, topics=(ORDER_PLACED, PAYMENT_PROCESSED),
               from_offset: int = 100) -> DataFrame:
    """Records of chosen topics from a start offset, every column unchanged, copies read once."""
    return scan_topics(_records(spark, root), topics, from_offset)


def topic_tail(spark: SparkSession, root: str, start_at: str = SNAPSHOT_AT) -> DataFrame:
    """What a payment consumer without stored offsets reads after joining at ``start_at``."""
    return tail_of_topics(_records(spark, root), [ORDER_PLACED, PAYMENT_RETRY], ts(start_at))


def repartition_topics(spark: SparkSession, root: str, partitions: int = 12) -> DataFrame:
    """The log written anew with ``partitions`` partitions per topic, so that more consumers can share one."""
    return _snapshot(spark, "repartitioned_log", spread_topics(_records(spark, root), partitions), ["topic", "partition"])


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed envelopes of the five live topics; malformed or incomplete values flagged 'corrupt'."""
    return codec.decode_events(_records(spark, root))


def decoded_events_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Good events written once, split by topic and event date, so that later jobs need not parse JSON.

    A run on a ``path`` that holds the table adds only records it lacks.
    """
    path = path or f"{run_folder(spark, 'decoded_events')}/events"
    day = F.date_from_unix_date(F.floor(F.unix_seconds("occurred_at") / 86_400).cast("int"))
    events = _once(_good(spark, root).drop("error")).withColumn("event_date", day)
    columns = ["topic", "event_date", *[c for c in events.columns if c not in ("topic", "event_date")]]
    events = events.select(*columns)
    stored = spark.read.schema(events.schema)
    if exists(spark, path):
        events = events.join(stored.parquet(path).select(*RECORD_KEY), RECORD_KEY, "left_anti").select(*columns)
    events.hint("rebalance", "topic", "event_date").write.mode("append").partitionBy("topic", "event_date").parquet(path)
    return stored.parquet(path).select(*columns)


def upgrade_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Good records with their envelope version (missing means 1) and whether it was declared."""
    decoded = codec.decode_events(_records(spark, root), dedupe=False, with_declared=True)
    return _once(codec.upgrade_envelopes(decoded))


def encode_events(spark: SparkSession, root: str, at: str = END_OF_LOG) -> DataFrame:
    """Payment-processed events re-exported as envelope JSON with new, rerun-stable event ids."""
    processed = _once(_good(spark, root, [PAYMENT_PROCESSED]).select(
        "topic", "partition", "offset", "order_id", "transaction_id", "customer_id", "total_price"))
    return codec.encode_events(processed, PAYMENT_PROCESSED, ts(at), id_kind="export:payment-processed")


def outbox_rows(spark: SparkSession, root: str, at: str = END_OF_LOG) -> DataFrame:
    """One order-placed outbox row per good order-placed record, payload as envelope JSON."""
    placed = _once(_good(spark, root, [ORDER_PLACED]).select(
        "topic", "partition", "offset", "order_id", "customer_id", "items", "total_price"))
    return codec.outbox_rows(placed, ORDER_PLACED, ts(at), id_kind="export:order-placed")


def orders_table_import(spark: SparkSession, root: str) -> DataFrame:
    """The orders export with its items JSON parsed into a typed item array; bad rows flagged."""
    return codec.import_orders(read_table(spark, root, "order_store"))


def orders_table_export(spark: SparkSession, root: str) -> DataFrame:
    """Orders exported with items as JSON text in event form, written as a new table."""
    export = codec.export_orders(codec.import_orders(read_table(spark, root, "order_store")))
    return _snapshot(spark, "orders_export", export)


def schema_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Envelope versions per topic over the log, to follow producer upgrades."""
    versions = _good(spark, root, with_declared=True).select("topic", "partition", "offset", "timestamp",
                                                             "schema_version", "declared")
    return audits.schema_version_mix(_once(versions))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead-lettered records per dead-letter topic and error class, with first and last time."""
    return maintenance.dead_letter_summary(_records(spark, root))


def quarantine_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable records, appended to their topic's dead-letter topic; good records are untouched."""
    decoded = codec.decode_events(_records(spark, root), dedupe=False, with_declared=True)
    bad = _once(maintenance.quarantine_dead_letters(decoded))  # only the corrupt records cross a shuffle
    stored = _snapshot(spark, "quarantine", bad)
    dead = stored.withColumn("topic", F.col("source_topic"))
    _append_dead_letters(spark, "quarantine", maintenance.dead_letter_records(dead, "DeserializationException"))
    return stored.drop("timestamp")


def redrive_dead_letters(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The fate of every dead-lettered event; those that can be restored are published to their topic again.

    ``store`` keeps the published records.  A rerun on it publishes nothing twice.
    """
    store = store or f"{run_folder(spark, 'redrive_dead_letters')}/store"
    redriven = _snapshot(spark, "redriven", dead_letters.redrive_dead_letters(
        _records(spark, root), *[read_table(spark, root, t) for t in ("outbox_events", "order_store", "payments")]))
    commit_with_outbox(spark, store, {"records": (dead_letters.records_to_publish(redriven), "event_key")})
    return redriven


# ------------------------------------------------------------------ orders

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_requests")


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every rule failure of each counted request, and whether it could be bound at all."""
    return orders.validate_orders(_requests(spark, root)).select(
        "request_id", "customer_id", "valid", "bind_error", "errors")


def rejection_report(spark: SparkSession, root: str) -> DataFrame:
    """One error response (status, error class, message) per rejected request."""
    return orders.rejection_report(orders.validate_orders(_requests(spark, root)))


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    """Exact total of each valid request, rounded half-up to four decimals."""
    return orders.price_orders(orders.validate_orders(_requests(spark, root)))


def place_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows (id, PENDING, items, total, creation time) for the valid requests."""
    return orders.place_orders(orders.validate_orders(_requests(spark, root)))


def accept_orders(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Accept the requests and commit orders, outbox rows, rejections and decisions together.

    Rerunning on the same ``store`` adds nothing: every row has a key derived
    from its request.  Returns one decision per request, read from the store.
    """
    store = store or f"{run_folder(spark, 'accept_orders')}/store"
    requests = _requests(spark, root)
    with _shared(orders.validate_orders(requests)) as validated:
        out = orders.accept_orders(requests, validated)
        commit_with_outbox(spark, store, {"decisions": (out["decisions"], "request_id"),
                                          "orders": (out["orders"], "order_id"), "outbox": (out["outbox"], "id"),
                                          "rejections": (out["rejections"], "request_id")})
    return read_view(spark, store, "decisions", out["decisions"])


def price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Items of accepted requests priced differently from the product's usual price."""
    return sales.price_audit(orders.validate_orders(_requests(spark, root)),
                             codec.import_orders(read_table(spark, root, "order_store")))


def total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Placed orders whose stated total differs from the sum of their items."""
    return audits.total_mismatches(_good(spark, root, [ORDER_PLACED]))


def relay_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders never relayed or relayed more than once, and relayed orders never stored."""
    return audits.relay_gaps(read_table(spark, root, "order_store"), _records(spark, root))


def unrelayed_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows whose event never reached its topic, for relay monitoring."""
    return audits.unrelayed_outbox(read_table(spark, root, "outbox_events"), _good(spark, root))


# ---------------------------------------------------------------- analytics

def drop_late(spark: SparkSession, root: str) -> DataFrame:
    """Order-placed records flagged late (window closed before they arrived, zero grace)."""
    return analytics.drop_late(_records(spark, root))


def orders_per_minute_by_key(spark: SparkSession, root: str) -> DataFrame:
    """On-time order-placed records per one-minute window and record key."""
    return analytics.orders_per_minute_by_key(analytics.drop_late(_records(spark, root)))


def orders_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """On-time order-placed records per one-minute window."""
    return analytics.orders_per_minute(analytics.drop_late(_records(spark, root)))


def current_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the count of the latest window starting in the last minute before the newest record."""
    flagged = analytics.drop_late(_records(spark, root))
    as_of = flagged.filter(~F.col("late")).select(F.max("timestamp")).scalar()
    return analytics.current_minute(analytics.orders_per_minute_by_key(flagged), as_of)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line item of each good order-placed record."""
    return _once(analytics.order_lines(_good(spark, root, [ORDER_PLACED])))


def _product_lines(spark: SparkSession, root: str) -> DataFrame:
    """The product of each line item; copies are removed by its position alone."""
    lines = analytics.order_lines(_good(spark, root, [ORDER_PLACED]))
    return _once(lines.select("partition", "offset", "line_no", "product_id"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """All-time line items per product; quantity ignored, unsorted, unlimited."""
    return analytics.top_products(_product_lines(spark, root))


def top_products_ranked(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent products by line items, ranked."""
    return analytics.top_products_ranked(top_products(spark, root), k)


def heavy_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 0.1% of all line items, from a bounded-memory summary."""
    return heavy_hitters(_product_lines(spark, root), "product_id", support=0.001, error=0.0005)


def outcome_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payment-processed and order-failed records labelled SUCCESS and FAILED, merged."""
    return analytics.outcome_stream(_records(spark, root))


def payment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """All-time count of SUCCESS and FAILED outcomes."""
    return analytics.payment_outcomes(analytics.outcome_stream(_records(spark, root)))


def confirmed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Exact sum of payment-processed totals (0 when none)."""
    processed = _good(spark, root, [PAYMENT_PROCESSED]).select("topic", "partition", "offset", "total_price")
    return analytics.confirmed_revenue(_once(processed))


def processing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Line items ordered minus payment outcomes, the load-test poller's backlog figure."""
    return analytics.processing_lag(_product_lines(spark, root), analytics.outcome_stream(_records(spark, root)))


def notify_customers_batch(spark: SparkSession, root: str) -> DataFrame:
    """Customer messages for the good notifying events of the log, as a batch."""
    return _once(notifications.notifications(_good(spark, root)))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, units and amount per product, ordered and paid."""
    return sales.product_sales(codec.import_orders(read_table(spark, root, "order_store")), _merged_payments(spark, root))


def bought_together(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """For each product, the products most often ordered together with it, for recommendations."""
    return sales.bought_together(codec.import_orders(read_table(spark, root, "order_store")), most)


def repeated_orders(spark: SparkSession, root: str, within_s: int = 60) -> DataFrame:
    """Orders that a customer seems to have sent twice, and whether both were paid."""
    return sales.repeated_orders(codec.import_orders(read_table(spark, root, "order_store")), _merged_payments(spark, root),
                                 within_s)


# --------------------------------------------------------------- monitoring

def slo_report(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: requests, exact p95/p99, error rate and pass/fail against the thresholds."""
    return monitoring.slo_report(read_table(spark, root, "http_requests"))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario p50/p95/p99 latency with a bounded rank error."""
    return monitoring.latency_percentiles_approx(read_table(spark, root, "http_requests"))


def request_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Requests, failures and mean latency per scenario per second."""
    return monitoring.request_throughput(read_table(spark, root, "http_requests"))


def lag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative orders, payment outcomes, their difference and revenue every five seconds."""
    events = _good(spark, root).select("topic", "partition", "offset", "timestamp", "total_price")
    return monitoring.lag_trend(_once(events))


def peak_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The largest backlog of the lag trend and when it first occurred."""
    return monitoring.peak_backlog(lag_trend(spark, root))


def retry_backlog_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Retry events emitted, due and charged per minute, with the backlog at its end."""
    return retries.retry_backlog_by_minute(_good(spark, root, [PAYMENT_RETRY]), _decisions(spark, root))


def retry_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """When a blocking consumer would handle each retry record, and how many wait behind it."""
    records = _good(spark, root, [PAYMENT_RETRY]).select("partition", "offset", "timestamp", "order_id", "attempts")
    return retries.retry_consumer_lag(_once(records))


# ----------------------------------------------------------------- payments

def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "charge_decisions")


def _settled(spark: SparkSession, root: str, max_attempts: int = 3) -> DataFrame:
    return payments.settle_payments(_good(spark, root, [ORDER_PLACED]), _decisions(spark, root), max_attempts)


def settle_payments(spark: SparkSession, root: str, max_attempts: int = 3, store: str | None = None) -> DataFrame:
    """Settle every placed order and commit payment rows, outbox events and keys together.

    Returns the settled payment per order, read back from the store.
    """
    store = store or f"{run_folder(spark, 'settle_payments')}/store"
    decisions = _decisions(spark, root)
    with _shared(_good(spark, root, [ORDER_PLACED])) as placed, \
            _shared(payments.settle_payments(placed, decisions, max_attempts)) as settled:
        t = payments.settlement_tables(placed, decisions, settled)
        commit_with_outbox(spark, store, {"settled": (settled, "order_id"), "payments": (t["payments"], "order_id"),
                                          "outbox": (t["outbox"], "id"), "keys": (t["keys"], "order_id")})
    return read_view(spark, store, "settled", settled)


def settlement_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event that settling the placed orders emits, with the id it is stored under."""
    return payments.settlement_events(_settled(spark, root))


def settle_by_steps(spark: SparkSession, root: str, max_attempts: int = 3) -> DataFrame:
    """Settlement by applying the retry transitions round by round until nothing changes."""
    return payments.settle_by_steps(_good(spark, root, [ORDER_PLACED]), _decisions(spark, root), max_attempts)


def approval_by_charge(spark: SparkSession, root: str) -> DataFrame:
    """Settlement funnel: orders and amounts per final status and number of charges."""
    return payments.approval_by_charge(_settled(spark, root))


def charge_approval_rate(spark: SparkSession, root: str) -> DataFrame:
    """Gateway approval rate per charge number."""
    return payments.charge_approval_rate(_decisions(spark, root))


def _gated(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return payments.skip_processed(_good(spark, root, [ORDER_PLACED, PAYMENT_RETRY]),
                                   read_table(spark, root, "payment_keys"), read_table(spark, root, "payments"),
                                   ts(as_of))


def skip_processed(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AT) -> DataFrame:
    """Payment events whose order has neither a live key nor a terminal payment."""
    return _once(_gated(spark, root, as_of).select("topic", "partition", "offset", "order_id", "attempts"))


def match_retries(spark: SparkSession, root: str) -> DataFrame:
    """Retry events with their payment row; orphans are appended to ``payment-retry.DLT``."""
    events = _once(_good(spark, root, [PAYMENT_RETRY]).select("topic", "partition", "offset", "key", "timestamp",
                                                                "order_id", "attempts"))
    cols = ["partition", "offset", "order_id", "attempts", "payment_id", "payment_status", "payment_attempts", "error"]
    matched = _snapshot(spark, "match_retries", payments.match_retries(events, read_table(spark, root, "payments"))
                        .select(*cols, "key", "timestamp"))
    raw = _records(spark, root).filter(F.col("topic") == PAYMENT_RETRY).select("partition", "offset", "value")
    orphans = matched.filter(F.col("error").isNotNull()).join(raw, ["partition", "offset"]).dropDuplicates(
        ["partition", "offset"]).withColumn("topic", F.lit(PAYMENT_RETRY))
    _append_dead_letters(spark, "match_retries",
                         maintenance.dead_letter_records(orphans, "NoPaymentFound"))
    return matched.select(*cols)


def first_attempt(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AT, store: str | None = None) -> DataFrame:
    """First charge of each gated order; payment rows, events and keys committed together.

    Duplicates (an order that already has a payment row) go to
    ``order-placed.DLT`` instead.
    """
    store = store or f"{run_folder(spark, 'first_attempt')}/store"
    with _shared(_gated(spark, root, as_of)) as gated:  # parsed once for all that is committed
        decisions = _decisions(spark, root)
        result = payments.first_attempt(gated, read_table(spark, root, "payments"), decisions)
        first = payments.counted_decisions(decisions.filter(F.col("attempt_no") == 1)).select(
            "order_id", F.col("decided_at").alias("at"))
        placed = gated.filter(F.col("topic") == ORDER_PLACED).select("order_id", "timestamp", "partition", "offset",
                                                                     "items")
        items = first_per_key(placed, ["order_id"], ["timestamp", "partition", "offset"]).select("order_id", "items")
        charged = result.filter(F.col("emits").isNotNull()).join(first, "order_id").join(items, "order_id", "left") \
            .withColumn("transaction_id", F.when(F.col("outcome") == "SUCCESS",
                                                 derived_uuid("transaction", F.col("order_id"))))
        rows = charged.select(derived_uuid("payment", F.col("order_id")).alias("id"), "customer_id", "order_id",
                              "transaction_id", F.col("outcome").alias("status"), "attempts",
                              F.col("at").alias("created_at"), "total_price")
        keys = charged.filter(F.col("outcome") == "SUCCESS").select(
            F.concat(F.lit(payments.KEY_PREFIX), F.col("order_id")).alias("key"), "order_id",
            (F.col("at") + F.make_interval(hours=F.lit(24))).alias("expires_at"))
        commit_with_outbox(spark, store, {"result": (result, "order_id"), "payments": (rows, "order_id"),
                                          "outbox": (payments.payment_outbox(charged, "emits", "attempts", "at"), "id"),
                                          "keys": (keys, "order_id")})
        dup = result.filter(F.col("outcome") == "duplicate").select("order_id")
        raw = _records(spark, root).filter(F.col("topic") == ORDER_PLACED).select("topic", "partition", "offset", "key",
                                                                                 "value", "timestamp")
        dead = raw.join(gated.select("partition", "offset", "order_id"), ["partition", "offset"]).join(dup, "order_id") \
            .dropDuplicates(["partition", "offset"]).withColumn("error", F.concat(
                F.lit("Payment already exists for orderId: "), F.col("order_id")))
        _append_dead_letters(spark, "first_attempt", maintenance.dead_letter_records(dead, "DuplicatePayment"))
    return read_view(spark, store, "result", result)


def retry_step(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AT, max_attempts: int = 3,
               store: str | None = None) -> DataFrame:
    """One retry transition per retry event; updated payment rows and events committed together."""
    store = store or f"{run_folder(spark, 'retry_step')}/store"
    with _shared(_gated(spark, root, as_of).filter(F.col("topic") == PAYMENT_RETRY)) as gated:
        pays = read_table(spark, root, "payments")
        matched = payments.match_retries(gated, pays)
        decisions = _decisions(spark, root)
        result = payments.retry_step(matched, decisions, max_attempts)
        counted = payments.counted_decisions(decisions).select("order_id", F.col("attempt_no").alias("charge_no"),
                                                               F.col("decided_at").alias("at"))
        retry_items = first_per_key(gated.select("order_id", "attempts", "timestamp", "partition", "offset", "items"),
                                    ["order_id", "attempts"], ["timestamp", "partition", "offset"]).select(
            "order_id", F.col("attempts").alias("event_attempts"), "items")
        row = payments.one_payment_per_order(pays).select("order_id", "id", "customer_id", "total_price", "created_at",
                                                          F.col("transaction_id").alias("_txn"))
        moved = result.join(row, "order_id").join(counted, ["order_id", "charge_no"], "left").join(
            retry_items, ["order_id", "event_attempts"], "left").withColumn(
            "at", F.coalesce(F.col("at"), ts(as_of))).withColumn(
            "transaction_id", F.when(F.col("new_status") == "SUCCESS",
                                     F.coalesce(F.col("_txn"), derived_uuid("transaction", F.col("order_id")))))
        changed = moved.filter(F.col("emits").isNotNull())
        updates = changed.select("id", "customer_id", "order_id", "transaction_id", F.col("new_status").alias("status"),
                                 F.col("new_attempts").alias("attempts"), "created_at", "total_price", "event_attempts")
        last = F.max_by(F.struct(*[c for c in updates.columns if c != "event_attempts"]), "event_attempts")
        updates = updates.groupBy("order_id").agg(last.alias("row")).select("row.*")
        events = payments.payment_outbox(changed.withColumn("event_attempts_out", F.col("new_attempts")), "emits",
                                         "event_attempts_out", "at")
        commit_with_outbox(spark, store, {"result": (result.withColumn(
            "row_key", F.concat_ws(":", "order_id", F.col("event_attempts").cast("string"))), "row_key"),
            "payments": (updates, "order_id"), "outbox": (events, "id")})
    return read_view(spark, store, "result", result).select("order_id", "event_attempts", "charge_no", "new_status",
                                                     "new_attempts", "emits")


def _confirmed(spark: SparkSession, root: str) -> DataFrame:
    return payments.confirm_payments(read_table(spark, root, "payments"), _decisions(spark, root))


def confirm_payments(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """PaymentProcessed events and 24 h keys for successful payments, committed together."""
    store = store or f"{run_folder(spark, 'confirm_payments')}/store"
    confirmed = _confirmed(spark, root)
    at = confirmed.withColumn("at", F.col("expires_at") - F.make_interval(hours=F.lit(24))).withColumn(
        "topic", F.lit(PAYMENT_PROCESSED)).withColumn("no_attempts", F.lit(None).cast("int"))
    commit_with_outbox(spark, store, {
        "confirmed": (confirmed, "order_id"),
        "outbox": (payments.payment_outbox(at, "topic", "no_attempts", "at"), "id"),
        "keys": (confirmed.select("key", "order_id", "expires_at"), "order_id")})
    return read_view(spark, store, "confirmed", confirmed)


def idempotency_key_set(spark: SparkSession, root: str, as_of: str = KEYS_AT) -> DataFrame:
    """Live idempotency keys at a time: stored plus confirmed, minus expired."""
    return payments.idempotency_key_set(read_table(spark, root, "payment_keys"), _confirmed(spark, root),
                                        ts(as_of))


def due_retries(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AT) -> DataFrame:
    """Retry events split into due for their next charge and still waiting out the delay."""
    return _once(payments.due_retries(_good(spark, root, [PAYMENT_RETRY]), ts(as_of)))


def _merged_payments(spark: SparkSession, root: str) -> DataFrame:
    return payments.backfill_payments(read_table(spark, root, "payments"), read_table(spark, root, "payments_archive"))


def backfill_payments(spark: SparkSession, root: str) -> DataFrame:
    """The merged payments table, written as a new table."""
    return _snapshot(spark, "payments_merged", _merged_payments(spark, root))


def restore_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payments table restored from its last snapshot and the payment events in the log."""
    events = _good(spark, root, [PAYMENT_RETRY, PAYMENT_PROCESSED, ORDER_FAILED])
    return _snapshot(spark, "payments_restored", payments.restore_payments(_merged_payments(spark, root), events))


def orders_with_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Every stored order with its payment status (orders stay PENDING)."""
    return payments.orders_with_outcome(read_table(spark, root, "order_store"), _merged_payments(spark, root))


# -------------------------------------------------------------- maintenance

def purge_outbox(spark: SparkSession, root: str, as_of: str = END_OF_LOG, hours: int = 24) -> DataFrame:
    """Outbox rows within the retention window, written as a new snapshot."""
    kept = maintenance.purge_outbox(read_table(spark, root, "outbox_events"), ts(as_of), hours)
    return _snapshot(spark, "outbox_retained", kept)


def expire_topics(spark: SparkSession, root: str, as_of: str = END_OF_LOG) -> DataFrame:
    """Log records within their topic's retention, written as a new snapshot."""
    kept = maintenance.expire_topics(_records(spark, root), read_table(spark, root, "topic_retention"), ts(as_of))
    return _snapshot(spark, "topic_records_retained", kept, ["topic"])


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key, unique and not-null violations of the stored tables."""
    names = ["order_store", "outbox_events", "payments", "payments_archive"]
    return maintenance.constraint_violations({n: read_table(spark, root, n) for n in names})


# ------------------------------------------------------------------- audits

def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id: its first delivery and how many copies arrived."""
    events = _good(spark, root, LIVE_TOPICS).select("topic", "partition", "offset", "timestamp", "event_id",
                                                    "order_id")
    return audits.event_dedup(_once(events))


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its events across topics in time order."""
    return audits.order_timeline(_good(spark, root, LIVE_TOPICS))


def settlement_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from an order's placement to its first payment outcome."""
    return audits.settlement_latency(_good(spark, root))


def terminal_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders with no terminal payment event, several, or both kinds."""
    return audits.terminal_event_audit(_good(spark, root))


# ---------------------------------------------------------------- flagship

def top_products_from_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests through intake, outbox, relay and decoding, to line items per product.

    Every accepted order takes the JSON round trip (outbox envelope, log
    record, decode) before it is counted, so the count also checks the codec.
    """
    from orderflow.streaming.intake import route_outbox
    accepted = orders.accept_orders(_requests(spark, root))
    records = route_outbox(accepted["outbox"])
    # The relay writes one record per outbox row: positions are unique, nothing to deduplicate.
    good = codec.good_events(records, [ORDER_PLACED], dedupe=False)
    return analytics.top_products(analytics.order_lines(good))


# ----------------------------------------------------------- reconciliation

def payment_reconciliation(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AT) -> DataFrame:
    """Stored payments (current and archived) against the settlement of the log up to the snapshot."""
    cutoff = ts(as_of)
    placed = _good(spark, root, [ORDER_PLACED]).filter(F.col("timestamp") <= cutoff)
    decisions = _decisions(spark, root).filter(F.col("decided_at") <= cutoff)
    settled = payments.settle_payments(placed, decisions)
    stored = payments.one_payment_per_order(_merged_payments(spark, root))
    return audits.payment_reconciliation(settled, stored)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, payment outcomes and amounts."""
    return audits.customer_order_history(orders_with_outcome(spark, root))
