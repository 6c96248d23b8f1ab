"""Streams must end where the batch jobs end, across micro-batches and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import analytics, orders as order_ops, payments
from orderflow.schemas import ORDER_PLACED
from orderflow.sources import codec
from orderflow.sources.tables import read_table
from orderflow.streaming import intake, settlement, views
from orderflow.streaming.sinks import run_until_idle


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def deliver(df, folder, part):
    """Add one more file of rows to a folder the stream watches."""
    df.coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_live_views_equal_batch_across_restart(spark, small, workdir):
    recs = read_table(spark, small, "topic_records")
    cut = recs.select(F.percentile_approx("offset", 0.5)).collect()[0][0]
    src = f"{workdir}/records"
    deliver(recs.filter(F.col("offset") < cut), src, 0)
    views_path = f"{workdir}/views"

    def run():
        stream = spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(src)
        views.run_live_views(spark, stream, views_path)

    run()
    mid = views.view_snapshot(spark, views_path, "top_products").count()
    assert mid > 0
    deliver(recs.filter(F.col("offset") >= cut), src, 1)
    run()  # restart from the checkpoints
    good = codec.good_events(recs)
    lines = analytics.order_lines(good)
    assert sorted_rows(views.view_snapshot(spark, views_path, "top_products")) == sorted_rows(
        analytics.top_products(lines))
    assert sorted_rows(views.view_snapshot(spark, views_path, "payment_outcomes")) == sorted_rows(
        analytics.payment_outcomes(analytics.outcome_stream(recs)))
    assert views.view_snapshot(spark, views_path, "confirmed_revenue").collect() == analytics.confirmed_revenue(
        good).collect()
    assert sorted_rows(views.view_snapshot(spark, views_path, "orders_per_minute")) == sorted_rows(
        analytics.orders_per_minute_by_key(analytics.drop_late(recs)))
    one = views.view_snapshot(spark, views_path, "top_products").first()
    assert views.view_snapshot(spark, views_path, "top_products", one.key).collect() == [one]


def test_view_never_started_is_an_error(spark, workdir):
    with pytest.raises(RuntimeError):
        views.view_snapshot(spark, f"{workdir}/nothing", "confirmed_revenue")


def test_settlement_stream_equals_closed_form(spark, small, workdir):
    recs = read_table(spark, small, "topic_records")
    dec = read_table(spark, small, "charge_decisions")
    rsrc, dsrc, out = f"{workdir}/records", f"{workdir}/decisions", f"{workdir}/settled"
    # Decisions arrive before their orders for half of the log.
    deliver(dec.filter(F.col("attempt_no") <= 2), dsrc, 0)
    deliver(recs.filter(F.col("offset") % 2 == 0), rsrc, 0)

    def run():
        placed = codec.good_events(spark.readStream.schema(recs.schema).parquet(rsrc), [ORDER_PLACED])
        decisions = spark.readStream.schema(dec.schema).parquet(dsrc)
        changes = settlement.settlement_changes(placed, decisions)
        run_until_idle(changes, settlement.settlement_sink(out), f"{out}/_checkpoint", "update")

    run()
    deliver(dec.filter(F.col("attempt_no") > 2), dsrc, 1)
    deliver(recs.filter(F.col("offset") % 2 == 1), rsrc, 1)
    run()
    expected = payments.settle_payments(codec.good_events(recs, [ORDER_PLACED]), dec)
    assert sorted_rows(settlement.current_payments(spark, out)) == sorted_rows(expected)
    events_before = sorted_rows(settlement.emitted_events(spark, out))
    settlement.fold_logs(spark, out, compact_every=1)
    assert sorted_rows(settlement.current_payments(spark, out)) == sorted_rows(expected)
    assert sorted_rows(settlement.emitted_events(spark, out)) == events_before


def test_intake_stream_adds_each_request_once(spark, small, workdir):
    reqs = read_table(spark, small, "order_requests")
    src, store = f"{workdir}/requests", f"{workdir}/store"
    first = reqs.filter(F.pmod(F.xxhash64("request_id", "received_at"), F.lit(3)) != 0)
    deliver(first, src, 0)

    def run():
        stream = spark.readStream.schema(reqs.schema).parquet(src)
        run_until_idle(stream, intake.intake_sink(spark, store), f"{store}_checkpoint", "append")

    run()
    deliver(reqs, src, 1)  # everything again, resends included
    run()
    got = intake.accepted_requests(spark, store)
    expected = order_ops.accept_orders(reqs)["decisions"]
    key = ["request_id", "status_code", "customer_id", "total_price"]
    assert sorted_rows(got.select(*key)) == sorted_rows(expected.select(*key))
    from orderflow.sources.store import read_view
    orders = read_view(spark, store, "orders")
    assert orders.count() == orders.select("order_id").distinct().count() == expected.filter(
        "status_code = 201").count()


def test_topic_scan_stream_equals_batch(spark, small, workdir):
    from orderflow.sources.topics import topic_scan
    from orderflow.streaming.sinks import batch_log_writer, read_batch_log
    recs = read_table(spark, small, "topic_records")
    src, out = f"{workdir}/records", f"{workdir}/scan"
    deliver(recs.filter(F.col("offset") < 50), src, 0)
    deliver(recs.filter(F.col("offset") >= 50), src, 1)
    topics = ["order-placed", "payment-processed"]
    stream = topic_scan(spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(src), topics, 20)
    run_until_idle(stream, batch_log_writer(f"{out}/log"), f"{out}/_checkpoint", "append")
    got = read_batch_log(spark, f"{out}/log").drop("batch_id")
    assert sorted_rows(got.drop("headers")) == sorted_rows(topic_scan(recs, topics, 20).drop("headers"))


def test_relay_stream_restart_neither_loses_nor_repeats(spark, small, workdir):
    from orderflow.streaming.sinks import read_batch_log
    outbox = read_table(spark, small, "outbox_events")
    src, log = f"{workdir}/outbox", f"{workdir}/log"
    half = outbox.filter(F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    deliver(half, src, 0)

    def run():
        stream = spark.readStream.schema(outbox.schema).parquet(src)
        run_until_idle(intake.relay_records(stream), intake.relay_sink(log, partitions=4), f"{log}_ckpt", "append")

    run()
    deliver(outbox.subtract(half), src, 1)
    run()
    relayed = read_batch_log(spark, log)
    assert relayed.count() == outbox.count() == relayed.select("outbox_id").distinct().count()
    per_partition = relayed.groupBy("topic", "partition", "offset").count()
    assert per_partition.filter("count > 1").count() == 0


def test_notifications_stream_with_dead_letters(spark, small, workdir):
    from orderflow.operators.notifications import notifications
    from orderflow.streaming.sinks import read_batch_log
    recs = read_table(spark, small, "topic_records")
    src, out = f"{workdir}/records", f"{workdir}/notify"
    deliver(recs.filter(F.col("offset") % 3 == 0), src, 0)

    def run():
        stream = spark.readStream.schema(recs.schema).parquet(src)
        run_until_idle(intake.notification_inputs(stream), intake.notify_sink(out), f"{out}/_checkpoint", "append")

    run()
    deliver(recs.filter(F.col("offset") % 3 != 0), src, 1)
    run()
    messages = read_batch_log(spark, f"{out}/messages").drop("batch_id")
    expected = notifications(codec.good_events(recs, ["order-failed", "payment-processed", "inventory-reserved"]))
    assert sorted_rows(messages) == sorted_rows(expected)


def test_compacted_view_reads_the_same(spark, small, workdir):
    from orderflow.streaming.sinks import compact_batch_log
    recs = read_table(spark, small, "topic_records")
    src, path = f"{workdir}/records", f"{workdir}/views"
    deliver(recs.filter(F.col("offset") < 40), src, 0)

    def run():
        stream = spark.readStream.schema(recs.schema).parquet(src)
        views.run_live_views(spark, stream, path, ["top_products", "orders_per_minute"])

    run()
    compact_batch_log(spark, f"{path}/top_products/log", ["product_id"], ["n"], "latest")
    compact_batch_log(spark, f"{path}/orders_per_minute/log", ["window_start", "key"], ["n"], "sum")
    deliver(recs.filter(F.col("offset") >= 40), src, 1)
    run()
    good = codec.good_events(recs)
    assert sorted_rows(views.view_snapshot(spark, path, "top_products")) == sorted_rows(
        analytics.top_products(analytics.order_lines(good)))
    assert sorted_rows(views.view_snapshot(spark, path, "orders_per_minute")) == sorted_rows(
        analytics.orders_per_minute_by_key(analytics.drop_late(recs)))


def test_bounded_stream_dedup_matches_batch_within_horizon(spark, small, workdir):
    from orderflow.sources.topics import distinct_records
    from orderflow.streaming.sinks import batch_log_writer, read_batch_log
    recs = read_table(spark, small, "topic_records").select("topic", "partition", "offset", "timestamp")
    src, out = f"{workdir}/records", f"{workdir}/dedup"
    deliver(recs, src, 0)
    deliver(recs.limit(50), src, 1)  # redelivered copies in a later file
    stream = distinct_records(spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(src),
                              horizon="3650 days")
    run_until_idle(stream, batch_log_writer(f"{out}/log"), f"{out}/_checkpoint", "append")
    got = read_batch_log(spark, f"{out}/log").drop("batch_id")
    assert sorted_rows(got) == sorted_rows(recs.distinct())


def test_views_fold_their_logs_automatically(spark, small, workdir):
    from orderflow.streaming.sinks import batches_since_compaction
    recs = read_table(spark, small, "topic_records")
    src, path = f"{workdir}/records", f"{workdir}/views"
    for i, (lo, hi) in enumerate([(0, 30), (30, 60), (60, 10**9)]):
        deliver(recs.filter((F.col("offset") >= lo) & (F.col("offset") < hi)), src, i)
    stream = spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(src)
    views.run_live_views(spark, stream, path, compact_every=2)
    assert batches_since_compaction(spark, f"{path}/top_products/log") == 0
    good = codec.good_events(recs)
    assert sorted_rows(views.view_snapshot(spark, path, "top_products")) == sorted_rows(
        analytics.top_products(analytics.order_lines(good)))
    assert views.view_snapshot(spark, path, "confirmed_revenue").collect() == analytics.confirmed_revenue(
        good).collect()
    assert sorted_rows(views.view_snapshot(spark, path, "orders_per_minute")) == sorted_rows(
        analytics.orders_per_minute_by_key(analytics.drop_late(recs)))
