"""Jobs that run again on the same folder, and commits that broke off."""

import os

from orderflow.plans import streams
from orderflow.sources.store import commit_with_outbox, read_view
from orderflow.sources.tables import read_table
from orderflow.streaming.settlement import emitted_events
from orderflow.streaming.sinks import read_batch_log
from tests.helpers import decisions_df, envelope, placed_payload, records_df, requests_df, uid

CUSTOMER, PRODUCT = uid(1, 1), uid(2, 1)


def add(df, root, table):
    df.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def test_an_unfinished_commit_shows_neither_orders_nor_events(spark, workdir):
    rows = lambda *ids: spark.createDataFrame([(i, f"row {i}") for i in ids], "id string, note string")
    for n, ids in enumerate([("a", "b"), ("b", "c")]):
        commit_with_outbox(spark, workdir, {"orders": (rows(*ids), "id"), "outbox": (rows(*ids), "id")}, batch_id=n)
    commit_with_outbox(spark, workdir, {"orders": (rows("c", "d"), "id"), "outbox": (rows("c", "d"), "id")})
    commit_with_outbox(spark, f"{workdir}/other", {"orders": (rows("x"), "id"), "outbox": (rows("x"), "id")}, batch_id=7)
    # What a commit leaves that broke off between moving its first and its second file.
    broken = f"{workdir}/commit=7/kind=orders"
    spark.read.parquet(f"{workdir}/other/commit=7/kind=orders").write.parquet(broken)
    for kind in ("orders", "outbox"):
        assert sorted(r.id for r in read_view(spark, workdir, kind).collect()) == ["a", "b", "c", "d"]
    commit_with_outbox(spark, workdir, {"orders": (rows("x"), "id"), "outbox": (rows("x"), "id")}, batch_id=7)
    for kind in ("orders", "outbox"):
        assert sorted(r.id for r in read_view(spark, workdir, kind).collect()) == ["a", "b", "c", "d", "x"]


def test_settlement_resumes_and_writes_each_event_once(spark, workdir):
    def place(n):
        value = envelope("order-placed", placed_payload(uid(3, n), CUSTOMER, [(PRODUCT, 1, "5.00")], "5.00"), uid(4, n))
        add(records_df(spark, [("order-placed", 0, n, uid(3, n), value, "2025-06-01T00:00:00Z")]), workdir, "topic_records")

    path = f"{workdir}/run"
    place(1)
    add(decisions_df(spark, [(uid(3, 1), 1, False, "2025-06-01T00:01:00Z")]), workdir, "charge_decisions")
    first = streams.settle_payments_stream(spark, workdir, path=path).collect()
    assert [(r.order_id, r.status) for r in first] == [(uid(3, 1), "RETRYING")]
    place(2)
    add(decisions_df(spark, [(uid(3, 1), 2, True, "2025-06-01T00:02:00Z"),
                             (uid(3, 2), 1, True, "2025-06-01T00:02:00Z")]), workdir, "charge_decisions")
    second = streams.settle_payments_stream(spark, workdir, path=path).collect()
    assert {r.order_id: r.status for r in second} == {uid(3, 1): "SUCCESS", uid(3, 2): "SUCCESS"}
    events = sorted((r.order_id, r.topic) for r in emitted_events(spark, path).collect())
    assert events == [(uid(3, 1), "payment-processed"), (uid(3, 1), "payment-retry"), (uid(3, 2), "payment-processed")]


def test_intake_and_relay_read_only_new_input_when_run_again(spark, data_dir, workdir):
    for n in (1, 2):
        add(requests_df(spark, [(f"r{n}", "2025-06-01T00:00:00Z", CUSTOMER, [(PRODUCT, n, "2.00")])]), workdir, "order_requests")
        got = streams.accept_orders_stream(spark, workdir, f"{workdir}/intake")
        assert sorted(r.request_id for r in got.collect()) == [f"r{i}" for i in range(1, n + 1)]

    outbox = read_table(spark, os.path.join(data_dir, "sf0.001"), "outbox_events").orderBy("id")
    parts = [outbox.limit(5), outbox.offset(5).limit(3)]
    for part in parts:
        add(part, workdir, "outbox_events")
        relayed = streams.relay_outbox(spark, workdir, f"{workdir}/relay")
    assert relayed.count() == 8
    sizes = read_batch_log(spark, f"{workdir}/relay/log").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in sizes] == [5, 3]
