from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.operators import payments
from orderflow.schemas import ORDER_PLACED, PAYMENTS, PAYMENTS_ARCHIVE
from orderflow.sources import codec
from tests.helpers import decisions_df, envelope, placed_payload, records_df, uid, utc

C = uid(2, 1)


def settle_step(codes, m):
    """Brute-force model: walk the transition table one charge at a time."""
    status, attempts, charges, retries, terminal = None, None, 0, 0, None
    if codes[0] is None:
        return None
    charges, attempts = 1, 1
    if codes[0] % 2 == 0:
        return "SUCCESS", 1, 1, 0, "payment-processed"
    status, retries, pending = "RETRYING", 1, 1
    while pending is not None:
        if pending >= m:
            return "FAILED", attempts, charges, retries, "order-failed"
        nxt = codes[pending] if pending < len(codes) else None
        if nxt is None:
            return status, attempts, charges, retries, terminal
        charges += 1
        if nxt % 2 == 0:
            return "SUCCESS", attempts, charges, retries, "payment-processed"
        attempts, retries, pending = pending + 1, retries + 1, pending + 1
    return status, attempts, charges, retries, terminal


def placed_records(spark, n_orders, copies=1):
    rows = []
    for i in range(1, n_orders + 1):
        value = envelope(ORDER_PLACED, placed_payload(uid(1, i), C, [(uid(3, 1), 1, "20.00")], "20.00"), uid(4, i))
        for c in range(copies):
            rows.append((ORDER_PLACED, 0, i * 10 + c, uid(1, i), value, f"2025-06-01T00:00:{i % 60:02d}Z"))
    return codec.good_events(records_df(spark, rows), [ORDER_PLACED])


SEQUENCES = {
    1: [True], 2: [False, True], 3: [False, False, True], 4: [False, False, False],
    5: [False, False, False, True], 6: [False],
}
EXPECTED = {  # status, attempts, charges, retry events, terminal topic
    1: ("SUCCESS", 1, 1, 0, "payment-processed"), 2: ("SUCCESS", 1, 2, 1, "payment-processed"),
    3: ("SUCCESS", 2, 3, 2, "payment-processed"), 4: ("FAILED", 3, 3, 3, "order-failed"),
    5: ("FAILED", 3, 3, 3, "order-failed"), 6: ("RETRYING", 1, 1, 1, None),
}


def sequence_decisions(spark, seqs):
    rows = []
    for i, seq in seqs.items():
        for a, ok in enumerate(seq, start=1):
            rows.append((uid(1, i), a, ok, f"2025-06-01T00:01:{a:02d}Z"))
    return decisions_df(spark, rows)


def test_settlement_cases(spark):
    placed = placed_records(spark, 7, copies=2)
    dec = sequence_decisions(spark, SEQUENCES)
    got = {r.order_id: r for r in payments.settle_payments(placed, dec).collect()}
    assert uid(1, 7) not in got  # no first decision: no payment row yet
    for i, exp in EXPECTED.items():
        r = got[uid(1, i)]
        assert (r.status, r.attempts, r.charges, r.retry_events, r.terminal_topic) == exp, i
        assert (r.transaction_id is not None) == (r.status == "SUCCESS")
        assert r.total_price == Decimal("20.0000")
    steps = {r.order_id: r for r in payments.settle_by_steps(placed, dec).collect()}
    assert steps == got


def test_duplicate_and_earliest_decisions(spark):
    placed = placed_records(spark, 2)
    dec = decisions_df(spark, [
        (uid(1, 1), 1, False, "2025-06-01T00:01:00Z"), (uid(1, 1), 1, True, "2025-06-01T00:01:05Z"),
        (uid(1, 2), 1, False, "2025-06-01T00:01:00Z"), (uid(1, 2), 1, True, "2025-06-01T00:01:00Z"),
        (uid(9, 9), 1, True, "2025-06-01T00:01:00Z"),
    ])
    got = {r.order_id: r.status for r in payments.settle_payments(placed, dec).collect()}
    assert got == {uid(1, 1): "RETRYING", uid(1, 2): "SUCCESS"}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from([True, False, None]), min_size=1, max_size=4), min_size=1, max_size=6))
def test_closed_form_equals_steps_and_the_stream_rule(spark, seqs):
    table = {i + 1: s for i, s in enumerate(seqs)}
    rows = []
    for i, seq in table.items():
        for a, ok in enumerate(seq, start=1):
            if ok is not None:
                rows.append((uid(1, i), a, ok, "2025-06-01T00:01:00Z"))
    if not rows:
        return
    placed = placed_records(spark, len(table))
    dec = decisions_df(spark, rows)
    closed = {r.order_id: tuple(r) for r in payments.settle_payments(placed, dec).collect()}
    steps = {r.order_id: tuple(r) for r in payments.settle_by_steps(placed, dec).collect()}
    assert closed == steps
    for i, seq in table.items():
        codes = [None if ok is None else (0 if ok else 1) for ok in (seq + [None] * 3)[:3]]
        expect = settle_step(codes, 3)
        got = closed.get(uid(1, i))
        assert (got is None) == (expect is None)
        if got:
            assert got[2:7] == expect


def payments_df(spark, rows):
    data = [(f"pay-{o}", C, o, None, s, a, utc("2025-06-01T00:00:00Z"), Decimal("20")) for o, s, a in rows]
    return spark.createDataFrame(data, PAYMENTS)


def test_gate_first_attempt_and_retry_step(spark):
    placed = placed_records(spark, 4)
    pays = payments_df(spark, [(uid(1, 1), "SUCCESS", 1), (uid(1, 2), "RETRYING", 1)])
    keys = spark.createDataFrame([("k", uid(1, 3), utc("2025-06-30T00:00:00Z"))],
                                 "key string, order_id string, expires_at timestamp")
    gated = payments.skip_processed(placed, keys, pays, "2025-06-29T18:00:00Z")
    assert sorted(r.order_id for r in gated.collect()) == [uid(1, 2), uid(1, 4)]
    dec = decisions_df(spark, [(uid(1, 4), 1, False, "2025-06-01T00:01:00Z"),
                               (uid(1, 2), 2, True, "2025-06-01T00:01:00Z")])
    first = {r.order_id: r for r in payments.first_attempt(gated, pays, dec).collect()}
    assert first[uid(1, 2)].outcome == "duplicate" and first[uid(1, 2)].emits is None
    assert (first[uid(1, 4)].outcome, first[uid(1, 4)].attempts, first[uid(1, 4)].emits) == (
        "RETRYING", 1, "payment-retry")
    retries = spark.createDataFrame(
        [(uid(1, 2), 1), (uid(1, 2), 3), (uid(1, 2), 1), (uid(1, 8), 1)], "order_id string, attempts int")
    matched = payments.match_retries(retries, pays)
    assert matched.filter(F.col("error").isNotNull()).collect()[0].error == f"No payment found for orderId: {uid(1, 8)}"
    steps = {(r.order_id, r.event_attempts): r for r in payments.retry_step(matched, dec).collect()}
    assert len(steps) == 2
    ok = steps[(uid(1, 2), 1)]
    assert (ok.charge_no, ok.new_status, ok.new_attempts, ok.emits) == (2, "SUCCESS", 1, "payment-processed")
    gave_up = steps[(uid(1, 2), 3)]
    assert (gave_up.charge_no, gave_up.new_status, gave_up.new_attempts, gave_up.emits) == (
        None, "FAILED", 1, "order-failed")


def test_confirm_and_key_set(spark):
    pays = payments_df(spark, [(uid(1, 1), "SUCCESS", 1), (uid(1, 2), "SUCCESS", 1)])
    dec = decisions_df(spark, [(uid(1, 1), 2, True, "2025-06-29T12:00:00Z"),
                               (uid(1, 1), 1, True, "2025-06-29T10:00:00Z")])
    conf = payments.confirm_payments(pays, dec).collect()
    assert len(conf) == 1 and conf[0].key == f"idempotency:payment:{uid(1, 1)}"
    assert conf[0].expires_at == utc("2025-06-30T10:00:00Z")
    keys = spark.createDataFrame([("k", uid(1, 5), utc("2025-06-29T00:00:00Z"))],
                                 "key string, order_id string, expires_at timestamp")
    live = payments.idempotency_key_set(keys, payments.confirm_payments(pays, dec), "2025-06-30T00:00:00Z").collect()
    assert [r.order_id for r in live] == [uid(1, 1)]


def test_due_retries(spark):
    df = spark.createDataFrame([(0, 1, "o", 1, utc("2025-06-29T17:59:58Z")), (0, 2, "o", 2, utc("2025-06-29T17:59:59Z")),
                                (0, 3, "o", 3, utc("2025-06-29T18:00:00Z"))],
                               "partition int, offset long, order_id string, attempts int, occurred_at timestamp")
    got = {r.offset: r.due for r in payments.due_retries(df, "2025-06-29T18:00:00Z").collect()}
    assert got == {1: True, 2: False, 3: True}


def test_backfill_prefers_current_rows(spark):
    cur = payments_df(spark, [("o1", "SUCCESS", 1)])
    arch_rows = [("pay-o1", C, "o1", None, "FAILED", 3, utc("2025-05-01T00:00:00Z")),
                 ("old-o1", C, "o1", None, "FAILED", 3, utc("2025-05-01T00:00:00Z")),
                 ("old-o2", C, "o2", None, "RETRYING", 1, utc("2025-05-01T00:00:00Z")),
                 ("old-o2", C, "o2", None, "RETRYING", 1, utc("2025-05-01T00:00:00Z"))]
    arch = spark.createDataFrame(arch_rows, PAYMENTS_ARCHIVE)
    merged = {r.id: r for r in payments.backfill_payments(cur, arch).collect()}
    assert set(merged) == {"pay-o1", "old-o2"}
    assert merged["pay-o1"].status == "SUCCESS" and merged["old-o2"].total_price == Decimal("0.0000")


def test_settlement_tables_round_trip(spark):
    placed = placed_records(spark, 7)
    dec = sequence_decisions(spark, SEQUENCES)
    settled = payments.settle_payments(placed, dec)
    t = payments.settlement_tables(placed, dec, settled)
    out = t["outbox"]
    recs = out.select(F.col("aggregatetype").alias("topic"), F.lit(0).alias("partition"),
                      F.monotonically_increasing_id().alias("offset"), F.col("aggregateid").alias("key"),
                      F.col("payload").alias("value"), F.col("createdat").alias("timestamp"),
                      F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))
    decoded = codec.decode_events(recs).collect()
    assert all(r.error is None for r in decoded)
    got = sorted((r.order_id, r.topic, r.attempts) for r in decoded)
    expected = []
    for i, (status, attempts, charges, retries, terminal) in EXPECTED.items():
        expected += [(uid(1, i), "payment-retry", j) for j in range(1, retries + 1)]
        if terminal:
            expected.append((uid(1, i), terminal, None))
    assert got == sorted(expected)
    keys = t["keys"].collect()
    assert sorted(k.order_id for k in keys) == sorted(uid(1, i) for i, e in EXPECTED.items() if e[0] == "SUCCESS")
    rows = {r.order_id: r for r in t["payments"].collect()}
    assert rows[uid(1, 3)].charges == 3 and rows[uid(1, 3)].created_at == utc("2025-06-01T00:01:01Z")
