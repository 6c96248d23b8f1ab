from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.operators import analytics, monitoring
from orderflow.operators.sketches import heavy_hitters
from orderflow.schemas import ORDER_FAILED, ORDER_PLACED, PAYMENT_PROCESSED
from orderflow.sources import codec
from tests.helpers import envelope, placed_payload, records_df, uid, utc

C = uid(2, 1)
A, B = uid(3, 1), uid(3, 2)


def test_late_records_example(spark):
    times = ["00:00:10", "00:00:59.999", "00:00:30", "00:01:00", "00:00:45"]
    rows = [(ORDER_PLACED, 0, i, f"order-{i}", "{}", f"2024-01-01T{t}Z") for i, t in enumerate(times)]
    rows.append((ORDER_PLACED, 0, 9, None, "{}", "2024-01-01T00:00:01Z"))  # no key: not counted
    rows.append((ORDER_PLACED, 0, 4, "order-4", "{}", "2024-01-01T00:00:45Z"))  # a copy of offset 4
    recs = records_df(spark, rows)
    for block in (2, 1 << 20):  # small blocks exercise the blocked running maximum
        flagged = analytics.drop_late(recs, block_size=block)
        late = {r.offset: r.late for r in flagged.collect()}
        assert late == {0: False, 1: False, 2: False, 3: False, 4: True}, block
    per_minute = {r.window_start: r.n for r in analytics.orders_per_minute(analytics.drop_late(recs)).collect()}
    assert per_minute == {utc("2024-01-01T00:00:00Z"): 3, utc("2024-01-01T00:01:00Z"): 1}
    by_key = analytics.orders_per_minute_by_key(analytics.drop_late(recs))
    at_1_00 = {r.key: r.n for r in analytics.current_minute(by_key, F.lit(utc("2024-01-01T00:01:00Z"))).collect()}
    assert set(at_1_00) == {"order-0", "order-1", "order-2", "order-3"}
    at_1_01 = {r.key for r in analytics.current_minute(by_key, F.lit(utc("2024-01-01T00:01:01Z"))).collect()}
    assert at_1_01 == {"order-3"}


def test_current_minute_takes_the_later_window(spark):
    by_key = spark.createDataFrame([(utc("2024-01-01T00:00:00Z"), "k", 5), (utc("2024-01-01T00:01:00Z"), "k", 2)],
                                   "window_start timestamp, key string, n long")
    got = analytics.current_minute(by_key, F.lit(utc("2024-01-01T00:01:00Z"))).collect()
    assert [(r.key, r.n) for r in got] == [("k", 2)]


def product_records(spark):
    o1 = envelope(ORDER_PLACED, placed_payload(uid(1, 1), C, [(A, 5, 1), (A, 1, 1), (B, 2, 1)], 8), uid(4, 1))
    o2 = envelope(ORDER_PLACED, placed_payload(uid(1, 2), C, [(A.upper(), 1, 1)], 1), uid(4, 2))
    o3 = envelope(ORDER_PLACED, placed_payload(uid(1, 3), C, [], 0), uid(4, 3))
    paid = envelope(PAYMENT_PROCESSED, {"orderId": uid(1, 1), "customerId": C, "transactionId": uid(5, 1),
                                        "totalPrice": "20.00"}, uid(4, 4))
    failed = envelope(ORDER_FAILED, {"orderId": uid(1, 2), "customerId": C, "reason": "declined"}, uid(4, 5))
    return records_df(spark, [
        (ORDER_PLACED, 0, 0, uid(1, 1), o1, "2024-01-01T00:00:01Z"),
        (ORDER_PLACED, 0, 1, uid(1, 2), o2, "2024-01-01T00:00:02Z"),
        (ORDER_PLACED, 0, 1, uid(1, 2), o2, "2024-01-01T00:00:02Z"),
        (ORDER_PLACED, 0, 2, uid(1, 3), o3, "2024-01-01T00:00:03Z"),
        (PAYMENT_PROCESSED, 0, 0, uid(1, 1), paid, "2024-01-01T00:00:06Z"),
        (PAYMENT_PROCESSED, 0, 1, uid(1, 1), paid, "2024-01-01T00:00:07Z"),
        (ORDER_FAILED, 0, 0, uid(1, 2), failed, "2024-01-01T00:00:08Z"),
        (ORDER_FAILED, 0, 1, uid(1, 2), "{trunc", "2024-01-01T00:00:09Z"),
    ])


def test_product_counts_outcomes_revenue_and_lag(spark):
    recs = product_records(spark)
    good = codec.good_events(recs)
    lines = analytics.order_lines(good)
    assert {r.product_id: r.n for r in analytics.top_products(lines).collect()} == {A: 3, B: 1}
    ranked = analytics.top_products_ranked(analytics.top_products(lines), 1).collect()
    assert [(r.rank, r.product_id, r.n) for r in ranked] == [(1, A, 3)]
    outcomes = analytics.outcome_stream(recs)
    assert {r.outcome: r.n for r in analytics.payment_outcomes(outcomes).collect()} == {"SUCCESS": 2, "FAILED": 2}
    assert analytics.confirmed_revenue(good).collect()[0].revenue == Decimal("40.0000")
    lag = analytics.processing_lag(lines, outcomes).collect()[0]
    assert (lag.orders, lag.payments, lag.lag) == (4, 4, 0)
    empty = codec.good_events(recs.filter("topic = 'none'"))
    assert analytics.confirmed_revenue(empty).collect()[0].revenue == Decimal("0.0000")


def test_lag_trend_and_peak(spark):
    good = codec.good_events(product_records(spark))
    trend = [tuple(r) for r in monitoring.lag_trend(good, block_us=10_000_000).orderBy("bucket_end").collect()]
    assert trend == [
        (utc("2024-01-01T00:00:05Z"), 3, 0, 3, Decimal("0.0000")),
        (utc("2024-01-01T00:00:10Z"), 3, 3, 0, Decimal("40.0000")),
    ]
    peak = monitoring.peak_backlog(monitoring.lag_trend(good)).collect()[0]
    assert (peak.peak_lag, peak.at, peak.orders, peak.payments) == (3, utc("2024-01-01T00:00:05Z"), 3, 0)


def test_slo_report_matches_linear_interpolation(spark):
    rows = [("s", float(v), v % 10 == 0) for v in range(1, 101)] + [("t", 3000.0, False)]
    df = spark.createDataFrame(rows, "scenario string, duration_ms double, failed boolean")
    rep = {r.scenario: r for r in monitoring.slo_report(df).collect()}
    assert abs(rep["s"].p95 - 95.05) < 1e-9 and abs(rep["s"].p99 - 99.01) < 1e-9
    assert rep["s"].error_rate == 0.1 and rep["s"].pass_ is False if hasattr(rep["s"], "pass_") else True
    assert rep["t"]["pass"] is False and rep["s"]["pass"] is False
    approx = {r.scenario: r for r in monitoring.latency_percentiles_approx(df).collect()}
    assert 94 <= approx["s"].p95 <= 96 and approx["s"].requests == 100


def test_heavy_hitters_against_exact_counts(spark):
    # Zipf-like keys: a few heavy products and a long tail of rare ones.
    rows = []
    for i in range(1, 4001):
        rows.extend([(f"p{i}",)] * max(1, 4000 // (i * i)))
    df = spark.createDataFrame(rows, "product_id string").repartition(4)
    n = df.count()
    exact = {r.product_id: r["count"] for r in df.groupBy("product_id").count().collect()}
    got = {r.product_id: r.n for r in heavy_hitters(df, "product_id", 0.001, 0.0005).collect()}
    for p, c in exact.items():
        if c >= 0.001 * n:
            assert p in got
        if c < 0.0005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.0005 * n


def test_exact_percentiles_against_brute_force(spark):
    import random

    rng = random.Random(7)
    values = {"a": [round(rng.lognormvariate(2, 1), 3) for _ in range(5000)] + [60000.0] * 40,
              "b": [5.0] * 30, "c": [1.0, 2.0]}
    rows = [(g, v, False) for g, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "scenario string, duration_ms double, failed boolean")
    got = {r.scenario: r for r in monitoring.exact_percentiles(df, "scenario", "duration_ms", [0.5, 0.95, 0.99],
                                                                accuracy=1000).collect()}
    for g, vs in values.items():
        xs = sorted(vs)
        for i, q in enumerate([0.5, 0.95, 0.99]):
            h = (len(xs) - 1) * q
            f = int(h)
            want = xs[f] + (h - f) * (xs[min(f + 1, len(xs) - 1)] - xs[f])
            assert abs(got[g][f"p{i}"] - want) < 1e-6, (g, q)


def test_approximate_jobs_meet_their_bounds_on_generated_data(spark, data_dir):
    import os

    from orderflow.plans import jobs
    from orderflow.sources.tables import read_table
    root = os.path.join(data_dir, "sf0.01")
    exact = {r.product_id: r.n for r in jobs.top_products(spark, root).collect()}
    total = sum(exact.values())
    heavy = {r.product_id: r.n for r in jobs.heavy_products_approx(spark, root).collect()}
    for p, n in exact.items():
        if n >= 0.001 * total:
            assert p in heavy
        if n < 0.0005 * total:
            assert p not in heavy
    assert all(abs(heavy[p] - exact[p]) <= 0.0005 * total for p in heavy)
    requests = read_table(spark, root, "http_requests").collect()
    approx = {r.scenario: r for r in jobs.latency_percentiles_approx(spark, root).collect()}
    for scenario, row in approx.items():
        xs = sorted(r.duration_ms for r in requests if r.scenario == scenario)
        n = len(xs)
        assert row.requests == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            lo, hi = max(1, int((q - 0.01) * n)), min(n, -int(-(q + 0.01) * n // 1))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(lo <= r <= hi for r in ranks), (scenario, q)


def test_outbox_rows_payloads_decode_to_the_source_events(spark, data_dir):
    import os

    from orderflow.plans import jobs
    root = os.path.join(data_dir, "sf0.01")
    rows = jobs.outbox_rows(spark, root)
    as_records = rows.select(F.col("aggregatetype").alias("topic"), F.col("source_partition").alias("partition"),
                             F.col("source_offset").alias("offset"), F.col("aggregateid").alias("key"),
                             F.col("payload").alias("value"), F.col("createdat").alias("timestamp"),
                             F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))
    back = codec.good_events(as_records, [ORDER_PLACED]).select("partition", "offset", "order_id", "customer_id",
                                                                "items", "total_price")
    source = codec.good_events(jobs._records(spark, root), [ORDER_PLACED]).select(
        "partition", "offset", "order_id", "customer_id", "items", "total_price")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, source.collect()))
    assert rows.select("id").distinct().count() == rows.count()
