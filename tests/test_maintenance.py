from datetime import timedelta

from orderflow.operators import maintenance
from orderflow.schemas import OUTBOX, RECORDS
from tests.helpers import utc


def test_purge_outbox_boundary(spark):
    as_of = utc("2025-07-01T00:00:00Z")
    rows = [("keep", "t", "a", "T", "{}", as_of - timedelta(hours=24)),
            ("drop", "t", "a", "T", "{}", as_of - timedelta(hours=24, microseconds=1))]
    out = maintenance.purge_outbox(spark.createDataFrame(rows, OUTBOX), "2025-07-01T00:00:00Z").collect()
    assert [r.id for r in out] == ["keep"]


def test_expire_topics(spark):
    as_of = utc("2025-07-01T00:00:00Z")
    recs = spark.createDataFrame([
        ("payment-retry", 0, 1, "k", "v", as_of - timedelta(days=1), []),
        ("payment-retry", 0, 2, "k", "v", as_of - timedelta(days=1, microseconds=1), []),
        ("payment-retry", 0, 2, "k", "v", as_of - timedelta(days=1, microseconds=1), []),
        ("inventory-reserved", 0, 1, "k", "v", as_of - timedelta(days=300), []),
        ("order-placed.DLT", 0, 1, "k", None, as_of - timedelta(days=29), []),
    ], RECORDS)
    policy = spark.createDataFrame([("payment-retry", 86_400_000), ("order-placed.DLT", 2_592_000_000)],
                                   "topic string, retention_ms long")
    kept = sorted((r.topic, r.offset) for r in maintenance.expire_topics(recs, policy, "2025-07-01T00:00:00Z").collect())
    assert kept == [("inventory-reserved", 1), ("order-placed.DLT", 1), ("payment-retry", 1)]


def test_constraint_violations(spark):
    store = spark.createDataFrame([("a", "c", "PENDING", "[]", None, None), ("a", "c", "PENDING", "[]", None, None),
                                   ("b", None, "PENDING", "[]", None, None)],
                                  "id string, customer_id string, status string, items string, "
                                  "total_price decimal(19,4), created_at timestamp")
    got = {(r.rule, r.column_name, r.value): r.n for r in maintenance.constraint_violations({"order_store": store}).collect()}
    assert got == {("primary_key", "id", "a"): 2, ("not_null", "customer_id", None): 1,
                   ("not_null", "total_price", None): 3, ("not_null", "created_at", None): 3}


def test_dead_letter_summary_reads_the_error_class_header(spark):
    h = [("error.class", b"DeserializationException"), ("error.message", b"bad")]
    recs = spark.createDataFrame([
        ("order-placed.DLT", 0, 0, "k", "{}", utc("2025-06-01T00:00:00Z"), h),
        ("order-placed.DLT", 0, 0, "k", "{}", utc("2025-06-01T00:00:00Z"), h),
        ("order-placed.DLT", 0, 1, "k", None, utc("2025-06-02T00:00:00Z"), []),
        ("order-placed", 0, 1, "k", None, utc("2025-06-02T00:00:00Z"), []),
    ], RECORDS)
    got = {r.error_class: (r.n, r.null_values) for r in maintenance.dead_letter_summary(recs).collect()}
    assert got == {"DeserializationException": (1, 0), None: (1, 1)}


def test_blocked_row_number_equals_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from orderflow.operators.common import blocked_row_number
    rows = [("t", i % 3, f"id{i:03d}", utc("2025-06-01T00:00:00Z") + timedelta(seconds=(i * 7) % 200))
            for i in range(120)]
    df = spark.createDataFrame(rows, "topic string, partition int, outbox_id string, timestamp timestamp")
    got = blocked_row_number(df, ["topic", "partition"], "timestamp", ["outbox_id"], block_us=30_000_000)
    w = Window.partitionBy("topic", "partition").orderBy("timestamp", "outbox_id")
    want = df.withColumn("offset", (F.row_number().over(w) - 1).cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_dead_letters_split(spark):
    from orderflow.sources import codec
    recs = spark.createDataFrame([
        ("order-placed", 0, 1, "k", "{}", utc("2025-06-01T00:00:00Z"), []),
        ("order-placed", 0, 2, "k", None, utc("2025-06-01T00:00:00Z"), []),
    ], RECORDS)
    good, dead = maintenance.dead_letters(codec.decode_events(recs, with_declared=True))
    assert good.count() == 0
    row = dead.collect()[0]
    assert (row.topic, row.key, row.value) == ("order-placed.DLT", "k", "{}")
    assert dict((h.key, bytes(h.value)) for h in row.headers)["error.class"] == b"DeserializationException"
