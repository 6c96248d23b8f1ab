"""Retention, dead letters and table-constraint audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.common import broadcast_if_small, ts
from orderflow.schemas import DEAD_LETTER_SUFFIX, RECORDS
from orderflow.sources.topics import distinct_records, header_text


def purge_outbox(outbox: DataFrame, as_of: Column | str, hours: int = 24) -> DataFrame:
    """Outbox rows created at or after ``as_of - hours``; older ones go, relayed or not."""
    as_of = ts(as_of) if isinstance(as_of, str) else as_of
    cutoff = as_of - F.make_interval(hours=F.lit(hours))
    return outbox.filter(F.col("createdat") >= cutoff)


def expire_topics(records: DataFrame, policy: DataFrame, as_of: Column | str) -> DataFrame:
    """Per-topic retention over the log: keep records no older than their topic's limit.

    Topics without a policy keep everything.  The policy is one row per
    topic; it is broadcast only after its size is checked.
    """
    as_of = ts(as_of) if isinstance(as_of, str) else as_of
    pol = broadcast_if_small(policy.select("topic", "retention_ms"))
    limit = F.timestamp_micros(F.unix_micros(as_of) - F.col("retention_ms") * 1000)
    kept = records.select(*RECORDS.fieldNames()).join(pol, "topic", "left").filter(
        F.col("retention_ms").isNull() | (F.col("timestamp") >= limit))
    return distinct_records(kept.select(*RECORDS.fieldNames()))  # after the filter: expired values are not shuffled


def quarantine_dead_letters(decoded: DataFrame) -> DataFrame:
    """Records the decoder marked corrupt, addressed to ``<topic>.DLT``.

    ``decoded`` must carry the original ``value`` (``decode_events(...,
    with_declared=True)``).  Null values are not dead letters.
    """
    bad = decoded.filter(F.col("error") == "corrupt")
    return bad.select(F.col("topic").alias("source_topic"), "partition", "offset",
                      F.concat(F.col("topic"), F.lit(DEAD_LETTER_SUFFIX)).alias("dlt_topic"), "key", "value", "error",
                      "timestamp")


def dead_letter_records(failed: DataFrame, error_class: str, message_col: str = "error") -> DataFrame:
    """Dead-letter records (record schema) for rows that failed processing.

    ``failed`` needs ``topic, key, value, timestamp`` and ``message_col``.
    Headers carry the cause; offsets in the dead-letter topic are assigned by
    its log, so they are left null here.
    """
    headers = F.array(
        F.struct(F.lit("error.class").alias("key"), F.encode(F.lit(error_class), "UTF-8").alias("value")),
        F.struct(F.lit("error.message").alias("key"), F.encode(F.col(message_col), "UTF-8").alias("value")),
    )
    return failed.select(F.concat(F.col("topic"), F.lit(DEAD_LETTER_SUFFIX)).alias("topic"),
                         F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                         "key", "value", "timestamp", headers.alias("headers"))


def dead_letter_summary(records: DataFrame) -> DataFrame:
    """Dead-lettered records per dead-letter topic and error class."""
    dlt = records.filter(F.col("topic").endswith(DEAD_LETTER_SUFFIX))
    dlt = distinct_records(dlt.select("topic", "partition", "offset", "timestamp",
                                      F.col("value").isNull().alias("_null"),
                                      header_text("headers", "error.class").alias("error_class")))
    return dlt.groupBy("topic", "error_class").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_null").alias("null_values"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


# Columns each stored table must have filled, and its key rules.
CONSTRAINTS = {
    "order_store": {"primary_key": "id", "unique": None,
                    "not_null": ["id", "customer_id", "status", "items", "total_price", "created_at"]},
    "outbox_events": {"primary_key": "id", "unique": None,
                      "not_null": ["id", "aggregatetype", "aggregateid", "type", "payload", "createdat"]},
    "payments": {"primary_key": "id", "unique": "order_id",
                 "not_null": ["id", "customer_id", "order_id", "status", "attempts", "created_at", "total_price"]},
    "payments_archive": {"primary_key": "id", "unique": "order_id",
                         "not_null": ["id", "customer_id", "order_id", "status", "attempts", "created_at"]},
}


def _repeated(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    c = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return c.filter(F.col("n") > 1).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                           F.lit(column).alias("column_name"),
                                           F.col(column).cast("string").alias("value"), "n")


def _nulls(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in columns]))
    rows = counts.select(pairs.alias("p")).select("p.*")
    return rows.filter(F.col("n") > 0).select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                                              "column_name", F.lit(None).cast("string").alias("value"), "n")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, unique and not-null violations of the stored tables.

    One aggregation per key rule and one scan per table for all its
    not-null counts.  Repeated identical rows count as repeated keys.
    """
    parts = []
    for name, rules in CONSTRAINTS.items():
        if name not in tables:
            continue
        df = tables[name]
        parts.append(_repeated(df, name, "primary_key", rules["primary_key"]))
        if rules["unique"]:
            parts.append(_repeated(df, name, "unique", rules["unique"]))
        parts.append(_nulls(df, name, rules["not_null"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dead_letters(decoded: DataFrame, error_class: str = "DeserializationException") -> tuple[DataFrame, DataFrame]:
    """Split decoded records into good events and dead-letter records.

    ``decoded`` comes from ``decode_events(..., with_declared=True)`` (it
    keeps the original value).  Good records continue unchanged; corrupt ones
    become records of ``<topic>.DLT`` with key, value and the cause in their
    headers.  Null values are neither.
    """
    good = decoded.filter(F.col("event_id").isNotNull())
    bad = decoded.filter(F.col("error") == "corrupt")
    return good, dead_letter_records(bad, error_class)
