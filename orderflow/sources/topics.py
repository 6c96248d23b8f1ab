"""The event log: one row per relayed record, columns named as Spark's Kafka source.

A topic lives in Parquet (``topic, partition, offset, key, value, timestamp,
headers``).  Rows equal in ``(topic, partition, offset)`` are copies of one
record and are read once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.common import broadcast_if_small
from orderflow.schemas import RECORD_KEY, RECORDS


def distinct_records(records: DataFrame, key: list[str] | None = None, horizon: str | None = None) -> DataFrame:
    """One row per record: copies of one log position collapse to one.

    Copies are identical rows, so a batch uses a hash ``distinct`` over the
    columns the caller kept (partial aggregation first, so only locally
    distinct rows cross the shuffle).  A stream keeps only the position key
    in its deduplication state; by default that state is kept for ever
    (exact).  With ``horizon`` (e.g. ``"1 day"``) a stream deduplicates within
    an event-time watermark on ``timestamp`` instead: state stays bounded, and
    records more than ``horizon`` behind the newest one are dropped as late.
    """
    if records.isStreaming:
        if horizon:
            return records.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(key or RECORD_KEY)
        return records.dropDuplicates(key or RECORD_KEY)
    return records.distinct()


def topic_scan(records: DataFrame, topics: Iterable[str], from_offset: int = 0) -> DataFrame:
    """Records of ``topics`` from ``from_offset`` on, all seven columns unchanged.

    Works on a batch or a streaming DataFrame.  The topic and offset
    predicates reach the Parquet scan as pushed filters.  Topic names match
    exactly, so ``<topic>.DLT`` is a different topic.
    """
    topics = list(topics)
    scanned = records.filter(F.col("topic").isin(topics) & (F.col("offset") >= F.lit(from_offset)))
    return distinct_records(scanned).select(*RECORDS.fieldNames())


def topic_tail(records: DataFrame, topics: Iterable[str], start_at: Column) -> DataFrame:
    """Records of ``topics`` that a consumer without stored offsets reads after joining at ``start_at``.

    Each partition starts at its smallest offset with a timestamp from then
    on; later offsets follow whatever their timestamp.  A partition without
    such a record gives nothing.
    """
    chosen = records.filter(F.col("topic").isin(list(topics)))
    starts = chosen.filter(F.col("timestamp") >= start_at).groupBy("topic", "partition").agg(
        F.min("offset").alias("_start"))
    tail = chosen.join(broadcast_if_small(starts), ["topic", "partition"]).filter(F.col("offset") >= F.col("_start"))
    return distinct_records(tail.select(*RECORDS.fieldNames()))


def log_ends(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """The last offset of each partition of ``topics``."""
    return records.filter(F.col("topic").isin(list(topics))).groupBy("topic", "partition").agg(
        F.max("offset").alias("end"))


def repartition_topics(records: DataFrame, partitions: int = 12, block: int = 1 << 16) -> DataFrame:
    """Every record of the log in one of ``partitions`` new partitions of its topic, with a new offset from 0.

    Records with equal keys share a partition number in all topics; those
    without a key are spread.  Records keep the order they had in their old
    partition, and old partitions interleave by offset.  Offsets are given in
    blocks of ``block`` old offsets, so that a busy partition is many tasks.
    Whole records are shuffled once, into runs of one new partition, so the
    result can be written by topic and partition in few files.
    """
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("partition", "offset"))
    moved = records.select(
        "topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"), "key", "value", "timestamp", "headers",
        F.floor(F.col("offset") / block).alias("_block"))
    counts = moved.select("topic", "partition", "_block", "source_partition", "source_offset").distinct().groupBy(
        "topic", "partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("topic", "partition", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("source_offset", "source_partition")
    position = F.struct("source_offset", "source_partition")
    numbered = moved.join(broadcast_if_small(starts, 1_000_000), ["topic", "partition", "_block"]).repartitionByRange(
        "topic", "partition", "_block").select(
        "*", (F.col("_start") + F.dense_rank().over(in_block) - 1).alias("new_offset"),
        F.coalesce(F.lag(position).over(in_block) == position, F.lit(False)).alias("_copy"))
    return numbered.filter(~F.col("_copy")).select("topic", "source_partition", "source_offset", "partition",
                                                   F.col("new_offset").alias("offset"), "key", "value", "timestamp", "headers")


def header_text(headers_col: str, key: str):
    """UTF-8 text of the first header named ``key``, or null."""
    matching = F.filter(F.col(headers_col), lambda h: h["key"] == F.lit(key))
    return F.decode(F.get(matching, 0)["value"], "UTF-8")


def from_kafka(df: DataFrame) -> DataFrame:
    """Records from Spark's Kafka source (batch or stream) in the record schema.

    Key and value bytes are read as UTF-8 text; headers keep their bytes.
    """
    return df.select(
        "topic", "partition", F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "timestamp", F.col("headers").cast("array<struct<key:string,value:binary>>").alias("headers"))
