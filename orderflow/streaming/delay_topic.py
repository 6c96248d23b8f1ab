"""A delay topic: payment retries wait in storage until they are due, so that no consumer has to sleep.

Retries are stored by the hour in which they are due.  Each run first files
the new ones and then releases what has become due.  Which retries earlier
runs have released follows from two numbers, the time of the last run and the
last micro-batch it knew, so nothing is remembered per retry and a run reads
only the hours since then, and new files.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.payments import retry_due_at
from orderflow.schemas import PAYMENT_RETRY
from orderflow.sources.codec import good_events
from orderflow.streaming.sinks import numbered, run_until_idle

TOPIC = "payment-retry-delayed"
RETRIES = "partition int, offset bigint, key string, value string, order_id string, attempts int, due_at timestamp"
_HOUR_US = 3_600_000_000
_BLOCK = 1 << 16


def hold_retries(records: DataFrame, path: str) -> None:
    """File the good retry records of a stream, each log position once, under the hour in which they are due.

    Before a micro-batch is written, its retries are put in order of their
    hours, so that an hour takes one file or few, however many tasks there
    are.  A busy hour is spread over tasks by blocks of ``_BLOCK`` offsets.
    """
    retries = good_events(records, [PAYMENT_RETRY], with_declared=True).select(
        "partition", "offset", "key", "value", "order_id", "attempts", retry_due_at().alias("due_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_micros("due_at") / _HOUR_US)
        filed = batch.withColumn("due_hour", hour).persist()  # finding the ranges reads it once more
        try:
            filed.repartitionByRange("due_hour", "partition", F.floor(F.col("offset") / _BLOCK)).write.mode(
                "overwrite").partitionBy("due_hour").parquet(f"{path}/{TOPIC}/batch_id={batch_id}")
        finally:
            filed.unpersist()

    run_until_idle(retries, sink, f"{path}/_checkpoint", "append")


def release_due(spark: SparkSession, path: str, as_of: str) -> DataFrame:
    """Release every retry due by ``as_of`` that no earlier run released; return all released so far.

    A run counts once its line in the list of runs is written, after the
    retries themselves.  One that broke off before is done again in full.
    """
    at = datetime.fromisoformat(as_of).astimezone(timezone.utc)
    now = (at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    run = max(numbered(spark, f"{path}/runs", "run", finished=True), default=-1)
    before, known = None, -1
    if run >= 0:
        before, known = spark.read.schema("as_of long, last_batch int").parquet(f"{path}/runs/run={run}").first()
        if now < before:
            raise ValueError(f"{as_of} is before the time of the last run")

    batches = numbered(spark, f"{path}/{TOPIC}", "batch_id")
    if batches:
        held = spark.read.schema(f"{RETRIES}, batch_id int, due_hour bigint").option("basePath", f"{path}/{TOPIC}").parquet(
            f"{path}/{TOPIC}")
        new = F.col("batch_id") > known
        due = (F.col("due_hour") <= now // _HOUR_US) & (F.unix_micros("due_at") <= now)
        if before is not None:
            due &= (new | (F.col("due_hour") >= before // _HOUR_US)) & (new | (F.unix_micros("due_at") > before))
        held.filter(due).drop("batch_id", "due_hour").write.mode("overwrite").parquet(f"{path}/released/run={run + 1}")
        spark.createDataFrame([(now, batches[-1])], "as_of long, last_batch int").coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/runs/run={run + 1}")
        run += 1
    released = [f"{path}/released/run={n}" for n in range(run + 1)]
    return spark.read.schema(RETRIES).parquet(*released) if released else spark.createDataFrame([], RETRIES)
