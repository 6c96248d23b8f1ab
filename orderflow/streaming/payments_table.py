"""The payments table kept current from payment events, in hash buckets of which a micro-batch rewrites only its own.

Each row holds the order's payment as first stored and what its events have
told so far, as minima and maxima.  These do not depend on the order in which
events arrive, nor on how often.  A micro-batch writes new files for the
buckets of its orders and then a list of the current file of every bucket;
readers follow the newest finished list and so see whole micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.payments import combined_news, known_payments, payment_news, restored_payments
from orderflow.streaming.sinks import numbered, run_until_idle

#: Parts of the table; the number must stay the same for one table.
BUCKETS = 256
#: The list that names the buckets as the snapshot filled them comes before every micro-batch.
_START = -1

ROWS = (
    "order_id string, "
    "known struct<id: string, customer_id: string, transaction_id: string, status: string, attempts: int, "
    "created_at: timestamp, total_price: decimal(19,4)>, "
    "ended struct<occurred_at: timestamp, failed: boolean, event_id: string, transaction_id: string>, "
    "retried int, first_at timestamp, "
    "customer struct<occurred_at: timestamp, event_id: string, customer_id: string>, "
    "total struct<occurred_at: timestamp, event_id: string, total_price: decimal(19,4)>"
)


def start_table(snapshot: DataFrame, path: str) -> None:
    """Fill the buckets from the payments known before the stream; done once for a ``path``."""
    spark = snapshot.sparkSession
    if not numbered(spark, f"{path}/current", "batch_id", finished=True):
        _write(known_payments(snapshot), path, _START)
        _publish(spark, dict.fromkeys(range(BUCKETS), _START), path, _START)


def keep_current(events: DataFrame, path: str) -> None:
    """Bring the table up to date with a stream of good payment events."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        news = payment_news(batch).persist()
        try:
            touched = [r["bucket"] for r in news.select(_bucket()).distinct().collect()]  # BUCKETS at most
            if touched:
                versions = _versions(spark, path, batch_id)
                stored = _read(spark, path, {b: versions[b] for b in touched})
                _write(combined_news(stored.unionByName(news, allowMissingColumns=True)), path, batch_id)
                _publish(spark, versions | dict.fromkeys(touched, batch_id), path, batch_id)
        finally:
            news.unpersist()

    run_until_idle(events, sink, f"{path}/_checkpoint", "append")


def payments_table(spark: SparkSession, path: str) -> DataFrame:
    """The table after the last whole micro-batch."""
    return restored_payments(_read(spark, path, _versions(spark, path)))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _write(rows: DataFrame, path: str, version: int) -> None:
    rows.select("*", _bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{path}/rows/version={version}")


def _publish(spark: SparkSession, versions: dict[int, int], path: str, batch_id: int) -> None:
    spark.createDataFrame(list(versions.items()), "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/current/batch_id={batch_id}")


def _versions(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The version of each bucket in the newest finished list, or the newest ``before`` a micro-batch."""
    lists = numbered(spark, f"{path}/current", "batch_id", finished=True)
    newest = max(b for b in lists if before is None or b < before)
    return dict(spark.read.schema("bucket int, version int").parquet(f"{path}/current/batch_id={newest}").collect())


def _read(spark: SparkSession, path: str, versions: dict[int, int]) -> DataFrame:
    """The rows of some buckets, each in its version; a bucket without orders has no files."""
    held = {v: set(numbered(spark, f"{path}/rows/version={v}", "bucket")) for v in set(versions.values())}
    folders = [f"{path}/rows/version={v}/bucket={b}" for b, v in versions.items() if b in held[v]]
    return spark.read.schema(ROWS).parquet(*folders) if folders else spark.createDataFrame([], ROWS)
