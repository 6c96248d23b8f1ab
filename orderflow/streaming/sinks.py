"""Micro-batch sinks that are idempotent per batch id, and a runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``path/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_until_idle(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                     output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    """Start processing everything available now, in micro-batches; the query stops when done."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    return w.trigger(availableNow=True).start()


def run_until_idle(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    Rerunning with the same ``checkpoint`` resumes where the last run ended.
    """
    q = start_until_idle(stream, sink, checkpoint, output_mode, name)
    q.awaitTermination()
    return q


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _compacted_upto(spark: SparkSession, path: str) -> int | None:
    p, fs = _fs_path(spark, f"{path.rstrip('/')}_compacted")
    if not fs.exists(p):
        return None
    done = [st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith("upto=")]
    return max(int(n.split("=", 1)[1]) for n in done) if done else None


def batches_since_compaction(spark: SparkSession, path: str) -> int:
    """Number of batch folders written after the last compaction (0 when there is no log)."""
    upto = _compacted_upto(spark, path)
    return sum(1 for i in _batch_ids(spark, path) if upto is None or i > upto)


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return numbered(spark, path, "batch_id")


def numbered(spark: SparkSession, path: str, name: str, finished: bool = False) -> list[int]:
    """The numbers ``n`` of the folders ``path/name=n``, in order; only ``finished`` writes if asked for."""
    p, fs = _fs_path(spark, path)
    folders = [st.getPath() for st in fs.listStatus(p)] if fs.exists(p) else []
    folders = [f for f in folders if f.getName().startswith(f"{name}=")]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(f.getName().split("=", 1)[1]) for f in folders if not finished or fs.exists(done(f, "_SUCCESS")))


def read_batch_log(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All batches written by ``batch_log_writer``, with their ``batch_id``.

    After ``compact_batch_log`` the compacted base stands in for every batch
    up to it, and only later batch folders are listed and read.  With the
    ``schema`` of the batches no file is opened to find it, and a log without
    any batch reads as empty.
    """
    if schema and not _batch_ids(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", "true")
    upto = _compacted_upto(spark, path)
    if upto is None:
        return reader.parquet(path)
    base = spark.read.parquet(f"{path.rstrip('/')}_compacted/upto={upto:020d}")
    newer = [f"{path.rstrip('/')}/batch_id={i}" for i in _batch_ids(spark, path) if i > upto]
    return base.unionByName(reader.parquet(*newer)) if newer else base


def compact_batch_log(spark: SparkSession, path: str, key: list[str], value_cols: list[str],
                      how: str = "latest") -> int:
    """Fold a batch log into one base: latest value per key, or the sum of deltas.

    Returns the last batch id folded in.  Earlier batch folders stay in
    place but are no longer read.
    """
    log = read_batch_log(spark, path)
    upto = log.agg(F.max("batch_id")).first()[0]
    if how == "latest":
        merged = latest_per_key(log, key, value_cols)
    else:
        merged = log.groupBy(*key).agg(*[F.sum(c).alias(c) for c in value_cols])
    merged.withColumn("batch_id", F.lit(upto).cast("int")).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}_compacted/upto={upto:020d}")
    return upto


def latest_per_key(log: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """Latest value of each key across batches (a later batch overwrites)."""
    latest = F.max_by(F.struct(*value_cols), "batch_id").alias("_v")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
