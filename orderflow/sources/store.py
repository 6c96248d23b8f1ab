"""Transactional-outbox store: entity rows and their events committed together.

Plain Parquet has no multi-table transaction, so one write job holds every
kind of row (orders, outbox events, rejections, ...) of a commit in a folder
of its own, partitioned by ``kind``.  Readers look only into folders with the
marker that Spark writes after the last file is in place, so all kinds of a
commit become visible together or not at all.  Rows carry a natural key; a
commit first drops keys already stored, so replaying the same input adds
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_DONE = "_SUCCESS"


def _commits(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """Folders of the finished commits, oldest first; of numbered ones only those ``before`` a number."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        number = name.removeprefix("commit=")
        if number == name or (before is not None and number.isdigit() and int(number) >= before):
            continue
        if fs.exists(hadoop(status.getPath(), _DONE)):
            found.append((status.getModificationTime(), f"{path.rstrip('/')}/{name}"))
    return [folder for _, folder in sorted(found)]


def _holding(spark: SparkSession, commits: list[str], kind: str) -> list[str]:
    """Folders with the rows of ``kind`` in those ``commits`` that have any."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = [f"{commit}/kind={kind}" for commit in commits]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return [f for f in folders if hadoop(f).getFileSystem(conf).exists(hadoop(f))]


def commit_with_outbox(spark: SparkSession, path: str, parts: dict[str, tuple[DataFrame, str]],
                       batch_id: int | None = None, skip_stored: bool = True) -> None:
    """Add ``parts`` (kind -> (rows, key column)) to the store at ``path`` in one commit.

    Keys already stored under the same kind are skipped.  With ``batch_id``
    (streaming micro-batches) the commit has that number, and a replayed
    batch replaces its own earlier output, so a retried batch neither loses
    nor repeats rows.  ``skip_stored=False`` leaves the check for already
    stored keys to the caller.
    """
    commits = _commits(spark, path, batch_id) if skip_stored else []
    out = None
    for kind, (rows, key) in parts.items():
        packed = rows.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("row_key"),
                             F.struct(*rows.columns).alias(kind))
        folders = _holding(spark, commits, kind)
        if folders:
            packed = packed.join(spark.read.schema("row_key string").parquet(*folders), "row_key", "left_anti")
        out = packed if out is None else out.unionByName(packed, allowMissingColumns=True)
    name = uuid.uuid4().hex if batch_id is None else batch_id
    out.write.partitionBy("kind").mode("errorifexists" if batch_id is None else "overwrite").options(**{
        "partitionOverwriteMode": "static", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }).parquet(f"{path.rstrip('/')}/commit={name}")


def read_view(spark: SparkSession, path: str, kind: str, like: DataFrame | None = None) -> DataFrame:
    """One table of the store: the rows of ``kind`` in all finished commits.

    Its columns are those of ``like``, which also serves where nothing of the
    kind is stored yet.  Without ``like`` they are those of the newest commit
    that has such rows.
    """
    folders = _holding(spark, _commits(spark, path), kind)
    if like is None:
        schema = spark.read.parquet(folders[-1]).schema
    elif folders:
        schema = StructType([StructField(kind, like.schema)])
    else:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(schema).parquet(*folders).select(f"{kind}.*")
