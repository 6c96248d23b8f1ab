"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of up to ``most`` labelled documents, chosen by a hash of ``doc_id``, the same every time."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most)
    return docs.join(F.broadcast(chosen), F.col("doc_id").cast("long") == F.col("_id")).select(
        F.col("text").cast("string").alias("text"), "label")
