"""Toxicity and quality models on held-out documents, and on odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from orderflow.llm.quality import quality_model, quality_of_documents, quality_score
from orderflow.llm.toxicity import drop_toxic, fit_severity, severity, severity_model


def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    return root, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir):
    _, docs, labels = tables(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = severity_model(docs, labels.where(~held_out))
    test = docs.join(labels.where(held_out).select("doc_id", "toxic"), "doc_id")
    kept = {r["toxic"]: r["count"] for r in drop_toxic(test, model).groupBy("toxic").count().collect()}
    total = {r["toxic"]: r["count"] for r in test.groupBy("toxic").count().collect()}
    assert kept[0] >= 0.995 * total[0] and kept.get(1, 0) <= 0.1 * total[1]


def test_quality_is_learned(spark, data_dir):
    root, _, labels = tables(spark, data_dir)
    rows = quality_of_documents(spark, root).where("held_out").join(labels, "doc_id").select("quality", "predicted", "score").toPandas()
    assert (rows["quality"] == rows["predicted"]).mean() >= 0.97
    assert rows["score"].between(0, 1).all()


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "!" * 100_000, 1), (None, "a b", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1, None), (1, 1, None), (9, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert drop_toxic(docs, severity_model(docs, labels)).collect() == docs.collect()
    scores = docs.select(quality_score(spark, quality_model(docs, labels)).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert docs.limit(0).select(severity(spark, fit_severity([], np.zeros(0)))).count() == 0


def test_severity_grows_with_toxic_words():
    """The words are made up and stand for insults."""
    rng = np.random.default_rng(0)
    plain = [" ".join(rng.choice(["sun", "tree", "road", "lake", "hill"], 30)) for _ in range(400)]
    marks = np.arange(400) % 4 == 0
    texts = [t + " grumblefark" * (1 + i % 9) if m else t for i, (t, m) in enumerate(zip(plain, marks))]
    p = fit_severity(texts, marks).at_least([plain[1] + " grumblefark" * n for n in (0, 1, 9)]).sum(1)
    assert p[0] < 0.3 < p[1] < p[2]
