"""Severity of toxic language by cumulative-link ordinal regression on hashed words and word beginnings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import ALPHANUMERIC, groups, tokens
from orderflow.llm.labelled import labelled_sample
from orderflow.session import ship_package

_BUCKETS = 1 << 18
_BEGINNINGS = (4, 5, 6, 7)
#: Texts whose probability of being toxic reaches this count as toxic.
TOXIC_FROM = 0.25


@dataclass
class SeverityModel:
    """One weight per feature, shared by all thresholds: P(grade >= k) = 1 / (1 + exp(cuts[k-1] - weights . x))."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the probabilities of grade 1 or more, 2 or more, and so on."""
        table = np.full(_BUCKETS, -1)
        table[self.features] = np.arange(len(self.features))
        score = [float(np.log1p(n) @ self.weights[at]) for at, n in _counts(texts, table)]
        return _logistic(np.array(score).reshape(-1, 1) - self.cuts)


def fit_severity(texts: list[str | None], toxic: np.ndarray, grades: int = 3, features: int = 1500) -> SeverityModel:
    """Fit on texts marked toxic (1) or not (0).

    The marks carry no severity, so toxic texts get a grade from 1 to
    ``grades`` by how much they use the features that set them apart.
    Without examples of both kinds every text scores 0.
    """
    toxic = np.asarray(toxic) == 1
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, int), np.zeros(0), np.full(grades, np.inf))
    used = {True: np.zeros(_BUCKETS), False: np.zeros(_BUCKETS)}
    for (at, _), is_toxic in zip(_counts(texts, np.arange(_BUCKETS)), toxic):
        used[bool(is_toxic)][at] += 1
    apart = (used[True] / toxic.sum() - used[False] / (~toxic).sum()) / np.sqrt(used[True] + used[False] + 10)
    chosen = np.argsort(-np.abs(apart), kind="stable")[:features]
    table = np.full(_BUCKETS, -1)
    table[chosen] = np.arange(len(chosen))
    x = np.zeros((len(texts), len(chosen)), dtype=np.float32)
    for i, (at, n) in enumerate(_counts(texts, table)):
        x[i, at] = np.log1p(n)
    amount = x @ np.maximum(apart[chosen], 0)
    steps = np.quantile(amount[toxic], np.arange(1, grades) / grades)
    grade = np.where(toxic, 1 + np.searchsorted(steps, amount, side="right"), 0)
    reached = (grade[:, None] >= np.arange(1, grades + 1)).astype(np.float32)

    params = np.concatenate([np.zeros(len(chosen)), np.full(grades, 2.0)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, 401):
        weights, cuts = params[:-grades], params[-grades:]
        off = _logistic((x @ weights.astype(np.float32))[:, None] - cuts) - reached
        slope = np.concatenate([x.T @ off.sum(1).astype(np.float32) / len(x) + 1e-4 * weights, -off.mean(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        params -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return SeverityModel(chosen, params[:-grades], np.sort(params[-grades:]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _counts(texts: list[str | None], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: entries of ``table`` for its features (those below 0 left out) and their counts."""
    for _, part in groups(texts):
        words, bounds, beginnings = tokens(part, ALPHANUMERIC, prefixes=_BEGINNINGS)
        hashes = np.stack([words, *beginnings], axis=1)
        found = np.where(hashes == 0, -1, table[(hashes % np.uint64(_BUCKETS)).astype(np.int64)])
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = found[a:b].ravel()
            yield np.unique(own[own >= 0], return_counts=True)


def severity(spark: SparkSession, model: SeverityModel, text: str = "text") -> Column:
    """A struct column for whole texts: ``toxic`` (probability), ``expected`` (severity) and ``grade`` (likeliest)."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.DataFrame:
        p = shared.value.at_least(texts.tolist())
        grade = np.hstack([np.ones((len(p), 1)), p]) - np.hstack([p, np.zeros((len(p), 1))])
        return pd.DataFrame({"toxic": p[:, 0], "expected": p.sum(1), "grade": grade.argmax(1)})

    udf = F.pandas_udf(score, "toxic double, expected double, grade int")
    return udf(F.coalesce(F.col(text).cast("string"), F.lit("")))


def severity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000) -> SeverityModel:
    """Fit on up to ``max_labelled`` documents with a mark in ``labels.toxic``."""
    sample = labelled_sample(docs, labels, "toxic", max_labelled).toPandas()
    return fit_severity(sample["text"].tolist(), sample["label"].to_numpy())


def drop_toxic(docs: DataFrame, model: SeverityModel, least: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without those whose probability of being toxic reaches ``least``.

    Null and empty texts stay.  Each row is judged alone, all columns are kept.
    """
    scored = docs.withColumn("_severity", severity(docs.sparkSession, model))
    return scored.where(F.col("_severity.toxic") < least).drop("_severity")


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity (0 to 3), likeliest grade and probability of toxicity for the whole ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = severity_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", severity(spark, model).alias("s"))
    return scored.select("doc_id", F.col("s.expected").alias("expected_severity"), F.col("s.grade").alias("grade"),
                         F.col("s.toxic").alias("toxic_probability"), (F.col("s.toxic") >= TOXIC_FROM).alias("toxic"))
