"""Document quality from random-indexing word vectors and a small calibrated network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.hashing import WORD_OR_MARK, groups, tokens
from orderflow.llm.labelled import labelled_sample
from orderflow.session import ship_package

#: Words share this many vectors by their hash; each vector has so many numbers, and each word's own
#: random mark is +1 or -1 at so many places.
BUCKETS, SIZE, MARKS = 8192, 32, 2
_REACH = (1, 2)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector per word bucket: the sum of the random marks of all neighbours in all texts, centred, length 1.

    Every task sums its texts into one table of fixed size, and the tables
    are added by bucket, so what reaches the driver never grows.
    """
    ship_package(docs.sparkSession)
    columns = [f"v{i}" for i in range(SIZE)]
    sums = docs.select(F.col("text").cast("string").alias("text")).mapInPandas(
        _context_sums, "bucket int, " + ", ".join(f"{c} long" for c in columns))
    rows = sums.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    vectors = np.zeros((BUCKETS, SIZE))
    vectors[rows["bucket"]] = rows[columns]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    vectors -= vectors.mean(0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _context_sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rng = np.random.default_rng(0)
    place = rng.integers(0, SIZE, (BUCKETS, MARKS))
    sign = rng.choice([-1.0, 1.0], (BUCKETS, MARKS))
    total = np.zeros(BUCKETS * SIZE)
    for part in parts:
        for _, texts in groups(part["text"].tolist()):
            word, owner, _ = _buckets(texts)
            for reach in _REACH:
                same = owner[:-reach] == owner[reach:]
                left, right = word[:-reach][same], word[reach:][same]
                for a, b in ((left, right), (right, left)):
                    for j in range(MARKS):
                        total += np.bincount(a * SIZE + place[b, j], sign[b, j], minlength=len(total))
    table = total.astype(np.int64).reshape(BUCKETS, SIZE)
    used = np.flatnonzero(table.any(axis=1)).astype(np.int32)
    yield pd.DataFrame(table[used], columns=[f"v{i}" for i in range(SIZE)]).assign(bucket=used)[
        ["bucket", *[f"v{i}" for i in range(SIZE)]]]


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, bounds, _ = tokens(texts, WORD_OR_MARK, lower=False)
    return ((hashes % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(bounds)),
            np.diff(bounds))


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Per text, the mean word vector and the mean product of neighbouring vectors (zeros without words)."""
    out = [np.zeros((0, 2 * SIZE), dtype=np.float32)]
    for _, part in groups(texts, 1 << 19):
        word, owner, count = _buckets(part)
        sums = np.zeros((len(part), 2 * SIZE), dtype=np.float32)
        if len(word):
            found = vectors[word]
            beside = np.zeros_like(found)
            beside[1:] = found[1:] * found[:-1] * (owner[1:] == owner[:-1])[:, None]
            held = np.flatnonzero(count)
            at = (np.cumsum(count) - count)[held]
            sums[held, :SIZE] = np.add.reduceat(found, at)
            sums[held, SIZE:] = np.add.reduceat(beside, at)
        out.append(sums / np.maximum(count, 1)[:, None])
    return np.concatenate(out)


@dataclass
class QualityModel:
    """Word vectors, a network with one hidden layer, and the temperature that calibrates its output."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    scale: tuple[np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logit(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.scale[0]) / self.scale[1] @ w1 + b1) @ w2 + b2

    def score(self, texts: list[str | None]) -> np.ndarray:
        return _logistic(self.logit(pooled(texts, self.vectors)) / self.temperature)


def fit_network(features: np.ndarray, good: np.ndarray, vectors: np.ndarray, hidden: int = 24) -> QualityModel:
    """Train on four fifths of the examples; the rest sets the temperature, by the likelihood of their labels."""
    rng = np.random.default_rng(0)
    good = np.asarray(good, dtype=np.float64)
    scale = (features.mean(0), features.std(0) + 1e-6) if len(features) else (np.zeros(2 * SIZE), np.ones(2 * SIZE))
    base = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    layers = [rng.normal(0, 1 / np.sqrt(2 * SIZE), (2 * SIZE, hidden)), np.zeros(hidden), np.zeros(hidden), np.array(base)]
    model = QualityModel(vectors, tuple(layers), scale)
    aside = np.arange(len(good)) % 5 == 4
    if len(np.unique(good[~aside])) < 2:
        return model
    x, y = (features[~aside] - scale[0]) / scale[1], good[~aside]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, 501):
        w1, b1, w2, b2 = layers
        inner = np.tanh(x @ w1 + b1)
        off = (_logistic(inner @ w2 + b2) - y) / len(y)
        back = np.outer(off, w2) * (1 - inner ** 2)
        slopes = (x.T @ back + 1e-4 * w1, back.sum(0), inner.T @ off + 1e-4 * w2, off.sum())
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - 0.02 * mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    model.layers = tuple(layers)
    z, y = model.logit(features[aside]), good[aside]
    loss = lambda t: -np.log(np.clip(np.where(y == 1, _logistic(z / t), 1 - _logistic(z / t)), 1e-9, 1)).sum()
    model.temperature = float(min(np.geomspace(0.5, 8, 40), key=loss)) if len(y) else 1.0
    return model


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 16000) -> QualityModel:
    """Word vectors from all of ``docs``; the network from up to ``max_labelled`` rows of ``labels.quality`` (0 or 1)."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"label": part["label"], "x": list(pooled(part["text"].tolist(), shared.value))})

    rows = labelled_sample(docs, labels, "quality", max_labelled).mapInPandas(features, "label int, x array<float>").toPandas()
    x = np.array(rows["x"].tolist(), dtype=np.float64).reshape(len(rows), 2 * SIZE)
    order = np.lexsort(x.T)
    order = order[np.random.default_rng(1).permutation(len(order))]
    return fit_network(x[order], rows["label"].to_numpy()[order], vectors)


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """Probability that a whole text is of good quality; null and empty texts get the score of no words."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    udf = F.pandas_udf(lambda texts: pd.Series(shared.value.score(texts.tolist()), dtype="float64"), "double")
    return udf(F.coalesce(F.col(text).cast("string"), F.lit("")))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole ``documents`` table; a fifth of the ids is held out and never trained on."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
