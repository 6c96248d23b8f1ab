"""Ranked search for many queries at once: the best-scoring documents of each, by branch and bound on a prefix tree."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderflow.llm.hashing import ALPHANUMERIC, groups, tokens
from orderflow.llm.scratch import stored
from orderflow.session import ship_package

#: Queries are searched in blocks of about so many characters, which bounds what is sent to every task.
QUERY_BLOCK = 1_000_000
#: Branches of the tree with at most so many documents are not split further.
LEAF = 48
_NO_ID = np.iinfo(np.int64).max


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A document's score sums, over the query's distinct terms that it
    holds, the term's weight (rarer terms weigh more) times a share that grows
    with the term's count and shrinks with the document's length; all in
    whole numbers, so scores do not depend on how the table is split.

    Returns ``item_id, rank, doc_id, score``: ranks from 1 without gaps, equal
    scores by ascending ``doc_id``, only scores above 0.

    Method: one pass reduces each document to its length and its counts of the
    terms that occur in queries.  These vectors, rarest term first, form a
    prefix tree per batch.  Every branch knows the largest count of each term
    and the least length in it, which bound the score of all its documents.  A
    query descends depth first only where the bound reaches the worst
    score among its best ``k`` so far.  Each task returns ``k`` rows a query at
    most, and these are ranked once more.

    Null or empty texts hold no terms and are never found, queries without
    terms find nothing.  Repeated rows of ``docs`` are separate documents, a
    query repeated with the same id and text counts once.  A null ``doc_id``
    ranks after all others.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in _blocks(items.where("text is not null").distinct().toLocalIterator()):
        ranked = _search_block(texts, block, k)
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), "item_id", F.lit(0).cast("long").alias("score")).toDF(
            "item_id", "rank", "doc_id", "score").limit(0)
    return found


def _blocks(rows: Iterator) -> Iterator[list]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["text"])
        if size >= QUERY_BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _search_block(texts: DataFrame, items: list, k: int) -> DataFrame:
    """``search`` for queries that fit in memory."""
    spark = texts.sparkSession
    asked = [tokens([row["text"].encode("utf-8", "replace")], ALPHANUMERIC)[0] for row in items]
    vocabulary = np.unique(np.concatenate(asked))
    shared = spark.sparkContext.broadcast(vocabulary)
    vectors = stored(texts.mapInArrow(lambda parts: _vectors(parts, shared.value),
                                      "doc_id long, n long, terms array<int>, counts array<int>"), "vectors")

    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(df) + 1))) for df in holders],
                       dtype=np.int64)
    plan = spark.sparkContext.broadcast((
        [np.searchsorted(vocabulary, np.unique(terms)) for terms in asked], weights, np.argsort(np.argsort(holders, kind="stable"))))

    length = F.expr(f"50 + (cast(50 as decimal(38, 0)) * n * {total['docs']}) div {total['terms'] or 1}")
    best = vectors.where(F.size("terms") > 0).select("doc_id", length.cast("long").alias("length"), "terms", "counts").mapInArrow(
        lambda parts: _best(parts, *plan.value, k), "item int, doc_id long, score long")
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(items)], "item int, item_id long")
    return ranked.join(ids, "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def _vectors(parts: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document, its number of terms and how often it holds each term of ``vocabulary``."""
    for part in parts:
        sizes, held, terms, counts = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, texts in groups(part.column("text").to_pylist()):
            hashes, bounds, _ = tokens(texts, ALPHANUMERIC)
            sizes.append(np.diff(bounds))
            place = np.searchsorted(vocabulary, hashes)
            known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes) if len(vocabulary) else place[:0]
            doc = np.repeat(np.arange(len(texts)), sizes[-1])[known]
            pairs, count = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
            held.append(np.bincount(pairs // max(1, len(vocabulary)), minlength=len(texts)))
            terms.append(pairs % max(1, len(vocabulary)))
            counts.append(count)
        ends = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(held))]) if held else [0], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int32())) for x in (terms, counts)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), *lists],
                                         ["doc_id", "n", "terms", "counts"])


def _share(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What part of a term's weight counts: more for frequent terms, less in long documents."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * length)


class _Best:
    """The best documents of every query so far."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.scores = [np.zeros(0, dtype=np.int64) for _ in queries]
        self.docs = [np.zeros(0, dtype=np.int64) for _ in queries]
        self.least = np.ones(len(queries), dtype=np.int64)

    def totals(self, shares: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Per row of ``shares`` (one column per term) and query in ``alive``, the sum of weighted shares."""
        terms = [self.queries[q] for q in alive]
        starts = np.cumsum([0, *map(len, terms)])[:-1]
        return np.add.reduceat((shares * self.weights)[:, np.concatenate(terms)], starts, axis=1)

    def add(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs[query], docs), np.append(self.scores[query], scores)
        order = np.lexsort((docs, -scores))[:self.k]
        self.docs[query], self.scores[query] = docs[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def _best(parts: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, order: np.ndarray,
          k: int) -> Iterator[pa.RecordBatch]:
    """The task's best documents per query; what one batch has found bounds the search in the next."""
    best = _Best(queries, weights, k)
    asked = np.array([q for q, terms in enumerate(queries) if len(terms)], dtype=np.int64)
    for part in parts:
        if part.num_rows and len(asked):
            _Tree(part, order).search(best, asked)
    found = pd.DataFrame({"item": np.repeat(np.arange(len(queries)), [len(d) for d in best.docs]),
                          "doc_id": np.concatenate(best.docs or [np.zeros(0)]), "score": np.concatenate(best.scores or [np.zeros(0)])})
    yield pa.RecordBatch.from_pandas(found, pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())]),
                                     preserve_index=False)


class _Tree:
    """Documents as paths of their terms, rarest first; a branch is a run of documents in path order.

    Branches are cut where neighbouring paths part earliest, near the middle,
    so that documents with the same rare terms stay together and the tree
    stays shallow however alike the documents are.
    """

    def __init__(self, part: pa.RecordBatch, order: np.ndarray):
        column = lambda name: part.column(name).to_numpy(zero_copy_only=False)
        sizes, terms = np.diff(part.column("terms").offsets.to_numpy()), part.column("terms").flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        by_path = np.lexsort((order[terms], np.repeat(np.arange(len(sizes)), sizes)))
        steps = order[terms[by_path]].astype(">i4")
        paths = [steps[a:a + n] for a, n in zip(starts, sizes)]
        rows = np.array(sorted(range(len(sizes)), key=lambda i: paths[i].tobytes()))
        self.shared = np.array([0, *(_shared_steps(paths[a], paths[b]) for a, b in zip(rows[:-1], rows[1:]))])
        self.terms, self.counts = terms, part.column("counts").flatten().to_numpy().astype(np.int64)
        self.starts, self.sizes, self.width = starts[rows], sizes[rows], len(order)
        self.docs, self.lengths = column("doc_id")[rows], column("length")[rows]

    def search(self, best: _Best, alive: np.ndarray) -> None:
        """Show ``best`` every document that may be among the best of a query in ``alive``."""
        self._descend(best, alive, self._branch(0, len(self.docs)))

    def _branch(self, lo: int, hi: int) -> tuple:
        """``lo, hi``, branches below, terms held, largest count of each, least length."""
        if hi - lo <= LEAF:
            below = ()
            terms, counts, _ = self._held(lo, hi)
        else:
            quarter = (hi - lo) // 4
            cut = lo + quarter + int(np.argmin(self.shared[lo + quarter:hi - quarter]))
            below = self._branch(lo, cut), self._branch(cut, hi)
            terms, counts = (np.concatenate([b[i] for b in below]) for i in (3, 4))
        by_count = np.lexsort((-counts, terms))
        held, first = np.unique(terms[by_count], return_index=True)
        return lo, hi, below, held, counts[by_count][first], self.lengths[lo:hi].min()

    def _held(self, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms and counts of a run of documents, and whose they are."""
        n = self.sizes[lo:hi]
        at = np.repeat(self.starts[lo:hi] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return self.terms[at], self.counts[at], np.repeat(np.arange(hi - lo), n)

    def _descend(self, best: _Best, alive: np.ndarray, branch: tuple) -> None:
        lo, hi, below, held, most, least_length = branch
        shares = np.zeros((1, self.width), dtype=np.int64)
        shares[0, held] = _share(most, least_length)
        alive = alive[best.totals(shares, alive)[0] >= best.least[alive]]
        if not len(alive):
            return
        for part in below:
            self._descend(best, alive, part)
        if not below:
            terms, counts, doc = self._held(lo, hi)
            shares = np.zeros((hi - lo, self.width), dtype=np.int64)
            shares[doc, terms] = _share(counts, self.lengths[lo:hi][doc])
            scores = best.totals(shares, alive)
            reached = scores >= best.least[alive]
            for q in np.flatnonzero(reached.any(axis=0)):
                own = reached[:, q]
                best.add(alive[q], self.docs[lo:hi][own], scores[own, q])


def _shared_steps(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that match each ``benchmark`` item best."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
