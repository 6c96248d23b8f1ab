"""Benchmark passages inside training documents, found by winnowed fingerprints and extended word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored
from orderflow.llm.text_columns import document_key, lower_ascii, text_of
from orderflow.operators.common import broadcast_if_small

#: What separates words, after lower-casing: every ASCII character but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold ``window`` consecutive words of a benchmark item.

    Returns ``doc_key`` (``document_key()``), ``spans`` (merged ranges of
    words inside such windows, ``first`` and ``last`` from 0), ``n_hit``
    (words in them) and ``item_ids`` (as strings, sorted), for documents with
    a hit only.  An item (``item_id``, ``text``) shorter than ``window`` words
    counts as one window.

    Method: of every run of consecutive k-grams as long as a window, the
    smallest hash is a fingerprint.  A shared window has the same run on both
    sides, so every shared span of ``window`` words shares a fingerprint.
    Documents that share one are searched for all windows, which extends the
    hit over the whole passage.  The benchmark side is broadcast up to a
    checked number of rows and joined by shuffle beyond it.

    Null and empty texts have no words.  Repeated rows are one document;
    other columns are ignored.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words().alias("words"))
                   .where(F.size("words") > 0).select("item_id", _hashed("words").alias("words")), "items")
    size = F.least(F.size("words"), F.lit(window))
    lengths = sorted(r[0] for r in items.select(size.alias("n")).distinct().collect())
    if not lengths:
        lengths = [window]
    hashed = docs.select(document_key().alias("doc_key"), _words().alias("words")).select(
        "doc_key", _hashed("words").alias("words"))

    marks = None
    for n in lengths:
        own = _fingerprints(items.where(size == n), "item_id", n).select("length", "mark")
        marks = own if marks is None else marks.unionByName(own)
    found = None
    wanted = broadcast_if_small(stored(marks.distinct(), "marks"))
    for n in lengths:
        own = _fingerprints(hashed, "doc_key", n).join(wanted, ["length", "mark"], "left_semi").select("doc_key")
        found = own if found is None else found.unionByName(own)
    found = broadcast_if_small(stored(found.distinct(), "found"), 1_000_000)

    windows = None
    for n in lengths:
        own = items.where(size == n).select("item_id", F.lit(n).alias("length"), F.explode(_grams("words", n)).alias("gram"))
        windows = own if windows is None else windows.unionByName(own)
    windows = broadcast_if_small(stored(windows.distinct(), "windows"))
    chosen = docs.join(found, document_key() == F.col("doc_key"), "left_semi")
    chosen = chosen.select(document_key().alias("doc_key"), _words().alias("words")).select(
        "doc_key", _hashed("words").alias("words"))
    hits = None
    for n in lengths:
        own = chosen.select("doc_key", F.lit(n).alias("length"), F.posexplode(_grams("words", n)).alias("first", "gram"))
        own = own.join(windows, ["length", "gram"]).select("doc_key", "item_id", "first", (F.col("first") + n - 1).alias("last"))
        hits = own if hits is None else hits.unionByName(own)
    spans = hits.groupBy("doc_key").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("windows"),
                                        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    none = F.array().cast("array<struct<first:int,last:int>>")

    def merge(state: Column, x: Column) -> Column:
        apart = x["first"] > state["last"] + 1
        done = F.when(apart & (state["last"] >= 0), F.array_append(
            state["done"], F.struct(state["first"].alias("first"), state["last"].alias("last")))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.when(apart, x["first"]).otherwise(state["first"]).alias("first"),
                        F.greatest(state["last"], x["last"]).alias("last"))

    start = F.struct(none.alias("done"), F.lit(0).alias("first"), F.lit(-2).alias("last"))
    merged = F.aggregate("windows", start, merge, lambda s: F.array_append(
        s["done"], F.struct(s["first"].alias("first"), s["last"].alias("last"))))
    total = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return spans.select("doc_key", merged.alias("spans"), "item_ids").select(
        "doc_key", "spans", total.alias("n_hit"), "item_ids")


def _words() -> Column:
    return F.array_remove(F.split(lower_ascii(text_of()), _BETWEEN), "")


def _hashed(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _grams(words: str, n: int) -> Column:
    """Hashes of all runs of ``n`` words (given as hashes)."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(words, i + j) for j in range(1, n)]))


def _fingerprints(df: DataFrame, key: str, n: int) -> DataFrame:
    """``key, length, mark``: the smallest hash among the k-grams of every run of ``n`` words."""
    k = (n + 1) // 2
    grams = df.select(key, _grams("words", k).alias("grams"))
    starts = F.slice("grams", 1, F.greatest(F.size("grams") - (n - k), F.lit(0)))
    least = F.transform(starts, lambda x, i: F.least(x, *[F.get("grams", i + j) for j in range(1, n - k + 1)])
                        if n > k else x)
    return grams.select(key, F.lit(n).alias("length"), F.explode(F.array_distinct(least)).alias("mark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns are kept."""
    bad = contaminated_documents(docs, benchmark, window).select(F.col("doc_key").alias("_key"))
    return docs.join(bad, document_key() == F.col("_key"), "left_anti")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of each of the ``documents`` that lie in ten-word windows of ``benchmark`` items, and which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    hits = contaminated_documents(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    counted = docs.select("doc_id", document_key().alias("doc_key"),
                          F.regexp_count(text_of(), F.lit(_WORD)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(hits, "doc_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
