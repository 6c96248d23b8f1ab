"""Near-duplicate documents by bottom-k sketches of word shingles, confirmed on the full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderflow.llm.components import components
from orderflow.llm.hashing import groups, mix, shingle_sets
from orderflow.llm.scratch import discard, stored
from orderflow.operators.common import broadcast_if_small
from orderflow.session import ship_package

#: Hashes retained per document. The smallest 128 of one hash function estimate a similarity of 0.8
#: with a standard error of 0.035.
SKETCH = 128
#: Lists of up to so many classes are compared pair by pair; longer ones in blocks of about so many shingles.
SHORT_LIST = 16
BLOCK_ITEMS = 250_000


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``text_hash`` (of the text),
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links, itself included) and ``kept`` (true for that document).

    Method: documents with equal sets are one class.  Each class retains the
    smallest hashes of its shingles; inverted lists of the retained values,
    rarest first, give pairs of classes; the overlap of a pair's union sketch
    drops hopeless ones and the full sets decide.  A list first links
    everyone to one member.  Members that stay in different components are
    then compared with each other: in short lists pair by pair, in long ones
    block against block, where only links that join components leave a task.

    Null or empty texts have no shingles, link with nothing and are kept.
    Repeated rows share one class.  A null ``doc_id`` takes part in links but
    never names a component unless all its members are null.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64("text").alias("text_hash"))
    # Ids go through pandas as text: a column with nulls would become floating point and lose digits.
    sketches = stored(texts.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        lambda parts: _sketches(parts, words), "doc_id string, text_hash long, n_shingles long, class long, "
        "sketch array<long>").withColumn("doc_id", F.col("doc_id").cast("long")), "sketches")
    rows = stored(sketches.drop("sketch"), "rows")
    classes = stored(sketches.where("n_shingles > 0").groupBy("class").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.max("n_shingles").alias("n"),
        F.first("sketch").alias("sketch")), "classes")
    discard(sketches)
    lists = _inverted_lists(classes, percent)

    first = stored(lists.groupBy("value").agg(F.min("class").alias("centre")), "centres")
    pairs = lists.join(first, "value").select(F.col("centre").alias("a"), F.col("class").alias("b"))
    links = _confirmed(texts, classes, pairs, words, percent)
    roots = components(links)
    links = links.unionByName(_between_components(texts, classes, lists, roots, words, percent))
    discard(classes, lists, first)

    roots = components(links)
    named = stored(rows.select("doc_id", "text_hash", "n_shingles", "class").join(
        roots, F.col("class") == F.col("node"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "class").alias("root")), "rooted")
    smallest = stored(named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")),
                      "smallest")
    out = named.join(smallest, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Of rows repeated with the same ``doc_id`` and text one stays; documents
    without text stay.  All columns are kept.
    """
    keep = near_duplicates(docs, words, percent).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    key = F.xxhash64(F.col("text").cast("string"))
    kept = docs.join(keep, docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (key == F.col("_hash")))
    return kept.dropDuplicates(["_id", "_hash"]).select(*[kept[c] for c in docs.columns])


def _sketches(parts: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        sizes, names, sketches = [], [], []
        for _, texts in groups(part["text"].tolist()):
            for found in shingle_sets(texts, words):
                sizes.append(len(found))
                order = mix(found * np.uint64(2) + np.uint64(1))
                names.append(int(order.sum(dtype=np.uint64).astype(np.int64)) if len(found) else None)
                sketches.append(found[:SKETCH].astype(np.int64))
        yield pd.DataFrame({"doc_id": part["doc_id"], "text_hash": part["text_hash"], "n_shingles": sizes,
                            "class": pd.array(names, dtype="Int64"), "sketch": sketches})


def _inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """``value, class`` for the retained values under which a similar class must also be listed.

    Two similar sets share at least ``need`` of their retained values: exactly
    so where the sketches hold the whole sets, else within five standard
    deviations.  So, in one order of all values, they share one among the
    first ``retained - need + 1`` of each.  The order is by number of classes,
    rarest first, which keeps passages that many documents share out of the
    lists; values of a single class link nothing and are left out.
    """
    t = percent / 100
    size = F.size("sketch")
    whole = F.col("n") <= int(SKETCH * t)
    need = F.when(whole, F.ceil(size * F.lit(percent) / 100)).otherwise(
        F.floor(size * t - 5 * F.sqrt(size * t * (1 - t))))
    values = classes.select("class", (size - need + 1).alias("first"), size.alias("size"),
                            F.explode("sketch").alias("value"))
    shared = stored(values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1"), "shared")
    by_class = Window.partitionBy("class")
    ranked = values.join(shared, "value").select(
        "value", "class", "first", (F.col("size") - F.count("*").over(by_class)).alias("single"),
        F.row_number().over(by_class.orderBy("classes", "value")).alias("rank"))
    lists = stored(ranked.where("single + rank <= first").select("value", "class"), "lists")
    discard(shared)
    return lists


def _between_components(texts: DataFrame, classes: DataFrame, lists: DataFrame, roots: DataFrame, words: int,
                        percent: int) -> DataFrame:
    """Links between classes of one list that ``roots`` still has in different components."""
    rooted = stored(lists.join(roots, lists["class"] == roots["node"], "left").select(
        "value", "class", F.coalesce("root", "class").alias("root")), "rooted")
    sizes = stored(rooted.groupBy("value").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.count("*").alias("n"))
                   .where("lo < hi").select("value", "n"), "open")
    short = rooted.join(sizes.where(F.col("n") <= SHORT_LIST), "value").select("value", "class", "root")
    other = short.select("value", F.col("class").alias("b"), F.col("root").alias("other"))
    pairs = short.join(other, "value").where("root < other").select(F.col("class").alias("a"), "b")
    links = _confirmed(texts, classes, pairs, words, percent)

    long = stored(rooted.join(sizes.where(F.col("n") > SHORT_LIST), "value"), "long")
    following = Window.partitionBy("class").orderBy("value")
    beside = long.select(F.col("value").alias("a"), F.lead("value").over(following).alias("b"),
                         F.greatest("n", F.lead("n").over(following)).alias("n")).where("b is not null")
    same = components(beside.groupBy("a", "b", "n").agg(F.count("*").alias("both")).where("4 * both >= n"))
    members = stored(long.join(same.withColumnRenamed("root", "merged"), F.col("value") == F.col("node"), "left").select(
        F.coalesce("merged", "value").alias("list"), "class", "root").distinct(), "members")
    full = _sets_of(texts, classes, members.select("class").distinct(), words)
    sets = members.join(full, "class")
    blocks = stored(members.join(classes.select("class", "n"), "class").groupBy("list").agg(
        F.ceil(F.sum("n") / BLOCK_ITEMS).cast("int").alias("blocks")), "blocks")
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    sent = sets.join(blocks, "list").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = sent.select("list", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
                        "block", "class", "root", "items").groupBy("list", "lo", "hi").applyInPandas(
        lambda part: _joining_links(part, percent), "a long, b long")
    links = links.unionByName(stored(found, "joining"))
    discard(full, members, blocks, long, sizes, rooted)
    return links


def _joining_links(part: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Of the similar pairs between two blocks, or within one, those that join components not joined yet."""
    names, block = part["class"].to_numpy(), part["block"].to_numpy()
    sizes = np.array([len(x) for x in part["items"]])
    ends = np.cumsum(sizes)
    _, item, count = np.unique(np.concatenate(part["items"].tolist()), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(part)), sizes)[np.argsort(item, kind="stable")]
    first = np.cumsum(count) - count
    up = {root: root for root in part["root"].tolist()}

    def top(root: int) -> int:
        while up[root] != root:
            up[root] = root = up[up[root]]
        return root

    roots, links = part["root"].tolist(), []
    lo, hi = part["lo"].iloc[0], part["hi"].iloc[0]
    for x in np.flatnonzero(block == lo):
        own = item[ends[x] - sizes[x]:ends[x]]
        own = own[count[own] > 1]
        n = count[own]
        at = np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        both = np.bincount(holders[at], minlength=len(part))
        alike = 100 * both >= percent * (sizes[x] + sizes - both)
        for y in np.flatnonzero(alike & (block == hi)):
            a, b = top(roots[x]), top(roots[y])
            if a != b:
                up[max(a, b)] = min(a, b)
                links.append((names[x], names[y]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _confirmed(texts: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` of classes that are similar enough: by size, then union sketch, then full sets."""
    pairs = stored(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "pairs")
    side = lambda x: classes.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    t = percent / 100
    union = F.slice(F.array_sort(F.transform(F.array_union("s_a", "s_b"), _unsigned)), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.transform(F.array_intersect("s_a", "s_b"), _unsigned)))
    enough = shared >= F.size(union) * t - 5 * F.sqrt(F.size(union) * t * (1 - t))
    likely = stored(pairs.join(side("a"), "a").where("n_a > 0").join(side("b"), "b").where(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & enough).select("a", "b", "n_a", "n_b"),
        "likely")

    full = _sets_of(texts, classes, likely.select(F.explode(F.array("a", "b")).alias("class")).distinct(), words)
    side = lambda x: full.select(F.col("class").alias(x), F.col("items").alias(f"i_{x}"))
    both = F.size(F.array_intersect("i_a", "i_b"))
    confirmed = stored(likely.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"), "confirmed")
    discard(pairs, likely, full)
    return confirmed


def _sets_of(texts: DataFrame, classes: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``class, items``: the full shingle sets of the ``wanted`` classes, from one text of each."""
    named = stored(classes.select("class", F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"))
                   .join(wanted, "class"), "wanted")
    keys = broadcast_if_small(named.select("_id", "_hash").distinct(), 1_000_000)
    chosen = texts.join(keys, (texts["text_hash"] == keys["_hash"]) & texts["doc_id"].eqNullSafe(keys["_id"]),
                        "left_semi").select("text_hash", "text")
    sets = chosen.mapInPandas(lambda parts: _full_sets(parts, words), "text_hash long, items array<long>")
    full = stored(named.join(sets.dropDuplicates(["text_hash"]), F.col("_hash") == F.col("text_hash"))
                  .select("class", "items"), "sets")
    discard(named)
    return full


def _unsigned(x):
    """Order signed longs as the unsigned hashes they hold."""
    return x.bitwiseXOR(F.lit(-2**63).cast("long"))


def _full_sets(parts: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        items = [s.astype(np.int64) for _, texts in groups(part["text"].tolist()) for s in shingle_sets(texts, words)]
        yield pd.DataFrame({"text_hash": part["text_hash"], "items": items})


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: four-word shingles, similarity 0.8."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=4).select(
        "doc_id", "n_shingles", "component_id", "kept")
