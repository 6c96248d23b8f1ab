"""Credentials in text: strong patterns, and weak candidates confirmed by the other parts of a credential."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored
from orderflow.llm.text_columns import document_key, text_of

#: kind: (pattern, group whose length counts, least length). A match begins at the start of its run of characters and
#: gives none back, so a long run without a match is read once. The first three are reported wherever they
#: stand; the others are parts of a credential and count only together.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "identifier": (r"""(?i:client_?id|access_?key_?id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""
                   r"""|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++@[A-Za-z0-9-]++[.][A-Za-z0-9.-]+""", 0, 3),
    "endpoint": (r"""(?<![a-z0-9+])[a-z][a-z0-9+]*+://[A-Za-z0-9._~:/?#@%&=+-]+""", 0, 8),
    "weak": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])"
             r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
STRONG = ("assign", "access", "hex")


def secret_spans(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Spans of credentials in every text of ``docs`` (``doc_id``, ``text``), in code points, end exclusive.

    Returns ``doc_id``, ``base`` (the strong patterns) and ``spans`` (these
    and the linked ones), arrays of ``start, rank, kind, end`` in that order.

    A weak candidate, a long string of mixed case and digits, is reported
    only if at most ``reach`` characters lie between it and an identifier or
    an endpoint that it is no part of; those parts are then reported with it.  This is an interval
    join: every part is filed under each scope it covers, a stretch of
    ``reach`` characters, and candidates look into theirs and the neighbours.  A scope
    holds few parts however long the document is, so the join grows with the
    text.

    Null and empty texts have no spans.  Repeated rows give equal results;
    other columns are ignored.
    """
    matches = {k: F.regexp_extract_all(text_of(), F.lit(p), F.lit(0)) for k, (p, _, _) in PATTERNS.items()}
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("doc_key"),
                        text_of().alias("text"), *[m.alias(k) for k, m in matches.items()])
    located = stored(found.select("doc_id", "doc_key", *[_located(k).alias(k) for k in PATTERNS]), "parts")

    parts = located.where(F.size("weak") > 0).dropDuplicates(["doc_key"])
    strong = F.concat(*STRONG)
    weak = parts.select("doc_key", F.explode(F.filter("weak", lambda w: ~F.exists(
        strong, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))).alias("weak"))
    scope = lambda at: F.floor(F.col(at) / reach)
    weak = weak.select("doc_key", "weak", F.explode(F.sequence(scope("weak.start") - 1, scope("weak.end") + 1)).alias("scope"))
    other = parts.select("doc_key", F.explode(F.concat("access", "identifier", "endpoint")).alias("other")).select(
        "doc_key", "other", F.explode(F.sequence(scope("other.start"), scope("other.end"))).alias("scope"))
    linked = weak.join(other, ["doc_key", "scope"]).where(
        F.greatest(F.col("weak.start") - F.col("other.end"), F.col("other.start") - F.col("weak.end")).between(0, reach))
    linked = linked.select("doc_key", F.explode(F.array("weak", "other")).alias("span")).groupBy("doc_key").agg(
        F.collect_set("span").alias("linked"))

    base = F.array_sort(strong)
    both = located.select("doc_id", "doc_key", base.alias("base")).join(linked, "doc_key", "left")
    return both.select("doc_id", "base", F.when(F.col("linked").isNull(), F.col("base")).otherwise(
        F.array_sort(F.array_union("base", "linked"))).alias("spans"))


def _located(kind: str) -> Column:
    """Spans of the matches of a kind: each begins where the text before and the matches before it end."""
    pattern, group, least = PATTERNS[kind]
    text, found = F.col("text"), F.col(kind)
    between = F.split(text, pattern)
    sizes = F.zip_with(F.transform(F.slice(between, 1, F.size(found)), F.char_length), found,
                       lambda gap, m: F.struct(gap.alias("gap"), F.char_length(m).alias("size")))
    rank = list(PATTERNS).index(kind)
    ends = _running(F.transform(sizes, lambda x: x["gap"] + x["size"]))
    spans = F.zip_with(ends, sizes, lambda end, x: F.struct(
        (end - x["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    long_enough = F.transform(value, lambda v: F.char_length(v) >= least)
    kept = F.filter(F.arrays_zip(spans.alias("span"), long_enough.alias("ok")), lambda x: x["ok"])
    return F.when(F.size(found) == 0, none).otherwise(F.transform(kept, lambda x: x["span"]))


def _running(sizes: Column, block: int = 1000) -> Column:
    """Running sums of an array.

    Appending to an array copies it, so long arrays are summed in blocks: each
    block first, then the blocks before each, then along every block.
    """
    add = lambda state, x: F.array_append(state, F.element_at(state, -1) + x)
    along = lambda xs, start: F.aggregate(xs, F.array(start), add)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block).cast("int")),
                         lambda b: F.slice(sizes, b * block + 1, F.lit(block)))
    totals = F.transform(blocks, lambda xs: F.aggregate(xs, F.lit(0), lambda state, x: state + x))
    return F.flatten(F.zip_with(blocks, F.slice(along(totals, F.lit(0)), F.lit(1), F.size(blocks)), lambda xs, start: F.slice(
        along(xs, start), F.lit(2), F.size(xs))))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in the whole ``documents`` table: counts per strong kind, and all spans."""
    spans = secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *[count(k) for k in STRONG], F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
