"""Lines that many documents repeat, returned as one keep bit per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderflow.llm.scratch import stored
from orderflow.llm.text_columns import document_key, lower_ascii, text_of

#: A line that a third of all documents hold is sorted in so many parts.
_PARTS = 64


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines of ``docs`` (``doc_id``, ``text``) to keep, as ``doc_key, n_dropped, keep``.

    A line counts by its key: white space stripped at both ends, A-Z in lower
    case.  Lines whose key has ``min_chars`` characters and stands in
    ``min_docs`` documents are dropped everywhere or, with ``keep_first``,
    everywhere but at their first occurrence by ``doc_id`` and position.
    ``keep`` holds one bit per line, 64 to a number, lowest first.  Only
    documents that lose lines have a row; ``doc_key`` is ``document_key()``.

    Method: hashes of the keys are range-partitioned and sorted by document
    and position, and one pass over each sorted run marks the first line of
    every document.  Only hashes and positions are shuffled, never text.

    Null and empty texts are one empty line.  Repeated rows (same ``doc_id``
    and text) are one document; other columns are ignored.
    """
    stripped = F.transform(F.split(lower_ascii(text_of()), "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")))
    hashes = F.transform(stripped, lambda x: F.when(F.char_length(x) >= min_chars, F.xxhash64(x)))
    lines = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("doc_key"),
        F.posexplode(hashes).alias("line", "hash")).where("hash is not null"), "lines")

    part = F.pmod("doc_key", F.lit(_PARTS))
    run = Window.partitionBy("hash", "part").orderBy("doc_id", "doc_key", "line")
    opens = ~F.lag("doc_key").over(run).eqNullSafe(F.col("doc_key"))
    firsts = lines.withColumn("part", part).repartitionByRange("hash", "part").select(
        "hash", "doc_id", "doc_key", "line", opens.alias("opens")).where("opens")
    repeated = stored(firsts.groupBy("hash").agg(
        F.count("*").alias("docs"), F.min(F.struct("doc_id", "doc_key", "line")).alias("first")).where(
        F.col("docs") >= min_docs), "repeated")

    dropped = lines.join(repeated, "hash")
    if keep_first:
        dropped = dropped.where((F.col("first.doc_key") != F.col("doc_key")) | (F.col("first.line") != F.col("line")))
    words = dropped.select("doc_key", "line").distinct().groupBy(
        "doc_key", F.floor(F.col("line") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"), F.count("*").alias("n"))
    gathered = words.groupBy("doc_key").agg(
        F.sum("n").alias("n_dropped"), F.max("word").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    keep = F.transform(F.sequence(F.lit(0), F.col("last")),
                       lambda w: F.bitwise_not(F.coalesce(F.col("bits")[w], F.lit(0).cast("long"))))
    return gathered.select("doc_key", "n_dropped", keep.alias("keep"))


def kept_text(keep: str = "keep") -> Column:
    """The lines of ``text`` whose bit in ``keep`` is set (all without a bitmap), joined by line breaks."""
    word = lambda i: F.get(keep, F.floor(i / 64).cast("int"))
    bit = lambda i: F.coalesce(F.getbit(word(i), i % 64), F.lit(1))
    lines = F.filter(F.split(text_of(), "\n"), lambda _, i: bit(i) == 1)
    return F.when(F.col(keep).isNull(), text_of()).otherwise(F.array_join(lines, "\n"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with each repeated line left only where it first occurs.

    Documents that lose every line repeat others throughout and go; those
    that had no text stay.  ``n_chars``, where present, follows the text.
    """
    bitmaps = line_bitmaps(docs, min_docs, min_chars, keep_first=True).select(
        F.col("doc_key").alias("_key"), F.col("keep").alias("_keep"))
    out = docs.join(bitmaps, document_key() == F.col("_key"), "left").withColumn("_text", kept_text("_keep"))
    out = out.where(F.col("_keep").isNull() | (F.btrim("_text", F.lit(" \t\n\x0b\f\r")) != ""))
    text = F.when(F.col("_keep").isNull(), docs["text"]).otherwise(F.col("_text"))
    size = F.when(F.col("_keep").isNull(), F.col("n_chars")).otherwise(F.char_length("_text")) \
        if "n_chars" in docs.columns else None
    values = {"text": text, "n_chars": size}
    types = dict(docs.dtypes)
    return out.select(*[values[c].cast(types[c]).alias(c) if c in values else docs[c] for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document of the whole ``documents`` table, how many stand in ten documents, and what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    joined = docs.withColumn("doc_key", document_key()).join(line_bitmaps(docs), "doc_key", "left")
    return joined.select("doc_id", F.size(F.split(text_of(), "\n")).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         F.sha2(F.encode(kept_text(), "UTF-8"), 256).alias("kept_sha256"))
