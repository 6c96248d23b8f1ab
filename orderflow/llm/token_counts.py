"""Token totals by source, language and tokenizer version, kept current from batches of changed documents."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tokenizing import encoder
from orderflow.session import run_folder, ship_package

GROUP = ["source", "lang", "tokenizer"]
_LEDGER = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean, batch long"


class TokenTotals:
    """A store folder with the latest count of each document and signed changes of the totals.

    A batch writes its ledger rows and changes to folders of its own and is
    valid only once its number stands in the list of commits, which is
    written last.  A batch that broke off is written again from the start,
    and one that was committed changes nothing when it comes again.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizers: dict[str, str]) -> None:
        """``tokenizers``: file path by version name."""
        ship_package(spark)
        self.spark, self.folder = spark, folder
        self.files = spark.sparkContext.broadcast(
            {name: Path(path).read_text(encoding="utf-8") for name, path in tokenizers.items()})
        spark.createDataFrame([], "batch long").write.mode("append").parquet(f"{folder}/commits")

    def committed(self) -> list[int]:
        """Numbers of the committed batches."""
        rows = self.spark.read.schema("batch long").parquet(f"{self.folder}/commits").distinct().collect()
        return sorted(r["batch"] for r in rows)

    def _read(self, kind: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/{kind}/{n}" for n in self.committed()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Apply ``changes`` (``doc_id, text, source, lang`` and, optionally, ``deleted`` and ``sequence``) once.

        A known document's old count is taken off and, unless it is deleted,
        its new count added.  Of rows that repeat a ``doc_id`` in one batch
        that with the largest ``sequence`` counts; without one, that with the
        most tokens.  Null texts have no tokens; null ids are one document.
        """
        if batch in self.committed():
            return
        deleted = F.coalesce(F.col("deleted"), F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        sequence = F.col("sequence").cast("long") if "sequence" in changes.columns else F.lit(0).cast("long")
        files = self.files
        # Numbers that may be null go through pandas as text, since floating point would lose digits.
        counted = changes.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"),
                                 sequence.cast("string").alias("sequence"), F.col("source").cast("string").alias("source"),
                                 F.col("lang").cast("string").alias("lang"), deleted.alias("deleted"),
                                 F.col("text").cast("string").alias("text")).mapInPandas(
            lambda parts: _counted(parts, files.value),
            "doc_id string, sequence string, tokenizer string, source string, lang string, tokens long, deleted boolean")
        counted = counted.withColumns({c: F.col(c).cast("long") for c in ("doc_id", "sequence")})
        latest = F.max(F.struct("sequence", "tokens", "source", "lang", "deleted")).alias("new")
        own = f"{self.folder}/ledger/{batch}"
        counted.groupBy("doc_id", "tokenizer").agg(latest).select(
            "doc_id", "new.source", "new.lang", "tokenizer", "new.tokens", "new.deleted",
            F.lit(batch).cast("long").alias("batch")).write.mode("overwrite").parquet(own)
        new = self.spark.read.schema(_LEDGER).parquet(own)
        known = self._read("ledger", _LEDGER).alias("old")
        same = F.col("old.doc_id").eqNullSafe(F.col("new.doc_id")) & (F.col("old.tokenizer") == F.col("new.tokenizer"))
        old = known.join(new.select("doc_id", "tokenizer").alias("new"), same, "left_semi").groupBy(
            "doc_id", "tokenizer").agg(F.max_by(F.struct("source", "lang", "tokens", "deleted"), "batch").alias("old"))
        off = old.where("not old.deleted").select("old.source", "old.lang", "tokenizer", F.lit(-1).alias("sign"), "old.tokens")
        on = new.where("not deleted").select("source", "lang", "tokenizer", F.lit(1).alias("sign"), "tokens")
        off.unionByName(on).groupBy(*GROUP).agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")).write.mode(
            "overwrite").parquet(f"{self.folder}/changes/{batch}")
        self.spark.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("append").parquet(
            f"{self.folder}/commits")

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all committed batches."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        sums = self._read("changes", schema).groupBy(*GROUP).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0")


def _counted(parts: Iterator[pd.DataFrame], files: dict[str, str]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for name, definition in files.items():
            sizes = [len(ids) // 4 for ids in encoder(definition).encode(part["text"].tolist())]
            yield part[["doc_id", "sequence", "source", "lang", "deleted"]].assign(tokenizer=name, tokens=sizes)


def token_totals_of_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over the whole ``documents`` table.

    The table enters a new store under ``spark.checkpoint.dir`` as its first batch.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = TokenTotals(spark, run_folder(spark, "token-totals"), {"byte_bpe_50k": path})
    store.commit(1, spark.read.parquet(f"{root}/documents.parquet"))
    return store.totals()
