"""Best-fit packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderflow.llm.scratch import stored
from orderflow.llm.tokenizing import encoder
from orderflow.session import ship_package

# Nulls would turn a column of ids into floating point in pandas and cost large ids their last digits, so ids travel
# without nulls, and ``unnamed`` marks those that were null.
PIECES = ("doc_id long, unnamed boolean, piece int, start long, length long, ids_crc32 long, ids binary, "
          "block int, place_in_block long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file.  A document is its ids
    and ``end_id``; only one longer than ``capacity`` is cut, and its first
    piece takes the remainder.  Returns one row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (of the little-endian
    unsigned 32-bit ids), ``sequence_id``, ``offset`` and, with ``with_ids``,
    ``ids`` (those bytes).

    Method: which pieces share a sequence depends on lengths alone, so the
    number of pieces per length (at most ``capacity`` numbers) decides the
    plan (see ``plan``), and every piece finds its place by its rank among
    pieces of its length.  Ranks come from counts per input partition, so no
    length, however common, is sorted or gathered in one task, and no text is
    shuffled.

    A null or empty text is the end token alone.  Repeated rows and null ids
    are packed like any other row; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("unnamed"),
                        F.col("text").cast("string").alias("text"))
    pieces = stored(texts.mapInPandas(lambda parts: _pieces(parts, definition.value, capacity, end_id, with_ids),
                                      PIECES), "pieces")

    blocks = stored(pieces.groupBy("length", "block").agg(F.count("*").alias("n")), "blocks")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(blocks.select(F.col("length").alias("_length"), F.col("block").alias("_block"),
                                  F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")), "starts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = plan(counts)

    ranked = pieces.join(starts, (F.col("length") == F.col("_length")) & (F.col("block") == F.col("_block"))).select(
        "doc_id", "unnamed", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []),
        (F.col("_before") + F.col("place_in_block")).alias("rank"))
    columns = ["sequence_id long", "offset long"]
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank"]
    placed = ranked.mapInPandas(lambda parts: _placed(parts, runs), ", ".join(kept + columns))
    return placed.withColumn("doc_id", F.when(~F.col("unnamed"), F.col("doc_id"))).drop("unnamed")


def plan(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, given how many there are (``counts[length]``).

    Pieces above a third of the capacity are matched greedily, the longest
    with the longest that fits beside it, so at most two share a sequence.
    Shorter ones, longest first, go where the least room that takes them is
    left.  Equal sequences are handled together.

    Returns rows ``length, first rank, first sequence, pieces per sequence,
    offset``, sorted by length and rank.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).tolist()
    room: list[list[tuple[int, tuple]]] = [[] for _ in range(capacity + 1)]
    third = capacity // 3

    def largest(limit: int) -> int:
        while limit > third and not left[limit]:
            limit -= 1
        return limit if limit > third else 0

    for size in range(capacity, third, -1):
        while left[size]:
            other = largest(min(size, capacity - size))
            if other == size and left[size] == 1:
                other = largest(size - 1)
            if not other:
                room[capacity - size].append((left[size], ((size, 1),)))
                left[size] = 0
                continue
            n = left[size] // 2 if other == size else min(left[size], left[other])
            left[size] -= n
            left[other] -= n
            room[capacity - size - other].append((n, ((size, 1), (other, 1))))

    for size in range(third, 0, -1):
        gap = size
        while left[size]:
            while gap < capacity and not room[gap]:
                gap += 1
            n, held = room[gap].pop() if room[gap] else (left[size], ())
            each = min(gap // size, left[size])
            filled = min(n, left[size] // each)
            left[size] -= filled * each
            room[gap - each * size].append((filled, (*held, (size, each))))
            if n > filled and held:
                room[gap].append((n - filled, held))

    runs, used, sequence = [], [0] * (capacity + 1), 0
    for bins in room:
        for n, held in bins:
            offset = 0
            for size, each in held:
                runs.append((size, used[size], sequence, each, offset))
                used[size] += n * each
                offset += size * each
            sequence += n
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def _placed(parts: Iterator[pd.DataFrame], runs: np.ndarray) -> Iterator[pd.DataFrame]:
    keys = runs[:, 0] << 48 | runs[:, 1]
    for part in parts:
        length, rank = part["length"].to_numpy(), part["rank"].to_numpy()
        run = runs[np.searchsorted(keys, length << 48 | rank, side="right") - 1] if len(part) else runs[:0]
        nth = rank - run[:, 1]
        yield part.drop(columns="rank").assign(sequence_id=run[:, 2] + nth // run[:, 3],
                                               offset=run[:, 4] + nth % run[:, 3] * length)


def _pieces(parts: Iterator[pd.DataFrame], definition: str, capacity: int, end_id: int,
            with_ids: bool) -> Iterator[pd.DataFrame]:
    encode = encoder(definition).encode
    end, block = np.array([end_id], dtype="<u4").tobytes(), TaskContext.get().partitionId()
    seen = [0] * (capacity + 1)
    names = [c.split()[0] for c in PIECES.split(", ")]
    for part in parts:
        rows = []
        for doc_id, unnamed, text in zip(part["doc_id"], part["unnamed"], part["text"]):
            ids = encode([text])[0] + end
            total, at, piece = len(ids) // 4, 0, 0
            while at < total:
                size = (total % capacity or capacity) if not at else capacity
                own = ids[4 * at:4 * (at + size)]
                rows.append((doc_id, unnamed, piece, at, size, zlib.crc32(own), own if with_ids else None, block, seen[size]))
                seen[size] += 1
                at, piece = at + size, piece + 1
        yield pd.DataFrame(rows, columns=names)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 1024 tokens by the byte-level BPE vocabulary.

    ``tokenizer_dir`` defaults to the folder named by ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
