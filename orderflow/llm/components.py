"""Connected components of a large link table, by contracting the graph until no link is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.scratch import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); ``root`` is the smallest node reachable.

    Each round points every node at its smallest neighbour, follows these
    pointers, and replaces the links by links between the nodes reached.
    The link table shrinks by at least half a round, so long chains take
    few rounds, and nothing is collected.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
                    .select("node", F.least("node", "up").alias("up")), "parents")
        for _ in range(2):
            near, up = up, stored(_follow(up, up, "up"), "parents")
            discard(near)
        before, labels = labels, stored(up.withColumnRenamed("up", "root") if labels is None else _follow(labels, up, "root"),
                                        "labels")
        moved = _follow(_follow(links, up, "a"), up, "b").where("a <> b")
        old, links = links, stored(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        discard(old, up, *([before] if before else []))
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels


def _follow(df: DataFrame, up: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by what it points at."""
    to = up.select(F.col("node").alias("_from"), F.col("up").alias("_to"))
    out = df.join(to, F.col(column) == F.col("_from"), "left")
    return out.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
