"""Near-duplicate embeddings by range search on a robust-pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import components
from orderflow.llm.scratch import discard, stored
from orderflow.session import ship_package

#: Vectors that the cluster centres are fitted on, vectors per centre, and most vectors in a graph.
SAMPLE, PER_CENTRE, BLOCK = 20_000, 500, 4000
#: Near and random neighbours considered, neighbours kept per vector, and how much closer a kept
#: neighbour must be to prune another.
CANDIDATES, RANDOM, DEGREE, ALPHA = 32, 8, 16, 1.2
#: Width of the greedy search among vectors that the searching one is linked to in the graph, and among others.
NEAR_BEAM, FAR_BEAM = 8, 24
#: Searches that would have to be this many times wider give way to comparing all of a block.
WIDEST = 8
#: A vector with more others than this in range is compared with all its block.
MANY = 64
#: The search passes through vectors this much less similar than asked for.
SLACK = 0.08
#: Vectors that get made-up near copies; vectors with at most ``FEW`` links are audited by themselves.
TRIED, FEW = 2000, 10


def linked_vectors(vectors: DataFrame, least: float = 0.9, overlap: int = 2, recall: float = 0.95) -> DataFrame:
    """Link all vectors (``vec_id``, ``embedding``) whose cosine is ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (others linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (true for that vector).

    Method: cluster centres are fitted on at most ``SAMPLE`` vectors, those
    closer together than a link are merged, and each vector joins the shards
    of its nearest centres: of ``overlap``, or of more if made-up near copies
    would share a shard too rarely.  Every shard builds a pruned neighbour
    graph, in blocks if it is large; a vector's lists from all its shards are
    united.  Each vector then searches its shards' graphs greedily from the
    medoid and its own list, and expands from everything in range until nothing
    new is; where that is more than ``MANY``, the whole block is compared.
    Links count only if the cosine in double precision confirms them.  An audit
    compares some vectors with all; below ``recall``, for vectors with few links
    or with many, shards overlap more and searches widen, in the end to all pairs
    within the shards.

    Vectors of different lengths never link, and each length has its own
    shards.  Equal vectors are one class with a count.  Tasks return counts and
    the links that join components, never all pairs.  Vectors that are null, zero
    or hold null or non-finite components link with nothing.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("embedding").cast("array<double>")
    valid = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(valid, v).alias("v")).select(
        "vec_id", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("class"), "v"), "vectors")
    classes = stored(rows.where("class is not null").groupBy("class").agg(
        F.first("v").alias("v"), F.count("*").alias("copies")), "classes")
    lengths = classes.groupBy(F.size("v").alias("length")).count().collect()
    cover = {length: _cover(classes.where(F.size("v") == length), length, total, least, overlap, recall)
             for length, total in lengths}

    wider = 1
    while True:
        found = _search(classes, cover, least, wider)
        counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
        missed = [length for length in cover if _audit(classes.where(F.size("v") == length), counts, least) < recall]
        if not missed or (wider >= WIDEST and all(len(cover[length][0]) == 1 for length in missed)):
            break
        discard(found)
        wider *= 2
        for length in missed:
            centres, width = cover[length]
            cover[length] = _shards(centres, 2 * width)
    roots = components(found.where("b is not null").select("a", "b"))
    named = rows.select("vec_id", "class").join(
        classes.select("class", "copies").join(counts, F.col("class") == F.col("a"), "left").select(
            F.col("class").alias("_class"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")),
        F.col("class") == F.col("_class"), "left")
    named = stored(named.join(roots, F.col("class") == F.col("node"), "left").select(
        "vec_id", "n_links", F.coalesce("root", "class").alias("root")), "named")
    smallest = stored(named.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("smallest")), "smallest")
    component = F.coalesce("smallest", "vec_id")
    return named.join(smallest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _cover(vectors: DataFrame, length: int, total: int, least: float, overlap: int, recall: float) -> tuple[np.ndarray, int]:
    """Centres for the vectors of one length, and how many of them each vector is filed under."""
    if total < 2 * PER_CENTRE:
        return np.ones((1, length)), 1
    sample = vectors.orderBy("class").limit(SAMPLE + TRIED).select("v").toPandas()["v"].tolist()
    x = _unit(np.array(sample, dtype=np.float64))
    fitted = x[:SAMPLE]
    centres = _centres(fitted, max(1, min(total // PER_CENTRE, len(fitted) // 8)), least)
    return _shards(centres, _width(x[-TRIED:], centres, least, overlap, recall))


def _shards(centres: np.ndarray, overlap: int) -> tuple[np.ndarray, int]:
    """One shard instead of several that would all hold every vector."""
    return (centres, overlap) if overlap < len(centres) else (np.ones((1, centres.shape[1])), 1)


def _centres(x: np.ndarray, k: int, least: float) -> np.ndarray:
    """At most ``k`` cluster centres, none within ``least`` of another: a large group of near copies has one."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]]
    for _ in range(8):
        near = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(np.bincount(near, minlength=k)[:, None] > 0, _unit(sums), centres)
    kept: list[int] = []
    for i in np.argsort(-np.bincount(near, minlength=k), kind="stable"):
        if not kept or (centres[kept] @ centres[i]).max() < least:
            kept.append(i)
    return centres[kept]


def _width(x: np.ndarray, centres: np.ndarray, least: float, overlap: int, recall: float) -> int:
    """Nearest centres needed for lone vectors to share one with a near copy, tried on copies moved as the data vary."""
    lone = (x @ x.T >= least).sum(1) == 1
    rng, q = np.random.default_rng(0), x[lone]
    aside = rng.normal(size=(len(q), len(x))) @ x
    aside = _unit(aside - np.einsum("id,id->i", aside, q)[:, None] * q)
    cosine = rng.uniform(least, 1, (len(q), 1))
    one, two = (np.argsort(-(t @ centres.T), axis=1) for t in (q, cosine * q + np.sqrt(1 - cosine ** 2) * aside))
    while len(q) and overlap < len(centres) and np.mean(
            (one[:, :overlap, None] == two[:, None, :overlap]).any((1, 2))) < recall:
        overlap *= 2
    return overlap


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _search(vectors: DataFrame, cover: dict[int, tuple[np.ndarray, int]], least: float, wider: int) -> DataFrame:
    """``a, b, n``: without ``b`` a number of links of ``a``, with it a link that joins components."""
    first = dict(zip(cover, np.cumsum([0] + [len(centres) for centres, _ in cover.values()])))
    shared = vectors.sparkSession.sparkContext.broadcast((first, cover))

    def sharded(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, cover = shared.value
        for part in parts:
            for length, rows in part.groupby(part["v"].map(len)):
                centres, overlap = cover[length]
                near = np.argsort(-(_unit(np.stack(rows["v"])) @ centres.T), axis=1, kind="stable")[:, :overlap]
                yield rows.assign(shards=list((np.sort(near, axis=1) + first[length]).astype(np.int32)))

    placed = stored(vectors.mapInPandas(sharded, "class long, v array<double>, copies long, shards array<int>"), "shards")
    members = placed.withColumn("shard", F.explode("shards"))
    blocks = F.broadcast(members.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    members = members.join(blocks, "shard").withColumn("block", F.pmod(F.hash("class"), F.col("blocks")))
    lists = members.select("class", "v", "shard", "block").groupBy("shard", "block").applyInPandas(
        _neighbours, "class long, beside array<long>")
    united = stored(lists.groupBy("class").agg(F.array_distinct(F.flatten(F.collect_list("beside"))).alias("beside")), "lists")
    sent = members.join(united, "class").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sent = sent.select("shard", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
                       "block", "class", "v", "copies", "shards", "beside")
    found = stored(sent.groupBy("shard", "lo", "hi").applyInPandas(
        lambda part: _links(part, least, wider), "a long, b long, n long"), "found")
    discard(placed, united)
    return found


def _neighbours(part: pd.DataFrame) -> pd.DataFrame:
    """A pruned list per vector: near ones first, each kept only if no kept one is much closer to it."""
    x, names = _unit(np.stack(part["v"])), part["class"].to_numpy()
    m, rng, edges = len(x), np.random.default_rng(0), []
    for at in range(0, m, 500):
        own = np.arange(at, min(at + 500, m))
        cosine = x[own] @ x.T
        near = np.argpartition(-cosine, min(CANDIDATES, m - 1), axis=1)[:, :CANDIDATES + 1]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, 1), axis=1), 1)
        options = np.hstack([near, rng.integers(0, m, (len(own), RANDOM))])
        y = x[options]
        far, between = 1 - np.take_along_axis(cosine, options, 1), 1 - y @ y.transpose(0, 2, 1)
        kept = np.zeros(options.shape, dtype=bool)
        for t, option in enumerate(options.T):
            pruned = (kept & (ALPHA * between[:, t] <= far[:, t, None])).any(1)
            kept[:, t] = ~pruned & (option != own) & (kept.sum(1) < DEGREE)
        i, slot = np.nonzero(kept)
        edges.append(np.stack([own[i], options[i, slot]]))
    a, b = np.hstack(edges)
    a, b = np.divmod(np.unique(np.concatenate([a * m + b, b * m + a])), m)
    return pd.DataFrame({"class": names, "beside": np.split(names[b], np.searchsorted(a, np.arange(1, m)))})


def _links(part: pd.DataFrame, least: float, wider: int) -> pd.DataFrame:
    """Links between blocks ``lo`` and ``hi`` of one shard, found by searching the graph of ``hi``."""
    lo, hi, shard = part["lo"].iloc[0], part["hi"].iloc[0], part["shard"].iloc[0]
    graph, asked = part[part["block"] == hi], part[part["block"] == lo]
    if graph.empty or asked.empty:
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
    x, q = _unit(np.stack(graph["v"])), _unit(np.stack(asked["v"]))
    at = graph["class"].to_numpy()
    beam = wider * (NEAR_BEAM if lo == hi else FAR_BEAM)
    pairs = (_compared(x, q, least) if wider >= WIDEST else
             _in_range(x, q, _edges(graph["beside"], at), _edges(asked["beside"], at), beam, least))

    both = graph if lo == hi else pd.concat([graph, asked])
    names, copies, shards = both["class"].to_numpy(), both["copies"].to_numpy(), np.stack(both["shards"])
    n, up, joining = np.zeros(len(both), dtype=np.int64), np.arange(len(both)), []
    for i, j in pairs:
        i = i + (len(both) - len(asked))
        i, j = i[i != j], j[i != j]
        common = np.full(len(i), np.iinfo(np.int32).max)
        for own in shards.T:
            common = np.minimum(common, np.where((own[i][:, None] == shards[j]).any(1), own[i], common))
        a, b = i[common == shard], j[common == shard]
        n += np.bincount(a, copies[b], len(n)).astype(np.int64)
        if lo != hi:
            n += np.bincount(b, copies[a], len(n)).astype(np.int64)
        joining += _joining(i, j, up)
    linked = n > 0
    a, b = np.array(joining, dtype=np.int64).reshape(-1, 2).T
    return pd.concat([pd.DataFrame({"a": names[linked], "b": None, "n": n[linked]}).astype("Int64"),
                      pd.DataFrame({"a": names[a], "b": names[b], "n": 0}).astype("Int64")])


def _compared(x: np.ndarray, q: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (query, vector) in range, for some queries at a time."""
    step = max(1, 2_000_000 // len(x))
    for at in range(0, len(q), step):
        i, j = np.nonzero(q[at:at + step] @ x.T >= least)
        yield i + at, j


def _joining(i: np.ndarray, j: np.ndarray, up: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links that join components; ``up`` holds the root of each vector and is updated."""
    out = []
    while True:
        apart = up[i] != up[j]
        i, j = i[apart], j[apart]
        if not len(i):
            return out
        one = np.full(len(up), -1)
        one[up[i]] = one[up[j]] = np.arange(len(i))
        for link in np.unique(one[one >= 0]):
            r, s = i[link], j[link]
            while up[r] != r:
                r = up[r]
            while up[s] != s:
                s = up[s]
            if r != s:
                up[r] = s
                out.append((i[link], j[link]))
        while (up[up] != up).any():
            up[:] = up[up]


def _edges(lists: pd.Series, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists as positions in ``names``, joined to one, and where each begins and ends in it."""
    ids, row = np.concatenate(lists.tolist()).astype(np.int64), np.repeat(np.arange(len(lists)), lists.map(len))
    order = np.argsort(names)
    spot = order[np.searchsorted(names, ids, sorter=order).clip(max=len(names) - 1)]
    here = names[spot] == ids
    return spot[here], np.searchsorted(row[here], np.arange(len(lists) + 1))


def _in_range(x: np.ndarray, q: np.ndarray, edges: tuple[np.ndarray, np.ndarray], known: tuple[np.ndarray, np.ndarray],
              beam: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) in range: a greedy search from the medoid and from what each query is
    ``known`` to be linked to, then expansion from all that is near."""
    every = np.arange(len(q))
    seen = np.zeros((len(q), len(x)), dtype=bool)
    best, score = np.full((len(q), beam), -1), np.full((len(q), beam), -np.inf)
    done = np.ones((len(q), beam), dtype=bool)
    medoid = int((x @ x.mean(0)).argmax())
    i, j = _unseen(every, every, known, seen)
    more = np.flatnonzero(~seen[:, medoid])
    seen[more, medoid] = True
    i, j = np.concatenate([i, more]), np.concatenate([j, np.full(len(more), medoid)])
    active, pairs = every, []
    while len(active):
        near = np.einsum("id,id->i", q[i], x[j])
        pairs.append((i, j, near))
        order = np.argsort(i, kind="stable")
        row = np.searchsorted(active, i[order])
        slot = np.arange(len(row)) - np.searchsorted(row, row)
        new = np.full((len(active), slot.max(initial=0) + 1), -1)
        value = np.full(new.shape, -np.inf)
        new[row, slot], value[row, slot] = j[order], near[order]
        ids, scores = np.hstack([best[active], new]), np.hstack([score[active], value])
        marks = np.hstack([done[active], new < 0])
        top = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        best[active], score[active], done[active] = (np.take_along_axis(t, top, 1) for t in (ids, scores, marks))
        active = active[~done[active].all(1)]
        pick = np.where(done[active], -np.inf, score[active]).argmax(1)
        done[active, pick] = True
        i, j = _unseen(active, best[active, pick], edges, seen)
    i, j, near = (np.concatenate(t) for t in zip(*pairs))
    crowded = np.bincount(i[near >= least], minlength=len(q)) > MANY
    while len(i):
        hit = (near >= least) & ~crowded[i]
        yield i[hit], j[hit]
        wide = (near >= least - SLACK) & ~crowded[i]
        i, j = _unseen(i[wide], j[wide], edges, seen)
        near = np.einsum("id,id->i", q[i], x[j])
    crowded = np.flatnonzero(crowded)
    for i, j in _compared(x, q[crowded], least):
        yield crowded[i], j


def _unseen(i: np.ndarray, j: np.ndarray, edges: tuple[np.ndarray, np.ndarray],
            seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of ``j`` that query ``i`` has not met, each once; marks them as met."""
    to, ends = edges
    parts = [np.zeros(0, dtype=np.int64)]
    for a in range(0, len(i), 50_000):
        first, size = ends[j[a:a + 50_000]], np.diff(ends)[j[a:a + 50_000]]
        other = to[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)]
        query = np.repeat(i[a:a + 50_000], size)
        new = ~seen[query, other]
        flat = np.unique(query[new] * seen.shape[1] + other[new])
        seen.ravel()[flat] = True
        parts.append(flat)
    return np.divmod(np.concatenate(parts), seen.shape[1])


def _audit(vectors: DataFrame, counts: DataFrame, least: float, sample: int = 2000) -> float:
    """The mean share of its links that a vector has found, for some vectors compared with all.

    Vectors with few links and with many are drawn and judged apart, so that
    large groups do not hide missed pairs; the lower share counts.
    """
    known = vectors.join(counts, F.col("class") == F.col("a"), "left").select("class", "v", F.coalesce("n", F.lit(0)).alias("n"))
    asked = pd.concat([known.where(group).orderBy(F.xxhash64("class")).limit(size).toPandas()
                       for group, size in ((F.col("n") <= FEW, sample), (F.col("n") > FEW, sample // 4))], ignore_index=True)
    shared = vectors.sparkSession.sparkContext.broadcast((asked["class"].to_numpy(), _unit(np.stack(asked["v"]))))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, q = shared.value
        total = np.zeros(len(names), dtype=np.int64)
        for part in parts:
            for at in range(0, len(part), 1000):
                some = part.iloc[at:at + 1000]
                near = (_unit(np.stack(some["v"])) @ q.T >= least) & (some["class"].to_numpy()[:, None] != names)
                total += some["copies"].to_numpy() @ near
        yield pd.DataFrame({"class": names, "real": total})

    real = vectors.mapInPandas(compare, "class long, real long").groupBy("class").agg(F.sum("real").alias("real")).toPandas()
    both = asked[["class", "n"]].merge(real[real["real"] > 0], on="class")
    share = (both["n"] / both["real"]).clip(upper=1).groupby(both["real"] <= FEW).mean()
    return share.min() if len(share) else 1.0


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table at a cosine of 0.9."""
    return linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
