"""Vector links against all pairs."""

import numpy as np
import pandas as pd

from orderflow.llm import vector_links
from orderflow.llm.vector_links import linked_vectors


def near_copies(rng, x, cosine):
    """One vector at the given cosine from each of ``x``."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    return cosine * x + np.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)


def share_found(spark, x):
    """Per vector with links, the share of them that is found."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = np.array([n for _, n in sorted((r.vec_id, r.n_links) for r in linked_vectors(table).collect())])
    assert (got <= want).all()
    return np.where(want > 0, got / np.maximum(want, 1), np.nan)


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 24))
    close = [c + rng.normal(scale=s, size=24) for c, s in zip(centres, rng.uniform(0, .6, 300)) for _ in range(4)]
    crowd = centres[0] + rng.normal(scale=.2, size=(1800, 24))
    x = np.vstack([centres, close, crowd, np.repeat(centres[5:6], 40, axis=0)]).astype(np.float32)
    rows = [(int(i) + 10, v.tolist(), 0) for i, v in zip(rng.permutation(len(x)), x)]
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [(1, None, 0), (2, [0.0] * 24, 0), (3, [float("nan")] * 24, 0), (4, [1.0, 2.0], 0), (5, [1.0, 2.0], 0), (6, [None] * 24, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, copies int")
    got = {r.vec_id: r for r in linked_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    want = near.sum(1) - 1
    found = np.array([got[r[0]].n_links for r in rows])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum()
    least = np.array([r[0] for r in rows])
    while True:
        new = np.where(near, least, len(rows) + 99).min(1)
        if (new == least).all():
            break
        least = new
    assert np.mean([got[r[0]].component_id == c for r, c in zip(rows, least)]) >= 0.99
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in (1, 2, 3, 4, 5, 6)] == [
        (0, 1, True), (0, 2, True), (0, 3, True), (1, 4, True), (1, 4, False), (0, 6, True)]


def test_a_large_group_of_near_copies_is_found_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PER_CENTRE", 15)  # as many shards as a large table has
    rng = np.random.default_rng(4)
    group = near_copies(rng, np.repeat(rng.normal(size=(1, 64)), 2000, axis=0), 0.96)
    found = share_found(spark, np.vstack([group, rng.normal(size=(4000, 64))]))
    assert found[:2000].mean() >= 0.95


def test_large_groups_do_not_hide_missed_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PER_CENTRE", 15)
    monkeypatch.setattr(vector_links, "SAMPLE", 1500)  # most pairs lie outside the sample, as in a large table
    rng = np.random.default_rng(5)
    groups = np.repeat(near_copies(rng, np.repeat(rng.normal(size=(20, 64)), 10, axis=0), 0.999), 20, axis=0)
    one = rng.normal(size=(300, 64))
    found = share_found(spark, np.vstack([groups, one, near_copies(rng, one, 0.902), rng.normal(size=(4000, 64))]))
    assert found[4000:4600].mean() >= 0.93


def test_a_stray_length_affects_only_itself(spark):
    rng = np.random.default_rng(6)
    one = rng.normal(size=(20, 8))
    x = [*one, *near_copies(rng, one, 0.97), np.ones(9), np.ones(9) + np.eye(9)[0] / 9, np.ones(3)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in linked_vectors(table).collect()}
    assert all(got[i].n_links >= 1 and got[i].component_id == got[i + 20].component_id for i in range(20))
    assert [(got[i].n_links, got[i].component_id) for i in (40, 41, 42)] == [(1, 40), (1, 40), (0, 42)]


def test_no_vectors(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_the_graph_finds_what_all_pairs_do_and_visits_few(monkeypatch):
    rng = np.random.default_rng(7)
    one = rng.normal(size=(1200, 48))
    x = vector_links._unit(np.vstack([one, near_copies(rng, one[:600], 0.91)]))
    names = rng.permutation(len(x)) * 10
    graph = vector_links._neighbours(pd.DataFrame({"class": names, "v": list(x)}))
    edges = vector_links._edges(graph["beside"], names)
    compared = []
    monkeypatch.setattr(vector_links, "_compared", lambda x, q, least: compared.append(len(q)) or iter(()))
    alone = (np.zeros(0, dtype=int), np.zeros(len(x) + 1, dtype=int))
    want = {(i, j) for i, j in zip(*np.nonzero(x @ x.T >= 0.9)) if i != j}
    for known, beam, least in ((edges, 8, 0.99), (alone, 24, 0.8), (alone, 96, 0.95)):
        found = [(i, j) for a, b in vector_links._in_range(x, x, edges, known, beam, 0.9) for i, j in zip(a, b) if i != j]
        assert len(found) == len(set(found)) and set(found) <= want and len(found) >= least * len(want)
    assert sum(compared) == 0
