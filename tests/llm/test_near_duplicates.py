"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from orderflow.llm.components import components
from orderflow.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force(rows, words):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)}


def invented_rows():
    """Made-up documents: copies, edited copies of edited copies, a shared passage, and odd texts."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    passage = [word() for _ in range(60)]
    rows = []
    for n in (3, 8, 40, 200, 900):
        for _ in range(6):
            words = [word() for _ in range(n)]
            rows.append(" ".join(words))
            rows.append("  ".join(words).upper())
            for _ in range(12):
                words = list(words)
                for _ in range(max(1, n // 50)):
                    words[rng.randrange(n)] = word()
                rows.append(" ".join(words))
    for _ in range(60):
        rows.append(" ".join(passage + [word() for _ in range(30)]))
    rows += [None, "", " \t\n", "a", "A", "a b", "b a", "é É", "É É"]
    rng.shuffle(rows)
    return [(2**53 + 1 + i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("words", [4, 5])
def test_groups_equal_brute_force(spark, words):
    rows = invented_rows()
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string").withColumn("class", docs_column())
    got = [r for r in near_duplicates(docs, words).collect() if r.doc_id is not None]
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(rows, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def docs_column():
    from pyspark.sql import functions as F
    return F.lit("clashes with an internal name")


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "x"), (3, text, "x"), (1, text, None), (7, None, "y"), (8, "", "y"), (None, "alone here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string")
    out = drop_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted(out.collect(), key=str) == sorted([(1, text, None), (7, None, "y"), (8, "", "y"),
                                                     (None, "alone here", "z")], key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_a_long_chain_is_one_component(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000, 9000), 400)
    links = [(a, b) for a, b in zip(nodes, nodes[1:])] + [(5, 6), (6, 6)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {n: min(nodes) for n in nodes} | {5: 5, 6: 5}
