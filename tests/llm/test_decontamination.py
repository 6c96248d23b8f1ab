"""Benchmark hits against a search of all windows."""

import random
import re

import pytest

from orderflow.llm.decontamination import contaminated_documents, drop_contaminated
from orderflow.llm.text_columns import document_key


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(text, items, n):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        size = min(n, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(w) - size + 1 if size else 0):
            if tuple(w[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(hit), sorted(found)


@pytest.mark.parametrize("n", [10, 4])
def test_hits_equal_a_full_search(spark, n):
    """Made-up items and documents of a small vocabulary, so partial matches abound."""
    rng = random.Random(4)
    word = lambda: rng.choice(["ab", "Cd", "éf", "gh", "É", "i9"])
    items = [(i, " ".join(word() for _ in range(k))) for i, k in enumerate([30, 25, 12, 10, 9, 6, 3])]
    items += [(20, None), (21, "..."), (None, "only here, without an id")]
    docs = []
    for i in range(150):
        parts = [word() for _ in range(rng.randrange(120))]
        if i % 3 == 0:
            source = words(rng.choice(items[:4])[1])
            a = rng.randrange(len(source))
            parts[5:5] = source[a:a + rng.randrange(4, 25)]
        docs.append((i, rng.choice([" ", "-", ".\n"]).join(parts), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "?!", "x"), (None, items[0][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated_documents(table, bench, n)
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in table.withColumn("doc_key", document_key()).join(found, "doc_key").collect()}
    want = {i: hits(t, items, n) for i, t, _ in docs}
    for i, (count, ids) in want.items():
        assert got.get(i, (0, []))[0] == count, i
        assert [x for x in got.get(i, (0, []))[1]] == [x for x in ids if x != "None"]
    clean = drop_contaminated(table, bench, n)
    assert {r.doc_id for r in clean.collect()} == {i for i, (count, _) in want.items() if not count}
    assert clean.columns == table.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(docs, none).count() == 0
    assert contaminated_documents(docs.limit(0), none).count() == 0
