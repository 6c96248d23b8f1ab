"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from orderflow.llm.ranked_search import search


def brute_force(docs, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                    re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc_id, Counter(t)) for doc_id, text in docs if (t := terms(text))]
    total = sum(t.total() for _, t in held)
    holders = Counter(term for _, t in held for term in t)
    out = set()
    for item_id, text in set(queries):
        scores = []
        for doc_id, own in held:
            m = 50 + 50 * own.total() * len(held) // total
            score = 0
            for term in set(terms(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * m))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        out |= {(item_id, rank, None if doc_id == math.inf else doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def invented_texts(rng, n, longest):
    """Made-up texts whose words have very different frequencies."""
    words = ["the", "of", "Über", "naïve", "x1", *(f"w{i}" for i in range(300))]
    return [rng.choice([" ", ", ", "\n"]).join(words[min(int(rng.expovariate(0.03)), len(words) - 1)]
                                              for _ in range(rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("k", [3, 50])
def test_ranks_equal_scoring_everything(spark, k):
    rng = random.Random(5)
    texts = invented_texts(rng, 400, 60) + invented_texts(rng, 3, 5000) + [None, "", "  ...  ", "THE the"]
    texts += [texts[0]] * 120 + [texts[1] + f" w{i}" for i in range(80)]
    docs = [(2**53 + 1 + i, t) for i, t in enumerate(texts)] + [(None, texts[7]), (None, None)]
    queries = [(i, t) for i, t in enumerate(invented_texts(rng, 25, 30))]
    queries += [queries[0], (90, None), (91, ""), (92, "unheardof"), (93, "the the Of"), (94, texts[0])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' as length", "1 as score")
    found = search(frame.repartition(5), spark.createDataFrame(queries, "item_id long, text string"), k).collect()
    assert {tuple(r) for r in found} == brute_force(docs, queries, k)
    assert len(found) == len({(r.item_id, r.rank) for r in found})


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert search(docs, none).columns == ["item_id", "rank", "doc_id", "score"]
    assert search(docs, none).count() == 0
    assert search(docs.limit(0), spark.createDataFrame([(1, "some words")], "item_id long, text string")).count() == 0
