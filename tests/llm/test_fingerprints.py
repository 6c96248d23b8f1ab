"""Fingerprints against the exact share of common shingles."""

import random

from pyspark.sql import functions as F

from orderflow.llm.fingerprints import PLACES, likeness, with_fingerprints


def shingles(text, words=5):
    w = text.lower().split()
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))}


def test_likeness_is_close_to_the_exact_share(spark):
    rng = random.Random(11)
    pairs = []
    for n in (8, 40, 300, 5000):
        for _ in range(40):
            a = [f"w{rng.randrange(10**6)}" for _ in range(n)]
            cut = rng.randint(0, n)
            pairs.append((" ".join(a), " ".join(a[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(n - cut)])))
    frame = with_fingerprints(with_fingerprints(spark.createDataFrame(pairs, "a string, b string"), text="a", name="fa"), text="b", name="fb")
    found = frame.select("a", "b", likeness(F.col("fa"), F.col("fb")).alias("likeness")).collect()
    errors = [r.likeness - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in found]
    assert abs(sum(errors) / len(errors)) < 0.02
    for n in range(0, 160, 40):
        assert sum(e * e for e in errors[n:n + 40]) ** 0.5 / 40**0.5 < (0.2 if n == 0 else 0.07)


def test_equal_and_odd_texts(spark):
    long = " ".join(f"w{i * i % 7919}" for i in range(60_000))
    texts = [None, "", " \n", "one", "ONE", "One\ttwo", "one two", "one two three four five six", long, "é É", "É É"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts * 2)], "doc_id long, text string, places string")
    found = {r.doc_id: r.fingerprint for r in with_fingerprints(docs.repartition(3)).collect()}
    assert all(len(f) == PLACES and set(f) <= set("0123456789abcdef") for f in found.values())
    assert all(found[i] == found[i + len(texts)] for i in range(len(texts)))
    assert found[0] == found[1] == found[2] and found[3] == found[4] and found[5] == found[6]
    assert len(set(found.values())) == 7
    assert with_fingerprints(docs.limit(0)).count() == 0


def test_unlike_texts_score_low(spark):
    texts = spark.range(200).select(F.concat_ws(" ", *[F.hash("id", F.lit(i)).cast("string") for i in range(30)]).alias("text"))
    other = F.lit("something else that shares no run of words with any of them")
    both = with_fingerprints(with_fingerprints(texts).withColumn("other", other), text="other", name="fb")
    row = both.select(likeness(F.col("fingerprint"), F.col("fb")).alias("x")).agg(F.avg("x"), F.max("x")).first()
    assert row[0] < 0.06 and row[1] < 0.4
