"""Repeated lines against a plain recount."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm.line_dedup import drop_repeated_lines, kept_text, line_bitmaps
from orderflow.llm.text_columns import document_key

SPACE = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def invented_rows():
    """Made-up documents with lines of varying spread, one line in all of them, and odd ones."""
    rng = random.Random(2)
    lines = [f"Line {i} É{i}" for i in range(60)]
    rows = [(i, "\n".join([" everywhere\t", *(rng.choice(lines) for _ in range(rng.randrange(200)))])) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "EVERYWHERE\r"), (204, " everywhere"), (None, "everywhere\nown")]
    return [(i, t, "x") for i, t in rows]


@pytest.mark.parametrize("min_docs", [2, 10])
def test_lines_in_many_documents_are_dropped(spark, min_docs):
    rows = invented_rows()
    counts = Counter(k for _, t, _ in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = docs.withColumn("doc_key", document_key()).join(line_bitmaps(docs, min_docs), "doc_key", "left").select(
        "doc_id", F.coalesce("n_dropped", F.lit(0)), kept_text()).collect()
    want = []
    for i, t, _ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < min_docs]
        want.append((i, len(lines) - len(kept), "\n".join(kept)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_first_occurrence_stays(spark):
    rows = [(1, "a\nb\na", 5), (2, "a\nc", 3), (3, "A ", 2), (4, None, None), (3, "A ", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    out = drop_repeated_lines(docs, min_docs=3)
    assert out.schema.names == docs.schema.names
    assert sorted(out.collect()) == [(1, "a\nb", 3), (2, "c", 1), (4, None, None)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_bitmaps(docs).count() == 0 and drop_repeated_lines(docs).count() == 0
