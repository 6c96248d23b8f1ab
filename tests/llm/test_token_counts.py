"""Token totals follow inserts, revisions and deletions, and a repeated batch changes nothing."""

import os

from tokenizers import Tokenizer

from orderflow.llm.token_counts import TokenTotals

SCHEMA = "doc_id long, text string, source string, lang string, deleted boolean"


def test_totals_equal_a_recount_after_every_batch(spark, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    store = TokenTotals(spark, workdir, {"v1": path})
    assert store.totals().count() == 0
    batches = [
        [(i, f"text number {i} " * i, f"s{i % 2}", "en", False) for i in range(20)] + [(90, None, None, None, False)],
        [(3, "revised", "s1", "en", False), (4, None, None, None, True), (5, "moved", "s9", "fr", None), (77, "x", "s0", "en", True)],
        [(4, "back again", "s0", "en", False), (5, None, None, None, True), (None, "no id", "s0", "en", False)],
    ]
    state = {}
    for number, rows in enumerate(batches, 1):
        changes = spark.createDataFrame(rows, SCHEMA)
        store.commit(number, changes)
        store.commit(number, changes)
        state |= {r[0]: r for r in rows}
        want = {}
        for _, text, source, lang, deleted in state.values():
            if not deleted:
                docs, tokens = want.get((source, lang), (0, 0))
                n = len(library.encode(text or "", add_special_tokens=False).ids)
                want[source, lang] = (docs + 1, tokens + n)
        assert {(r.source, r.lang): (r.documents, r.tokens) for r in store.totals().collect()} == want
    assert store.committed() == [1, 2, 3]


def test_the_last_of_several_changes_counts(spark, workdir):
    store = TokenTotals(spark, workdir, {"v1": os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")})
    big = 2**53 + 1
    rows = [(big, "a long first text", "s", "en", False, 1), (big, "short", "s", "en", False, 2), (big + 1, "gone", "s", "en", False, 1),
            (big + 1, None, "s", "en", True, 2), (big - 1, "short", "s", "en", False, None), (None, "short", "s", "en", False, None)]
    store.commit(1, spark.createDataFrame(rows, f"{SCHEMA}, sequence long").coalesce(1))
    (total,) = store.totals().collect()
    assert total.documents == 3 and total.tokens % 3 == 0
    store.commit(2, spark.createDataFrame([], SCHEMA))
    assert store.totals().collect() == [total] and store.committed() == [1, 2]
