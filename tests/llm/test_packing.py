"""Packing: every token once and in order, no sequence overfull, and close to the fewest sequences."""

import math
import os
import random
import zlib

import numpy as np
import pytest

from orderflow.llm.packing import pack, plan
from orderflow.llm.tokenizing import Encoder


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def invented_texts(n):
    """Made-up texts: words in several scripts, marks, runs of white space, and odd ones."""
    rng = random.Random(5)
    words = ["the", "Ünïcode", "don't", "x" * 30, "42", "3.14", "日本語", "a\nb", "é", "!!", "\t", "", "½x", "’s", "👍🏽"]
    texts = [" ".join(rng.choice(words) for _ in range(int(rng.paretovariate(0.8) * 5) % 4000)) for _ in range(n)]
    return texts + [None, "", " ", "  two", "end ", "a <|endoftext|> b", "\n", "x \ny", "same", "same"]


def test_ids_equal_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer
    own, library = Encoder(open(tokenizer, encoding="utf-8").read()), Tokenizer.from_file(tokenizer)
    texts = invented_texts(300)
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("capacity", [64, 1024])
def test_pieces_restore_every_document(spark, tokenizer, capacity):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    texts = invented_texts(200)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    rows = pack(docs.repartition(5), tokenizer, capacity, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    assert len(by_doc) == len(texts)
    for i, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        want = library.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert len(pieces) == math.ceil(len(want) / capacity)
        assert all(r.length == capacity for r in pieces[1:])
    for held in by_sequence.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity


def sequences_used(counts):
    """How many sequences the plan fills; a run of pieces of one length may span several."""
    used = 0
    runs = plan(counts).tolist()
    for run, following in zip(runs, [*runs[1:], (0, 0)]):
        size, rank, first, each = run[:4]
        until = following[1] if following[0] == size else counts[size]
        used = max(used, first + math.ceil((until - rank) / each))
    return used


def test_plan_needs_few_sequences():
    rng = np.random.default_rng(1)
    for capacity in (9, 100, 1024):
        counts = np.bincount(rng.integers(1, capacity + 1, 5000), minlength=capacity + 1)
        sequences = sequences_used(counts)
        large = sum(counts[capacity // 2 + 1:])
        assert sequences <= 1.02 * max(large, math.ceil((counts * np.arange(capacity + 1)).sum() / capacity)) + 1


def test_no_documents(spark, tokenizer):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_large_ids_stay_exact_beside_null_ids_and_repeated_rows(spark, tokenizer):
    rows = [(2 ** 53 + 1, "one"), (None, "two " * 50), (-(2 ** 63), None), (2 ** 63 - 1, "four"), (7, "same"), (7, "same"), (0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = pack(docs, tokenizer, 16).collect()
    starts = [r.doc_id for r in pieces if r.piece == 0]
    assert sorted(starts, key=str) == sorted([i for i, _ in rows], key=str)
    assert sum(r.length for r in pieces if r.doc_id is None) > 50


def fewest_sequences(lengths, capacity):
    """The fewest bins for a few pieces, by trying every place for each."""
    best = len(lengths)

    def put(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + lengths[at] <= capacity:
                put(at + 1, [*bins[:i], bins[i] + lengths[at], *bins[i + 1:]])
        put(at + 1, [*bins, lengths[at]])

    put(0, [])
    return best


def test_plan_is_near_the_best_packing_of_few_pieces():
    rng, more = random.Random(3), 0
    for _ in range(150):
        capacity = rng.choice([10, 12, 17])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        extra = sequences_used(np.bincount(lengths, minlength=capacity + 1)) - fewest_sequences(lengths, capacity)
        assert 0 <= extra <= 1, lengths
        more += extra
    assert more <= 15
