"""Credential spans against plain regular expressions. Every credential here is made up for the tests."""

import random
import re
import time

from orderflow.llm.credentials import secret_spans

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text or "") if len(m[0]) >= 24]
    return sorted(found)


def test_strong_spans_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["secret=token: abcdefgh", "PassWord = 'abc12'", 'api_key":"x/y+z=1"', "AKIA" + "B7" * 8, "AKIA12", "é👍", "\n",
             "0123456789abcdef" * 2, "deadbeef", "token=token=token=", "words", "AKIAAKIA" + "Z" * 14, "passwd:", " "]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(40))), "x") for i in range(300)] + [
        (900, None, "x"), (901, "", "x"), (None, "secret: 1234567", "x"), (902, "secret: 1234567", "x"), (902, "secret: 1234567", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weak string")
    got = sorted(((r.doc_id, [tuple(s) for s in r.base]) for r in secret_spans(docs).collect()), key=str)
    assert got == sorted(((i, base_spans(t)) for i, t, _ in rows), key=str)


def test_weak_candidates_need_another_part_nearby(spark):
    weak = "q8Zr" + "Tk3vLm9X" * 3
    rows = [(1, f"see {weak} here"), (2, f"user = bob, {weak}"), (3, f"user = bob {'far away ' * 60}{weak}"),
            (4, f"https://db.example.com/x and then {weak}"), (5, f"user = bob and token = {weak}")]
    got = {r.doc_id: [s.kind for s in r.spans] for r in secret_spans(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: ["identifier", "weak"], 3: [], 4: ["endpoint", "weak"], 5: ["assign"]}


def test_nearness_is_the_gap_between_spans(spark):
    weak, long_weak = "q8Zr" + "Tk3vLm9X" * 3, "q8Zr" + "Tk3vLm9X" * 60
    url = "https://db.example.com/" + "x" * 450
    rows = [(1, f"{long_weak} user = bob"), (2, f"{url} {weak}"), (3, f"{url}{' ' * 200}{weak}"), (4, f"{url}{' ' * 201}{weak}"),
            (5, f"{long_weak}{' ' * 201}user = bob")]
    got = {r.doc_id: [s.kind for s in r.spans] for r in secret_spans(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["weak", "identifier"], 2: ["endpoint", "weak"], 3: ["endpoint", "weak"], 4: [], 5: []}


def test_no_documents(spark):
    assert secret_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_spans_equal_a_plain_search(spark):
    identifier = re.compile(r"""(?ai:client_?id|access_?key_?id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""
                            r"""|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+""")
    endpoint = re.compile(r"(?<![a-z0-9+])[a-z][a-z0-9+]*://[A-Za-z0-9._~:/?#@%&=+-]+")
    candidate = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
    mixed = lambda t: all(re.search(p, t) for p in ("[0-9]", "[A-Z]", "[a-z]"))
    rng = random.Random(8)
    weak = "q8Zr" + "Tk3vLm9X" * 3
    parts = [weak, "username=" + weak, "https://example.com/" + weak, "login: bob", "bob@example.com", "ftp://h.example/x", "AKIA" + "B7" * 8,
             "secret = " + weak, "é " * 70, "plain words", "x" * 40]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(12)))) for i in range(250)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        strong = base_spans(text)
        others = [s for s in strong if s[2] == "access"] + [(m.start(), 3, "identifier", m.end()) for m in identifier.finditer(text)] + [
            (m.start(), 4, "endpoint", m.end()) for m in endpoint.finditer(text) if len(m[0]) >= 8]
        free = [(m.start(), 5, "weak", m.end()) for m in candidate.finditer(text) if mixed(m[0]) and not any(
            s[0] < m.end() and m.start() < s[3] for s in strong)]
        linked = {s for w in free for o in others if 0 <= max(w[0] - o[3], o[0] - w[3]) <= 200 for s in (w, o)}
        assert got[i] == sorted(linked | set(strong)), text


def test_long_runs_and_many_matches_are_quick(spark):
    texts = ["z" * 1_000_000, "aB3" * 400_000, "x." * 500_000, "password: abcdef1 " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    secret_spans(docs.limit(1)).collect()
    begun = time.monotonic()
    found = {r.doc_id: len(r.base) for r in secret_spans(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 30_000}
    assert time.monotonic() - begun < 60
