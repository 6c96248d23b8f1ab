"""Conversation repair against trying every edit."""

import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from orderflow.llm import conversation_repair
from orderflow.llm.conversation_repair import repair


def cheapest(turns):
    """Cost, edits and resulting turns by best-first search over all edits."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        roles = "".join(r[0] for r, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        if (at, roles[-1:], len(out)) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:], len(out)))
        if len(out) < len(turns) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if text.strip() and (role, text) not in turns[:at]:
                more = 3 * (text.strip()[-1] not in ".!?")
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, (*out, (new, text))))


def invented_conversations():
    """Made-up chat turns with missing, repeated, blank and cut ones."""
    rng = random.Random(2)
    rows = []
    for conv in range(160):
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["", " \n", "Yes.", "No.", f"Line {rng.random()}.", f"Line {rng.random()}! ", f"Cut {rng.random()}"])
            rows.append((2**53 + 1 + conv, turn * rng.choice([1, 1, 2]) if turn else 0, role, text))
    unique = {(c, t): (c, t, r, x) for c, t, r, x in rows}
    return list(unique.values())


@pytest.mark.parametrize("block_rows", [7, 200_000])
def test_edits_equal_trying_all(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block_rows)
    rows = invented_conversations()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("block", F.lit("clash"))
    report, turns = repair(frame.repartition(3))
    report = {r.conv_id: r for r in report.collect()}
    fixed = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.place)):
        fixed.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(report) == 160
    for conv, got in report.items():
        own = sorted(r[1:] for r in rows if r[0] == conv)
        plain = [(role, text) for _, role, text in own]
        assert (got.cost, got.audit, fixed.get(conv, [])) == cheapest(plain), plain
        initials = "".join((role or "-")[0] for role, _ in plain)
        assert got.illegal == sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(own) - 1))
        assert got.gaps == own[-1][0] - own[0][0] + 1 - len(own)
        blank = [not text.strip() for _, text in plain]
        again = [not b and x in plain[:i] for i, (b, x) in enumerate(zip(blank, plain))]
        cut = [not b and not d and x[1].strip()[-1] not in ".!?" for b, d, x in zip(blank, again, plain)]
        assert (got.blank, got.duplicate, got.truncated) == (sum(blank), sum(again), sum(cut))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", 500)
    rows = [(1, None, "user", "Hello."), (1, 0, "assistant", "Hi."), (1, 0, "assistant", "Hi."), (None, None, None, None),
            (2, None, "user", "x" * 200_000 + "."), (2, None, "user", "x" * 200_000 + ".")]
    rows += [(3, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(2001)]
    report, turns = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found[1] == (0, 0, 1, 1, 4, "KKD")
    assert found[2] == (0, 0, 1, 1, 7, "KDI")
    assert found[None] == (0, 1, 0, 0, 4, "D")
    assert found[3] == (0, 0, 0, 0, 3, "I" + "K" * 2001)
    assert turns.where("conv_id = 3").count() == 2002


def test_no_conversations(spark):
    report, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == 0
