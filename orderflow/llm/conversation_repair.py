"""Conversations brought into turn-taking order by the cheapest edits."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored
from orderflow.session import ship_package

#: Turns are handled in blocks of about so many rows; a longer conversation spans several blocks.
BLOCK_ROWS = 200_000

#: What a repaired conversation has reached: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The user or assistant turn that may follow each of these, and what it costs to end there.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ENDING = ("", "II", "I", "")
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
ROLES = "sua"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
_NEVER = 1 << 40


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that give each conversation an optional system turn, then user and assistant in turn.

    ``conversations`` has ``conv_id, turn, role, text``; its order is by
    ``turn``, nulls first, then by role and the beginning of the text.  Keeping a turn
    costs 0 (K), making it a user or assistant turn 3 (R), deleting it 4 (D),
    inserting an empty user or assistant turn 3 (I).  Blank turns and turns
    whose role and text came before must be deleted; a turn that stops without
    a final mark costs 3 more unless deleted.  Of equally cheap edits the
    alphabetically first count.  A conversation may also end up empty.

    Returns two tables.  The report has a row per conversation: ``conv_id``,
    ``gaps`` in its turn numbers, its ``blank``, ``duplicate`` and
    ``truncated`` turns (each turn's first fault), ``illegal`` successions of
    roles, and ``cost`` and ``audit`` (letters in order) of the edits.  The
    repaired turns have ``conv_id, place, role, text``, ordered by ``place``.

    Method: a turn matters only by the first letter of its role and its fault.
    Frequent neighbours in the sequences of these symbols are replaced by one
    new symbol, again and again, across conversations.  Every symbol has one
    table of the cheapest way from each state to each other, computed once
    from its two halves; edits are spelled out only for the ways taken.
    Conversations are cut into blocks of rows, and one that spans several is
    joined by the tables of its parts, so its length does not matter.

    Null roles and texts count as empty, null ids as one conversation.
    Other columns are ignored.
    """
    ship_package(conversations.sparkSession)
    id_type = conversations.schema["conv_id"].dataType
    lines = stored(conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row_id")), "lines")
    symbols = stored(_symbols(lines), "symbols")
    placed = stored(_in_blocks(symbols), "placed")
    parts = stored(placed.join(F.broadcast(_crossings(placed)), ["conv", "block"], "left").groupBy("block").applyInPandas(
        _repaired, "conv string, block int, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, row_ids array<long>, roles array<string>"), "parts")

    conv_id = F.nullif("conv", F.lit("")).cast(id_type).alias("conv_id")
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda x: x["audit"]), "")
    gaps = symbols.groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = parts.groupBy("conv").agg(*sums, audit.alias("audit")).join(gaps, "conv").select(
        conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    turns = parts.select("conv", "block", F.posexplode(F.arrays_zip("row_ids", "roles")).alias("nth", "turn")).select(
        "conv", F.shiftleft(F.col("block").cast("long"), 32).bitwiseOR(F.col("nth")).alias("place"),
        F.col("turn.row_ids").alias("row_id"), F.nullif("turn.roles", F.lit("")).alias("new_role"))
    turns = turns.join(lines.select("row_id", "role", "text"), "row_id", "left").select(
        conv_id, "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, turns


def _symbols(lines: DataFrame) -> DataFrame:
    """A narrow row per turn: its place in the conversation, the kind of its role, its first fault."""
    space = r"\x20\x09-\x0D"
    blank = ~F.col("text").rlike(f"[^{space}]")
    truncated = ~F.col("text").rlike(rf"[.!?][{space}]*\z")
    text_fault = F.when(blank, BLANK).when(truncated, TRUNCATED).otherwise(SOUND)
    same = ["conv", "role", "text_key"]
    turns = lines.groupBy("conv", "turn", "role", F.xxhash64("text", F.length("text")).alias("text_key"), F.left("text", F.lit(20)).alias("head"), text_fault.alias("fault")).agg(
        F.count("*").alias("copies"), F.min("row_id").alias("row_id"))
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    earliest = turns.groupBy(*same).agg(F.min(when).alias("first"), F.count("*").alias("times")).where("times > 1")
    turns = turns.join(earliest.select(*same, "first"), same, "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies")))
    seen = (F.col("copy") > 1) | F.coalesce(when > F.col("first"), F.lit(False))
    kind = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.left("role", F.lit(1))), F.lit(0)) - 1, F.lit(len(ROLES)))
    kind = F.when(F.col("role") == "", len(ROLES)).otherwise(kind)
    fault = F.when(seen & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    return turns.select("conv", "turn", "role", "head", "text_key", "copy", "row_id", (kind * 4 + fault).cast("int").alias("symbol"))


def _in_blocks(symbols: DataFrame) -> DataFrame:
    """Turns in order, cut into blocks of similar size wherever the cuts fall."""
    order = ["conv", "turn", "role", "head", "text_key", "copy"]
    blocks = max(1, -(-symbols.count() // BLOCK_ROWS))
    return symbols.repartitionByRange(blocks, *order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("at"), "conv", "row_id", "symbol")


def _crossings(placed: DataFrame) -> DataFrame:
    """For conversations that span blocks, the state in which each part begins and ends.

    At most one conversation crosses each border of two blocks, so there are
    fewer than two such parts a block.
    """
    spans = placed.groupBy("conv").agg(F.min("block").alias("lo"), F.max("block").alias("hi")).where("lo < hi")
    ways = placed.join(F.broadcast(spans.select("conv")), "conv").groupBy("conv", "block").applyInPandas(
        _ways_through, "conv string, block int, cost array<long>, rank array<long>, first int, last int")
    return stored(ways.groupBy("conv").applyInPandas(
        _chained, "conv string, block int, enter int, leave int, ends boolean, crossed int"), "crossings")


def _ways_through(part: pd.DataFrame) -> pd.DataFrame:
    symbols = part.sort_values("at")["symbol"].to_numpy()
    grammar = Grammar([symbols])
    root = grammar.roots[0]
    return pd.DataFrame({"conv": part["conv"].iloc[:1], "block": part["block"].iloc[:1], "cost": [grammar.cost[root].ravel()],
                         "rank": [grammar.rank[root].ravel()], "first": symbols[:1], "last": symbols[-1:]})


def _chained(parts: pd.DataFrame) -> pd.DataFrame:
    """Choose the cheapest way through all parts of one conversation."""
    parts = parts.sort_values("block")
    tables = [tuple(np.array(parts[c].iloc[i]).reshape(1, 4, 4) for c in ("cost", "rank")) for i in range(len(parts))]
    cost, rank = tables[0]
    through = []
    for table in tables[1:]:
        cost, rank, via = combined((cost, rank), table)
        through.append(via[0])
    leave = [best_end(cost[0], rank[0])]
    for via in reversed(through):
        leave.append(int(via[START, leave[-1]]))
    leave.reverse()
    ends = pairwise(zip(parts["last"], parts["first"]))
    return parts[["conv", "block"]].assign(enter=[START, *leave[:-1]], leave=leave, ends=[False] * (len(parts) - 1) + [True],
                                           crossed=[0, *(int(is_illegal(a[0], b[1])) for a, b in ends)])


def is_illegal(before: np.ndarray | int, after: np.ndarray | int):
    """Whether turns with these symbols may not follow each other: only su, ua and au may."""
    pair = before // 4 * 4 + after // 4
    return ~np.isin(pair, [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")])


def best_end(cost: np.ndarray, rank: np.ndarray) -> int:
    """The state from which a conversation ends most cheaply, missing turns added."""
    total = cost[START] + [len(rest) * COSTS["I"] for rest in ENDING]
    return int(np.argmin(total << 4 | rank[START]))


def _repaired(rows: pd.DataFrame) -> pd.DataFrame:
    """The edits of every conversation, or part of one, in a block."""
    rows = rows.sort_values("at", ignore_index=True)
    names, symbols, row_ids = rows["conv"].to_numpy(), rows["symbol"].to_numpy(), rows["row_id"].to_numpy()
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    bounds = list(pairwise([*starts.tolist(), len(rows)]))
    kinds: dict[bytes, int] = {}
    sequence = [kinds.setdefault(symbols[a:b].tobytes(), len(kinds)) for a, b in bounds]
    grammar = Grammar([np.frombuffer(s, dtype=symbols.dtype) for s in kinds])

    at_start = rows.iloc[starts]
    enter = at_start["enter"].fillna(START).astype(int).tolist()
    leave, ends = at_start["leave"].fillna(-1).astype(int).tolist(), at_start["ends"].ne(False).tolist()
    ways = []
    for kind, i, j in zip(sequence, enter, leave):
        root = grammar.roots[kind]
        ways.append((root, i, best_end(grammar.cost[root], grammar.rank[root]) if j < 0 else j))
    edits = grammar.spelled(set(ways))

    illegal = np.append(is_illegal(symbols[:-1], symbols[1:]), False)
    illegal[np.append(starts[1:] - 1, len(rows) - 1)] = False
    count = lambda flags: np.add.reduceat(flags.astype(np.int64), starts)
    out = {"conv": names[starts], "block": rows["block"].to_numpy()[starts]}
    out |= {name: count(symbols % 4 == fault) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    out["illegal"] = count(illegal) + at_start["crossed"].fillna(0).to_numpy(dtype=np.int64)

    done: dict[tuple, tuple] = {}
    found = []
    for (a, b), kind, way, last in zip(bounds, sequence, ways, ends):
        key = (*way, last)
        if key not in done:
            audit = edits[way] + (ENDING[way[2]] if last else "")
            done[key] = audit, *_turns(audit, symbols[a:b], way[1])
        audit, places, roles = done[key]
        cost = int(grammar.cost[way[0]][way[1], way[2]]) + (COSTS["I"] * len(ENDING[way[2]]) if last else 0)
        found.append((cost, audit, np.append(row_ids[a:b], -1)[places], roles))
    return pd.DataFrame(out).assign(**dict(zip(("cost", "audit", "row_ids", "roles"), map(list, zip(*found)))))


def _turns(audit: str, symbols: np.ndarray, state: int) -> tuple[np.ndarray, list[str]]:
    """Which rows the edited conversation has (-1: a new one), and their new roles (empty: as before)."""
    places, roles, row = [], [], 0
    for edit in audit:
        if edit in "RI":
            state = FOLLOWING[state]
            roles.append("user" if state == USER else "assistant")
        elif edit == "K":
            state = SYSTEM + int(symbols[row]) // 4
            roles.append("")
        if edit != "D":
            places.append(-1 if edit == "I" else row)
        row += edit != "I"
    return np.array(places, dtype=np.int64), roles


def _single(symbol: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of one turn from each state to each other, new turns before it included."""
    kind, fault = divmod(symbol, 4)
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, added = start, ""
        for _ in range(3):
            options = [(state, "D", 0)]
            if fault < DUPLICATE:
                more = TRUNCATED_COST * (fault == TRUNCATED)
                options.append((FOLLOWING[state], "R", more))
                if kind < len(ROLES) and (state == START if kind == 0 else FOLLOWING[state] == SYSTEM + kind):
                    options.append((SYSTEM + kind, "K", more))
            for end, edit, more in options:
                way = (COSTS["I"] * len(added) + COSTS[edit] + more, added + edit)
                ways[start, end] = min(way, ways.get((start, end), (_NEVER, "")))
            state, added = FOLLOWING[state], added + "I"
    return ways


SINGLE = [_single(symbol) for symbol in range(16)]


def combined(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cheapest ways through pairs of sequences, and the states between their halves.

    Tables hold costs and the alphabetical ranks of the edits.  All edits of a
    sequence end with those of its last turn, so none is the beginning of
    another, and the ranks of the halves decide the order of the whole.
    """
    cost = np.minimum(a[0][:, :, :, None] + b[0][:, None], _NEVER)
    key = cost << 8 | a[1][:, :, :, None] << 4 | b[1][:, None]
    via = key.argmin(axis=2)
    best = key.min(axis=2)
    spelling = (best & 255).reshape(-1, 16)
    rank = (spelling[:, :, None] > spelling[:, None]).sum(axis=2).reshape(-1, 4, 4)
    return best >> 8, rank, via


class Grammar:
    """Sequences of symbols reduced to one symbol each by naming their frequent pairs.

    Each round names the pairs that are more frequent than the pairs they
    overlap, in all sequences at once.  ``roots`` has the last symbol of every
    sequence, ``cost`` and ``rank`` a table per symbol.
    """

    def __init__(self, sequences: list[np.ndarray]):
        self.halves: list[tuple[int, int]] = [(-1, -1)] * len(SINGLE)
        ways = [[single.get((i, j), (_NEVER, "")) for i in range(4) for j in range(4)] for single in SINGLE]
        self.cost = np.array([[cost for cost, _ in way] for way in ways], dtype=np.int64).reshape(-1, 4, 4)
        self.rank = np.array([[sum(other < edits for _, other in way) for _, edits in way] for way in ways],
                             dtype=np.int64).reshape(-1, 4, 4)
        self.via = np.zeros_like(self.cost)
        symbols = np.concatenate(sequences).astype(np.int64)
        owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        while len(symbols) > len(sequences):
            symbols, owner = self._round(symbols, owner)
        self.roots = symbols.tolist()

    def _round(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which, count = np.unique(symbols[inside] * len(self.halves) + symbols[inside + 1], return_inverse=True, return_counts=True)
        weight = np.zeros(len(symbols) + 1, dtype=np.int64)  # 0 where no pair begins
        weight[inside] = 1 + np.argsort(np.argsort(count, kind="stable"))[which]
        first = np.flatnonzero(np.append(True, weight[1:] != weight[:-1]))  # of runs of one repeated symbol
        size = np.diff(np.append(first, len(weight)))
        value = np.concatenate([[0], weight[first], [0]])
        heaviest = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
        chosen = np.flatnonzero(np.repeat(heaviest, size) & ((np.arange(len(weight)) - np.repeat(first, size)) % 2 == 0))

        named, which = np.unique(symbols[chosen] * len(self.halves) + symbols[chosen + 1], return_inverse=True)
        left, right = named // len(self.halves), named % len(self.halves)
        tables = combined((self.cost[left], self.rank[left]), (self.cost[right], self.rank[right]))
        symbols[chosen] = len(self.halves) + which
        self.cost, self.rank, self.via = (np.concatenate(x) for x in zip((self.cost, self.rank, self.via), tables))
        self.halves += zip(left.tolist(), right.tolist())
        return np.delete(symbols, chosen + 1), np.delete(owner, chosen + 1)

    def spelled(self, ways: set[tuple[int, int, int]]) -> dict[tuple[int, int, int], str]:
        """The edits, as letters, of ``ways`` (symbol, first state, last state); shared parts are spelled once."""
        wanted = defaultdict(set)
        for symbol, i, j in ways:
            wanted[symbol].add((i, j))
        for symbol in range(len(self.halves) - 1, len(SINGLE) - 1, -1):
            for i, j in wanted.get(symbol, ()):
                k, (left, right) = int(self.via[symbol, i, j]), self.halves[symbol]
                wanted[left].add((i, k))
                wanted[right].add((k, j))
        text: dict[tuple[int, int, int], str] = {}
        for symbol in sorted(wanted):
            for i, j in wanted[symbol]:
                if symbol < len(SINGLE):
                    text[symbol, i, j] = SINGLE[symbol][i, j][1]
                else:
                    k, (left, right) = int(self.via[symbol, i, j]), self.halves[symbol]
                    text[symbol, i, j] = text[left, i, k] + text[right, k, j]
        return text
