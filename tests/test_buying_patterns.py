"""Products bought together, orders sent twice, and a log spread over more partitions."""

from collections import defaultdict
from orderflow.sources.topics import repartition_topics
from tests.helpers import records_df, uid

A, B, C, D = (uid(3, n) for n in (1, 2, 3, 4))


def test_spread_log_keeps_keys_together_in_order_and_offsets_without_gaps(spark):
    rows = [(topic, p, o, None if o % 7 == 3 else f"order {(o * 5 + p) % 40}", None if o % 5 == 0 else f"{{broken {o}",
             f"2025-06-01T00:{o % 60:02d}:00Z") for topic in ("order-placed", "order-placed.DLT") for p in range(3) for o in range(90)]
    log = records_df(spark, rows + rows[10:30] + rows[10:12])
    got = repartition_topics(log, partitions=4, block=16).collect()
    moved = {(r.topic, r.source_partition, r.source_offset): r for r in got}
    assert len(moved) == len(got) == len(rows)
    assert all((moved[t, p, o].key, moved[t, p, o].value) == (k, v) for t, p, o, k, v, _ in rows)
    homes, logs = defaultdict(set), defaultdict(list)
    for r in got:
        logs[r.topic, r.partition].append((r.offset, r.source_partition, r.source_offset))
        if r.key is not None:
            homes[r.key].add(r.partition)
    assert all(len(h) == 1 for h in homes.values()) and {p for _, p in logs} == {0, 1, 2, 3}
    for positions in logs.values():
        positions.sort()
        assert [o for o, _, _ in positions] == list(range(len(positions)))
        for source in range(3):
            old = [o for _, p, o in positions if p == source]
            assert old == sorted(old)
