"""Latency summaries against exact ranks, also where requests arrive in several runs."""

import math
import os
from collections import defaultdict
from datetime import datetime, timezone

from orderflow.plans import streams
from orderflow.sources.tables import read_table


def utc(at):
    return at.astimezone(timezone.utc).replace(tzinfo=None)


def test_quantiles_stay_within_one_percent_of_their_rank(spark, data_dir, workdir):
    requests = read_table(spark, os.path.join(data_dir, "sf0.1"), "http_requests")
    for part in (requests.filter("vu % 2 = 0"), requests.filter("vu % 2 = 1")):
        part.coalesce(1).write.mode("append").parquet(f"{workdir}/http_requests.parquet")
        report = streams.latency_rollup(spark, workdir, f"{workdir}/rollup").collect()
    groups = defaultdict(list)
    for r in requests.collect():
        at = utc(r.started_at).replace(minute=0, second=0, microsecond=0)
        for grain, start in (("hour", at), ("day", at.replace(hour=0)), ("month", datetime(at.year, at.month, 1))):
            groups[r.scenario, grain, start].append((r.duration_ms, r.failed))
    assert {(r.scenario, r.grain, utc(r.period_start)) for r in report} == set(groups)
    for r in report:
        rows = groups[r.scenario, r.grain, utc(r.period_start)]
        n, latencies = len(rows), sorted(x for x, _ in rows)
        assert (r.requests, r.failed) == (n, sum(f for _, f in rows))
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert value in latencies and latencies[lo - 1] <= value <= latencies[hi - 1]
