"""Load-test and backlog monitoring: SLO report, latency percentiles, throughput, lag trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.common import blocked_running
from orderflow.schemas import MONEY_SUM, ORDER_FAILED, ORDER_PLACED, PAYMENT_PROCESSED
from orderflow.session import checkpoint_root

DAY_US = 86_400_000_000


def exact_percentiles(df: DataFrame, group: str, value: str, qs: list[float],
                      accuracy: int = 1_000_000) -> DataFrame:
    """Exact percentiles by linear interpolation, per group, in bounded memory.

    For ``q`` the result is ``x[f] + (h - f)(x[f+1] - x[f])`` with ``h = (n - 1) q``
    over the sorted values.  A quantile sketch (rank error at most
    ``n / accuracy``) brackets ranks ``f`` and ``f + 1``; rows below the bracket
    are only counted, and the distinct values inside it -- about
    ``6 n / accuracy`` of them -- are ranked exactly.  No task ever holds a
    whole group.  Returns ``group, n`` and one column ``p<q>`` per ``q``.
    """
    from orderflow.operators.common import broadcast_if_small

    margin = 3.0 / accuracy
    probes = []
    for q in qs:
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    stats = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"),
                                  F.percentile_approx(value, probes, accuracy).alias("_b"))
    stats = broadcast_if_small(stats)
    v = F.col(value)
    rows = df.select(group, value).join(stats, group)
    # Per q: count of values below the bracket, and the bracket's distinct values with their counts.
    aggs = []
    for i in range(len(qs)):
        lo, hi = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        aggs += [F.sum(F.when(v < lo, 1).otherwise(0)).cast("long").alias(f"_below{i}"),
                 F.sum(F.when((v >= lo) & (v <= hi), 1).otherwise(0)).cast("long").alias(f"_in{i}"),
                 F.max(F.when(v < lo, v)).alias(f"_prev{i}"), F.min(F.when(v > hi, v)).alias(f"_next{i}")]
    below = rows.groupBy(group).agg(*aggs)
    tagged = rows.select(group, value, "_n", F.explode(F.array(*[
        F.when((v >= F.col("_b")[2 * i]) & (v <= F.col("_b")[2 * i + 1]), F.lit(i)) for i in range(len(qs))
    ])).alias("_q")).filter(F.col("_q").isNotNull())
    counts = tagged.groupBy(group, "_q", value).agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    w = Window.partitionBy(group, "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    qcol = F.lit(None).cast("double")
    for i, q in enumerate(qs):
        qcol = F.when(F.col("_q") == i, F.lit(q)).otherwise(qcol)
    ranked = ranked.join(below, group).withColumn("_qv", qcol)
    def per_q(prefix: str, dtype: str):
        col = F.lit(None).cast(dtype)
        for i in range(len(qs)):
            col = F.when(F.col("_q") == i, F.col(f"{prefix}{i}")).otherwise(col)
        return col

    below_q = per_q("_below", "long")
    ranked = ranked.withColumn("_in", per_q("_in", "long")).withColumn(
        "_prev", per_q("_prev", "double")).withColumn("_next", per_q("_next", "double")).withColumn("_bq", below_q)
    h = (F.col("_n") - 1) * F.col("_qv")
    f = F.floor(h).cast("long")
    start = below_q + F.col("_before")
    end = start + F.col("_c")  # this value occupies ranks [start, end)
    at_f = (f >= start) & (f < end)
    at_f1 = (F.least(f + 1, F.col("_n") - 1) >= start) & (F.least(f + 1, F.col("_n") - 1) < end)
    picked = ranked.groupBy(group, "_q").agg(
        F.first("_n").alias("_n"), F.first(h).alias("_h"), F.first("_bq").alias("_bq"), F.first("_in").alias("_in"),
        F.first("_prev").alias("_prev"), F.first("_next").alias("_next"),
        F.max(F.when(at_f, v)).alias("_xf"), F.max(F.when(at_f1, v)).alias("_xf1"))

    def at_rank(r, inside):
        # A rank just outside the bracket is the nearest value below or above it.
        return F.coalesce(inside, F.when(r < F.col("_bq"), F.col("_prev")),
                          F.when(r >= F.col("_bq") + F.col("_in"), F.col("_next")))

    fl = F.floor("_h").cast("long")
    xf = at_rank(fl, F.col("_xf"))
    xf1 = at_rank(F.least(fl + 1, F.col("_n") - 1), F.col("_xf1"))
    interp = xf + (F.col("_h") - F.floor("_h")) * (xf1 - xf)
    out = picked.groupBy(group).agg(F.first("_n").alias("n"), *[
        F.max(F.when(F.col("_q") == i, interp)).alias(f"p{i}") for i in range(len(qs))])
    return out


def slo_report(requests: DataFrame, p95_ms: float = 2000.0, max_error: float = 0.1) -> DataFrame:
    """Per scenario: requests, exact p95/p99 (linear interpolation), error rate, pass.

    Pass needs both ``p95 < p95_ms`` and ``error_rate < max_error``.
    """
    pct = exact_percentiles(requests, "scenario", "duration_ms", [0.95, 0.99])
    errors = requests.groupBy("scenario").agg(F.count(F.lit(1)).alias("requests"),
                                              F.count_if("failed").alias("_failed"))
    return errors.join(pct, "scenario").select(
        "scenario", "requests", F.col("p0").alias("p95"), F.col("p1").alias("p99"),
        (F.col("_failed") / F.col("requests")).alias("error_rate"),
    ).withColumn("pass", (F.col("p95") < p95_ms) & (F.col("error_rate") < max_error))


def latency_percentiles_approx(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p95/p99 per scenario from a bounded-memory quantile sketch.

    The rank error is at most ``n / accuracy`` (0.01% of n by default).
    """
    agg = requests.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select("scenario", "requests", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                      F.col("_p")[2].alias("p99"))


def request_throughput(requests: DataFrame) -> DataFrame:
    """Requests, failures and mean latency per scenario per whole second (UTC)."""
    t = F.unix_micros("started_at")
    second = F.timestamp_micros(t - F.pmod(t, F.lit(1_000_000)))
    return requests.groupBy("scenario", second.alias("second")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failed"),
        F.avg("duration_ms").alias("mean_ms"))


def lag_trend(events: DataFrame, every_us: int = 5_000_000, block_us: int = DAY_US) -> DataFrame:
    """Cumulative orders, outcomes, their difference and revenue at each bucket end.

    Records are aggregated to buckets first (map-side), then running sums
    go over the buckets, in blocks of a day so no task takes the whole span.
    """
    t = F.unix_micros("timestamp")
    bucket = t - F.pmod(t, F.lit(every_us))
    topic = F.col("topic")
    kinds = events.filter(topic.isin(ORDER_PLACED, PAYMENT_PROCESSED, ORDER_FAILED))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    per_bucket = kinds.groupBy(bucket.alias("_b")).agg(
        F.sum(F.when(topic == ORDER_PLACED, one).otherwise(zero)).alias("_o"),
        F.sum(F.when(topic != ORDER_PLACED, one).otherwise(zero)).alias("_p"),
        F.sum(F.when(topic == PAYMENT_PROCESSED, F.col("total_price"))).cast(MONEY_SUM).alias("_r"),
    ).withColumn("_r", F.coalesce("_r", F.lit(0).cast(MONEY_SUM)))
    # One row per bucket: bounded by the time span, not by the log.  Materialised once in the shared
    # checkpoint folder so the running sums below do not decode the log twice.
    checkpoint_root(events.sparkSession)
    per_bucket = per_bucket.checkpoint(eager=True)
    run = blocked_running(per_bucket, [], "_b", {"_o": "orders", "_p": "payments", "_r": "revenue"}, "sum",
                          block_us)
    return run.select(
        F.timestamp_micros(F.col("_b") + F.lit(every_us)).alias("bucket_end"),
        F.col("orders").cast("bigint").alias("orders"), F.col("payments").cast("bigint").alias("payments"),
        (F.col("orders") - F.col("payments")).cast("bigint").alias("lag"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"))


def peak_backlog(trend: DataFrame) -> DataFrame:
    """The largest lag and the earliest bucket end reaching it."""
    top = trend.orderBy(F.desc("lag"), F.asc("bucket_end")).limit(1)
    return top.select(F.col("lag").alias("peak_lag"), F.col("bucket_end").alias("at"), "orders", "payments")
