"""The retry topic over time: its backlog, and the lag of consumers that wait out each delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.common import blocked_running, first_per_key
from orderflow.operators.payments import counted_decisions
from orderflow.session import checkpoint_root

_MINUTE_US = 60_000_000
_DAY_US = 86_400_000_000


def retry_backlog_by_minute(retries: DataFrame, decisions: DataFrame, delay_ms: int = 2000,
                            max_attempts: int = 3) -> DataFrame:
    """Retry events emitted, due and charged per UTC minute, and those due but not charged at its end.

    ``retries`` are good payment-retry events; a redelivered one counts once.
    An event with ``a`` attempts is charged by the order's charge ``a + 1``;
    one that has used up ``max_attempts`` is due at once and never charged.
    """
    events = first_per_key(retries.select("event_id", "timestamp", "partition", "offset", "order_id", "attempts",
                                          "occurred_at"), ["event_id"], ["timestamp", "partition", "offset"])
    live = F.col("attempts") < max_attempts
    events = events.select("order_id", live.alias("live"), F.when(live, F.col("attempts") + 1).alias("attempt_no"),
                           F.unix_micros("occurred_at").alias("emitted"))
    charged = counted_decisions(decisions).select("order_id", "attempt_no", F.unix_micros("decided_at").alias("charged"))
    events = events.join(charged, ["order_id", "attempt_no"], "left").withColumn(
        "due", F.col("emitted") + F.when(F.col("live"), F.lit(delay_ms * 1000)).otherwise(F.lit(0)))
    steps = [F.struct(F.lit(step).alias("step"), F.col(step).alias("at"), F.col("live").alias("live"))
             for step in ("emitted", "due", "charged")]
    moments = events.select(F.explode(F.array(*steps)).alias("m")).select("m.*").filter(F.col("at").isNotNull())
    step = F.col("step")
    change = F.when(step == "charged", -1).when((step == "due") & F.col("live"), 1).otherwise(0).cast("long")
    minutes = moments.groupBy((F.col("at") - F.pmod("at", F.lit(_MINUTE_US))).alias("_minute")).agg(
        *[F.count_if(step == s).alias(s) for s in ("emitted", "due", "charged")], F.sum(change).alias("_change"))
    checkpoint_root(retries.sparkSession)
    minutes = minutes.checkpoint()  # one row per minute; the running sum reads it twice
    return blocked_running(minutes, [], "_minute", {"_change": "backlog"}, "sum", _DAY_US).select(
        F.timestamp_micros("_minute").alias("minute"), "emitted", "due", "charged", "backlog")


def retry_consumer_lag(retries: DataFrame, delay_ms: int = 2000, max_attempts: int = 3,
                       block_records: int = 100_000) -> DataFrame:
    """When one blocking consumer per partition starts and ends each retry record, and how many wait then.

    ``retries`` are good payment-retry records, each position once.  A record
    starts when it is there and the one before it is finished; one with less
    than ``max_attempts`` takes the delay, others no time.

    With ``work`` the time of all records up to one, that one is finished at
    ``work`` plus the largest ``arrival - work before it`` so far.  Running
    sums and maxima in blocks replace a walk along the partition, however
    long it is.  All records before a started one have arrived, so those that
    wait are the arrivals up to its start less its position.
    """
    arrived = retries.select("partition", "offset", "order_id", "attempts", F.unix_micros("timestamp").alias("_at"),
                             F.when(F.col("attempts") < max_attempts, delay_ms * 1000).otherwise(0).cast("long").alias("_takes"),
                             F.lit(1).cast("long").alias("_one"))
    checkpoint_root(retries.sparkSession)
    arrived = arrived.checkpoint()
    done = blocked_running(arrived, ["partition"], "offset", {"_takes": "_work", "_one": "_place"}, "sum", block_records)
    done = done.withColumn("_ahead", F.col("_at") - F.col("_work") + F.col("_takes")).checkpoint()
    done = blocked_running(done, ["partition"], "offset", {"_ahead": "_most"}, "max", block_records).withColumn(
        "_end", F.col("_work") + F.col("_most")).withColumn("_start", F.col("_end") - F.col("_takes")).checkpoint()

    # Arrivals and starts on one time axis; arrivals at the moment of a start come before it.
    no_offset = F.lit(None).cast("long").alias("offset")
    axis = done.select("partition", no_offset, (F.col("_at") * 2).alias("_time"), "_one").unionByName(
        done.select("partition", "offset", (F.col("_start") * 2 + 1).alias("_time"), F.lit(0).cast("long").alias("_one")))
    there = blocked_running(axis, ["partition"], "_time", {"_one": "_there"}, "sum", 2 * 60 * _MINUTE_US).filter(
        F.col("offset").isNotNull()).select("partition", "offset", "_there")
    return done.join(there, ["partition", "offset"]).select(
        "partition", "offset", "order_id", "attempts", F.timestamp_micros("_start").alias("started_at"),
        F.timestamp_micros("_end").alias("finished_at"), (F.col("_there") - F.col("_place")).alias("lag"))
