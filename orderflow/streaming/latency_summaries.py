"""Hourly latency summaries that add up: days and months come from them, old requests are never read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.streaming.sinks import batch_log_writer, read_batch_log, run_until_idle

SUMMARY = "scenario string, hour timestamp, requests long, failed long, latencies binary"
#: Size of a quantile sketch. With 1000 a quantile's rank is off by 0.35 % of the requests in one of a hundred cases.
SKETCH = 1000
_HOUR_US, _DAY_US = 3_600_000_000, 86_400_000_000


def summarise(requests: DataFrame) -> DataFrame:
    """Requests, failures and a sketch of the latencies per scenario and UTC hour."""
    at = F.unix_micros("started_at")
    return requests.groupBy("scenario", F.timestamp_micros(at - F.pmod(at, F.lit(_HOUR_US))).alias("hour")).agg(
        F.count("*").alias("requests"), F.count_if("failed").alias("failed"),
        F.kll_sketch_agg_double("duration_ms", F.lit(SKETCH)).alias("latencies"))


def add_requests(requests: DataFrame, path: str) -> None:
    """Add the summaries of a stream's new requests to those stored under ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_log_writer(f"{path}/hours")(summarise(batch), batch_id)

    run_until_idle(requests, sink, f"{path}/_checkpoint", "append")


def latency_report(spark: SparkSession, path: str) -> DataFrame:
    """Requests, failures and the median, p95 and p99 latency per scenario and hour, day and month."""
    at = F.unix_micros("hour")
    day = F.date_from_unix_date(F.floor(at / _DAY_US).cast("int"))
    month = F.timestamp_micros(F.unix_date(F.trunc(day, "month")).cast("long") * _DAY_US)
    periods = {"hour": F.col("hour"), "day": F.timestamp_micros(at - F.pmod(at, F.lit(_DAY_US))), "month": month}
    period = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
                                 for grain, start in periods.items()]))
    hours = read_batch_log(spark, f"{path}/hours", spark.createDataFrame([], SUMMARY).schema)
    merged = hours.select("*", period.alias("period")).groupBy("scenario", "period.grain", "period.period_start").agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed"),
        F.kll_merge_agg_double("latencies", F.lit(SKETCH)).alias("latencies"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("latencies", F.lit(q))
    return merged.select("scenario", "grain", "period_start", "requests", "failed",
                         *[quantile(q / 100).alias(f"p{q}") for q in (50, 95, 99)])
