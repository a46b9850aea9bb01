"""Latency quantiles of any period from one small summary for each instance and hour.

A summary is a quantile sketch: it keeps real latencies, merges with others without losing
accuracy, and stays small however many requests an hour has.  Ranks are off by about 0.2%
of a period's requests, and exact up to `SKETCH_SIZE` requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 2000


def hourly_summaries(records: DataFrame) -> DataFrame:
    """(instance, hour, requests, sketch) of the records (instance, ts, latency_ms) that have a time and a latency."""
    timed = records.where("ts IS NOT NULL AND latency_ms IS NOT NULL")
    return timed.groupBy("instance", F.date_trunc("hour", "ts").alias("hour")).agg(F.count("*").alias("requests"), F.kll_sketch_agg_double("latency_ms", SKETCH_SIZE).alias("sketch"))


def store_summaries(records: DataFrame, root: str) -> None:
    """Write the hourly summaries of ``records`` and replace those stored for the same days.

    After late lines, pass all records of the days that they belong to; other days stay as they are.
    """
    daily = hourly_summaries(records).withColumn("day", F.to_date("hour"))
    daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(root)


def read_summaries(spark, root: str) -> DataFrame:
    return spark.read.schema("instance STRING, hour TIMESTAMP, requests BIGINT, sketch BINARY, day DATE").parquet(root)


def merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """(keys..., requests, p50_ms, p95_ms, p99_ms) over all summaries of a group."""
    sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    found = summaries.groupBy(*keys).agg(F.sum("requests").alias("requests"), sketch.alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}_ms") for q in (50, 95, 99)]
    return found.select(*found.columns[:-1], *quantiles)


def latencies_between(summaries: DataFrame, start, end) -> DataFrame:
    """Quantiles of each instance, and of all as '*', over the hours from ``start`` up to, but not including, ``end``."""
    inside = summaries.where((F.col("day") >= F.to_date(F.lit(start))) & (F.col("day") <= F.to_date(F.lit(end))) & (F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    return merged(_with_all(inside), "instance")


def latencies_by_period(summaries: DataFrame) -> DataFrame:
    """Quantiles of every day, week (from Monday), month and of the whole time, for each instance and for all as '*'."""
    first = summaries.agg(F.min("hour")).first()[0]
    starts = {**{p: F.date_trunc(p, "hour") for p in ("day", "week", "month")}, "all": F.lit(first).cast("timestamp")}
    periods = F.inline(F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in starts.items()]))
    return merged(_with_all(summaries).select("*", periods), "period", "period_start", "instance")


def _with_all(summaries: DataFrame) -> DataFrame:
    """Every summary once for its instance and once for all."""
    return summaries.withColumn("instance", F.explode(F.array("instance", F.lit("*"))))
