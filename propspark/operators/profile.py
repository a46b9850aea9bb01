"""One-row profiles of the inputs, exact and approximate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.functions.rules import is_number, non_empty


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row."""
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def dataset_profile(events: DataFrame, products_raw: DataFrame, latest_catalog: DataFrame, latest_run: DataFrame) -> DataFrame:
    """Event and catalog sizes, categories, activity per user, price quartiles, score range.

    ``events`` is one row per event_id.
    """
    ev = events.agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_distinct(F.when(non_empty(F.col("user_id")), F.col("user_id"))).alias("event_users"),
        F.count_distinct("product_id").alias("event_products"),
    )
    per_user = (
        events.where(non_empty(F.col("user_id")))
        .groupBy("user_id")
        .count()
        .agg(
            F.min("count").alias("events_per_user_min"),
            F.avg("count").alias("events_per_user_avg"),
            F.max("count").alias("events_per_user_max"),
        )
    )
    cat = products_raw.agg(
        F.count_distinct("product_id").alias("catalog_products"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    prices = latest_catalog.where(is_number(F.col("price")) & (F.abs(F.col("price")) < F.lit(float("inf")))).agg(
        F.percentile("price", [0.25, 0.5, 0.75]).alias("_q")
    ).select(F.col("_q")[0].alias("price_q1"), F.col("_q")[1].alias("price_median"), F.col("_q")[2].alias("price_q3"))
    scores = latest_run.where(is_number(F.col("recommendation_score"))).agg(
        F.min("recommendation_score").alias("score_min"), F.max("recommendation_score").alias("score_max")
    )
    out = one_row([ev, per_user, cat, prices, scores])
    return out.select(
        F.col("event_rows").cast("bigint"),
        F.col("event_users").cast("bigint"),
        F.col("event_products").cast("bigint"),
        F.col("catalog_products").cast("bigint"),
        "categories",
        F.col("events_per_user_min").cast("bigint"),
        F.col("events_per_user_avg").cast("double"),
        F.col("events_per_user_max").cast("bigint"),
        "price_q1",
        "price_median",
        "price_q3",
        "score_min",
        "score_max",
    )


def approx_dataset_profile(raw_events: DataFrame, rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """HyperLogLog distinct counts and approximate activity quantiles of the raw events.

    ``rsd`` 0.01 keeps the 95% error band (about 2 standard deviations) near 2%, inside 5%.
    Counts per user are exact (distinct event_id); their quantiles are
    approximate with rank error 1/accuracy.
    """
    distincts = raw_events.agg(
        F.approx_count_distinct("event_id", rsd).cast("bigint").alias("event_ids_approx"),
        F.approx_count_distinct(F.when(non_empty(F.col("user_id")), F.col("user_id")), rsd).cast("bigint").alias("event_users_approx"),
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("event_products_approx"),
    )
    per_user = (
        raw_events.where(non_empty(F.col("user_id")))
        .select("event_id", "user_id")
        .dropDuplicates(["event_id"])
        .groupBy("user_id")
        .count()
        .agg(F.percentile_approx("count", [0.5, 0.99], accuracy).alias("_q"))
        .select(F.col("_q")[0].cast("bigint").alias("events_per_user_p50"), F.col("_q")[1].cast("bigint").alias("events_per_user_p99"))
    )
    return one_row([distincts, per_user])
