"""Data contracts: which rows downstream jobs cannot use, and why.

Each check names the first rule a row breaks and reports counts; strict callers
turn a non-empty report into an error with one explicit action
(:func:`require_empty`), because an unused assertion column would be pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.functions.rules import (
    CATEGORIES,
    EVENT_TYPES,
    feature_rules,
    first_failure,
    non_empty,
    positive,
    within,
)
from propspark.sources.snapshots import accepted_rows, with_first_failed_rule


class ContractViolation(ValueError):
    """Raised by strict checks when some rows break a data contract."""


def require_empty(report: DataFrame, what: str) -> None:
    """Fail when ``report`` has rows; reads at most a few rows."""
    sample = report.limit(5).collect()
    if sample:
        raise ContractViolation(f"{what}: {[r.asDict() for r in sample]}")


def validate_events(events: DataFrame, products_raw: DataFrame) -> DataFrame:
    """(event_id, reason) for every distinct event that breaks a rule.

    ``events`` is one row per event_id (``read_events``).  Catalog membership is an
    exact match against the non-null product ids of the stored catalog.
    """
    ids = products_raw.where(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("known", F.lit(True))
    joined = events.join(ids, "product_id", "left")
    reason = first_failure(
        [
            ("user_id", ~non_empty(F.col("user_id"))),
            ("product_id", F.col("product_id").isNull()),
            ("unknown_product", F.col("known").isNull()),
            ("event_type", ~F.col("event_type").isin(*EVENT_TYPES)),
        ]
    )
    return joined.select("event_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_catalog(products_raw: DataFrame) -> DataFrame:
    """(product_id, reason, rows) for catalog rules broken by at least one stored row."""
    rows = products_raw.where(F.col("product_id").isNotNull())
    reasons = F.array_compact(
        F.array(
            F.when(~F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False)), F.lit("category")),
            F.when(~positive(F.col("price")), F.lit("price")),
            F.when(~within(F.col("avg_rating"), 0.0, 5.0), F.lit("avg_rating")),
            F.when(~within(F.col("popularity_score"), 0.0, 1.0), F.lit("popularity_score")),
        )
    )
    per_rule = (
        rows.select("product_id", F.explode(reasons).alias("reason"))
        .groupBy("product_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    duplicates = (
        rows.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("product_id", F.lit("duplicate_id").alias("reason"), "rows")
    )
    return per_rule.unionByName(duplicates).select("product_id", "reason", F.col("rows").cast("bigint"))


def validate_features(features: DataFrame) -> DataFrame:
    """(rule, rows): feature rows counted under the first rule they break."""
    return (
        features.select(first_failure(feature_rules()).alias("rule"))
        .where(F.col("rule").isNotNull())
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def validate_snapshot(snapshots_raw: DataFrame) -> DataFrame:
    """(run_hash, rule, rows) per accepted run and first failed snapshot rule."""
    return (
        with_first_failed_rule(accepted_rows(snapshots_raw))
        .where(F.col("failed_rule").isNotNull())
        .groupBy("run_hash", F.col("failed_rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_coverage(snapshots_raw: DataFrame, events: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Per accepted run: does it hold every event user x every catalog product exactly once?

    The three expected counts are one small aggregate that reaches the driver as
    check results; the per-run counts stay distributed.
    """
    users = events.where(non_empty(F.col("user_id"))).agg(F.count_distinct("user_id")).first()[0]
    products = products_raw.where(F.col("product_id").isNotNull()).agg(F.count_distinct("product_id")).first()[0]
    found = accepted_rows(snapshots_raw).groupBy("run_hash").agg(
        F.count_distinct("user_id").alias("found_users"),
        F.count_distinct("product_id").alias("found_products"),
        F.count(F.lit(1)).alias("found_rows"),
    )
    exp_u, exp_p, exp_r = F.lit(users).cast("bigint"), F.lit(products).cast("bigint"), F.lit(users * products).cast("bigint")
    failure = (
        F.when(F.col("found_users") != exp_u, "users")
        .when(F.col("found_products") != exp_p, "products")
        .when(F.col("found_rows") != exp_r, "rows")
    )
    return found.select(
        "run_hash",
        exp_u.alias("expected_users"),
        F.col("found_users").cast("bigint"),
        exp_p.alias("expected_products"),
        F.col("found_products").cast("bigint"),
        exp_r.alias("expected_rows"),
        F.col("found_rows").cast("bigint"),
        failure.alias("first_failure"),
        failure.isNull().alias("ok"),
    )
