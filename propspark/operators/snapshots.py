"""Comparing scoring runs: stale keys and differing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = ["is_cold_start", "interactions", "price", "avg_rating", "popularity_score", "user_affinity_match", "recommendation_score"]
NUMERIC = {"interactions", "price", "avg_rating", "popularity_score", "user_affinity_match", "recommendation_score"}


def stale_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct pairs of ``old`` absent from ``new`` (exact match)."""
    keys = ["user_id", "product_id"]
    return old.select(*keys).distinct().join(new.select(*keys), keys, "left_anti")


def _nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def _differs(a: Column, b: Column, numeric: bool, rtol: float, atol: float) -> Column:
    """Null/NaN differ from numbers; two nulls or two NaNs agree; numbers by tolerance."""
    if not numeric:
        return ~a.eqNullSafe(b)
    a, b = a.cast("double"), b.cast("double")
    both_null = a.isNull() & b.isNull()
    both_nan = _nan(a) & _nan(b)
    one_missing = (a.isNull() | _nan(a) | b.isNull() | _nan(b)) & ~both_null & ~both_nan
    far = F.abs(a - b) > F.lit(atol) + F.lit(rtol) * F.abs(b)
    return F.when(both_null | both_nan, F.lit(False)).when(one_missing, F.lit(True)).otherwise(F.coalesce(far, F.lit(False)))


def compare_snapshots(a: DataFrame, b: DataFrame, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Pairs present in one run only, or whose features or score differ beyond tolerance."""
    keys = ["user_id", "product_id"]
    left = a.select(*keys, F.lit(True).alias("_in_a"), *[F.col(c).alias(f"a_{c}") for c in COMPARED])
    right = b.select(*keys, F.lit(True).alias("_in_b"), *[F.col(c).alias(f"b_{c}") for c in COMPARED])
    j = left.join(right, keys, "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(_differs(F.col(f"a_{c}"), F.col(f"b_{c}"), c in NUMERIC, rtol, atol), F.lit(c)) for c in COMPARED])
    )
    status = (
        F.when(F.col("_in_b").isNull(), "only_a")
        .when(F.col("_in_a").isNull(), "only_b")
        .when(F.size(differing) > 0, "differs")
    )
    empty = F.array().cast("array<string>")
    return (
        j.select(
            *keys,
            status.alias("status"),
            F.when(status == "differs", F.array_sort(differing)).otherwise(empty).alias("differing"),
            F.col("a_recommendation_score").alias("score_a"),
            F.col("b_recommendation_score").alias("score_b"),
        )
        .where(F.col("status").isNotNull())
    )
