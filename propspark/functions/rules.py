"""Validity rules as column expressions.

Spark orders NaN above every number, so ``NaN > 0`` is true; every numeric rule
here therefore tests for NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product categories the catalog and the request filters accept.
CATEGORIES = ["beleza", "casa", "eletronicos", "esporte", "livros", "moda"]

# Event types a clean interaction event may carry.
EVENT_TYPES = ["view", "click", "add_to_cart", "purchase"]

_INF = float("inf")


def is_number(c: Column) -> Column:
    """Not null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def positive_finite(c: Column) -> Column:
    return is_number(c) & (c > 0) & (c < F.lit(_INF))


def positive(c: Column) -> Column:
    """Not null, not NaN and above zero; infinity passes."""
    return is_number(c) & (c > 0)


def within(c: Column, lo: float, hi: float) -> Column:
    return is_number(c) & (c >= lo) & (c <= hi)


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def valid_catalog_row(price: Column, avg_rating: Column, popularity: Column) -> Column:
    """Price finite and positive, rating in [0, 5], popularity in [0, 1]; none null or NaN."""
    return F.coalesce(
        positive_finite(price) & within(avg_rating, 0.0, 5.0) & within(popularity, 0.0, 1.0),
        F.lit(False),
    )


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else NULL.

    ``rules`` pairs a rule name with a condition that is true when the row breaks it.
    """
    expr = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        expr = F.when(F.coalesce(failed, F.lit(True)), F.lit(name)).otherwise(expr)
    return expr


def snapshot_rules() -> list[tuple[str, Column]]:
    """Row rules of a scored snapshot, in the order they are checked."""
    c = F.col
    match = c("user_affinity_match")
    return [
        ("user_id", ~non_empty(c("user_id"))),
        ("product_id", ~non_empty(c("product_id"))),
        ("is_cold_start", c("is_cold_start").isNull()),
        ("interactions", c("interactions").isNull() | (c("interactions") < 0)),
        ("price", ~positive(c("price"))),
        ("avg_rating", ~within(c("avg_rating"), 0.0, 5.0)),
        ("popularity_score", ~within(c("popularity_score"), 0.0, 1.0)),
        ("user_affinity_match", ~(is_number(match) & match.isin(0.0, 1.0))),
        ("recommendation_score", ~within(c("recommendation_score"), 0.0, 1.0)),
    ]


def feature_rules() -> list[tuple[str, Column]]:
    """Row rules of a model feature table, in the order they are checked."""
    c = F.col
    return [
        ("interactions", c("interactions").isNull() | (c("interactions") < 0)),
        ("price", ~positive(c("price"))),
        ("avg_rating", ~within(c("avg_rating"), 0.0, 5.0)),
        ("popularity_score", ~within(c("popularity_score"), 0.0, 1.0)),
        ("user_affinity_match", ~F.coalesce(c("user_affinity_match").isin(0, 1), F.lit(False))),
    ]
