"""Interaction events: load by column name, drop redelivered copies, flag unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.functions.rules import non_empty

EVENT_COLUMNS = ["event_id", "user_id", "product_id", "event_type", "event_ts"]


def usable(user_id="user_id", product_id="product_id"):
    """An event joins features only with a non-empty user and a product id."""
    return non_empty(F.col(user_id)) & F.col(product_id).isNotNull()


def read_events(raw: DataFrame) -> DataFrame:
    """One typed row per ``event_id`` with an ``ok`` flag; rows that fail are kept.

    Columns are addressed by name.  Redelivered copies are identical in every
    column, so keeping one row per ``event_id`` is exact.  The de-duplication
    shuffles on ``event_id``, a key that cannot be skewed (at most a few copies).
    """
    typed = raw.select(
        F.col("event_id").try_cast("bigint").alias("event_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("event_ts").try_cast("timestamp").alias("event_ts"),
    )
    return typed.dropDuplicates(["event_id"]).withColumn("ok", F.coalesce(usable(), F.lit(False)))


def clean_events(raw: DataFrame) -> DataFrame:
    """Distinct events usable for features: ``event_id, user_id, product_id, event_type``.

    The usability filter runs before the de-duplication so it is pushed into the
    Parquet scan; copies are identical, so the order does not change the result.
    """
    return (
        raw.select("event_id", "user_id", "product_id", "event_type")
        .where(usable())
        .dropDuplicates(["event_id"])
    )


def purchases(raw: DataFrame) -> DataFrame:
    """Distinct events (event_id, user_id, product_id, event_ts) of type exactly ``purchase`` with a user and a product."""
    return raw.where(usable() & (F.col("event_type") == "purchase")).select("event_id", "user_id", "product_id", "event_ts").dropDuplicates(["event_id"])


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """One row: stored rows, distinct events and redelivered copies."""
    return raw.agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("event_id").alias("events"),
    ).withColumn("duplicate_deliveries", F.col("stored_rows") - F.col("events"))
