"""How well recommendation lists made from past events foresee later purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.functions.scoring import FIXED_MODEL, LogisticModel
from propspark.operators.features import build_features
from propspark.operators.ranking import predict_proba, top_n_per_user
from propspark.session import stored


def lists_from_past(users: DataFrame, past: DataFrame, catalog: DataFrame, n: int = 10, model: LogisticModel = FIXED_MODEL) -> DataFrame:
    """(list_name, user_id, product_id) for every one of ``users``: a list by 'model' and one by 'popularity'.

    Only ``past`` events are looked at.  Users without any get the popular products in both lists.
    """
    popular = F.broadcast(catalog.orderBy(F.desc("popularity_score"), "product_id").limit(n).select("product_id"))
    theirs = past.join(users, "user_id", "left_semi")
    best = top_n_per_user(predict_proba(build_features(theirs, catalog), model), n).select("user_id", "product_id")
    strangers = users.join(theirs.select("user_id"), "user_id", "left_anti")
    named = lambda lists, name: lists.select(F.lit(name).alias("list_name"), "user_id", "product_id")
    return named(best.union(strangers.crossJoin(popular)), "model").union(named(users.crossJoin(popular), "popularity"))


def list_quality(lists: DataFrame, bought: DataFrame) -> DataFrame:
    """Per list_name: how many of the ``bought`` (user_id, product_id) pairs the users' lists hold; ratios without a denominator are 0."""
    hit = bought.select("user_id", "product_id", F.lit(1).alias("hit"))
    per_user = lists.join(hit, ["user_id", "product_id"], "left").groupBy("list_name", "user_id").agg(F.count("*").alias("listed"), F.count("hit").alias("hits"))
    return per_user.groupBy("list_name").agg(F.sum("listed").alias("listed"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("users_with_hits"))


def backtest(past: DataFrame, later_purchases: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """One row for the 'model' and one for the 'popularity' list, over the users with a later purchase on a catalog product."""
    bought = later_purchases.select("user_id", "product_id").join(catalog.select("product_id"), "product_id", "left_semi").distinct()
    bought = stored(bought.select("user_id", "product_id"), "backtests")
    users = bought.select("user_id").distinct()
    found = list_quality(lists_from_past(users, past, catalog, n), bought)
    n_users, n_bought = bought.agg(F.count_distinct("user_id"), F.count("*")).first()
    names = past.sparkSession.createDataFrame([("model",), ("popularity",)], "list_name string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")
    return names.join(found, "list_name", "left").select(
        "list_name",
        F.lit(n_users).cast("bigint").alias("users"),
        count("listed").alias("listed"),
        F.lit(n_bought).cast("bigint").alias("bought"),
        count("hits").alias("hits"),
        ratio("hits", "listed").alias("precision"),
        ratio("hits", F.lit(n_bought)).alias("recall"),
        ratio("users_with_hits", F.lit(n_users)).alias("hit_rate"),
    )
