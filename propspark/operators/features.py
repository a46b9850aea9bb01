"""Model features from interaction history and the catalog.

Plan shape, chosen for very large event tables with hot users:

1. ``clean_events`` de-duplicates on ``event_id`` (one shuffle, unskewable key).
2. ``pair_stats`` counts events per (user, product) with map-side partial
   aggregation, so a user holding a large share of all events is reduced to at
   most one row per product before anything is shuffled.
3. ``user_profiles`` groups pair rows by user (one row per product touched,
   bounded by the catalog size) into an item list plus the top category.
4. Feature tables are the profiles crossed with the size-checked broadcast
   catalog, with interaction counts looked up in the user's own list; the users x
   products product is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.session import bounded_broadcast


def observed_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs of usable events."""
    return events.select("user_id", "product_id").distinct()


def pair_stats(events: DataFrame) -> DataFrame:
    """Per observed pair: ``interactions`` (every event weighs one) and ``purchased``.

    ``purchased`` is 1 when some event type is exactly ``purchase``.
    """
    return events.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.coalesce(F.max((F.col("event_type") == "purchase").cast("int")), F.lit(0)).alias("purchased"),
    )


def interaction_counts(events: DataFrame) -> DataFrame:
    return pair_stats(events).select("user_id", "product_id", "interactions")


def purchase_labels(events: DataFrame) -> DataFrame:
    return pair_stats(events).select("user_id", "product_id", "purchased")


def category_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events per (user, category) on catalog products with a category.

    Counts per pair are reduced first, then joined to the catalog, so
    the raw events are never joined.
    """
    cats = catalog.select("product_id", "category").where(F.col("category").isNotNull())
    return (
        interaction_counts(events)
        .join(cats, "product_id")
        .groupBy("user_id", "category")
        .agg(F.sum("interactions").cast("bigint").alias("events"))
    )


def _top_category(items: Column) -> Column:
    """Struct(neg_events, category) of the most frequent category in a user's items.

    Ties go to the smallest category in binary order; NULL when no item has a
    category.  Works on the user's own list, which holds at most one entry per
    catalog product.
    """
    with_cat = F.filter(items, lambda x: x["category"].isNotNull())
    cats = F.array_distinct(F.transform(with_cat, lambda x: x["category"]))
    totals = F.transform(
        cats,
        lambda c: F.struct(
            (-F.aggregate(
                F.filter(with_cat, lambda x: x["category"] == c),
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + x["interactions"],
            )).alias("neg_events"),
            c.alias("category"),
        ),
    )
    return F.array_min(totals)


def user_profiles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per user with events: catalog items touched, top category and its count.

    ``items`` holds (product_id, interactions, purchased, category) for the user's
    pairs on products of ``catalog``; events on other products still make the
    user known but add no item.
    """
    return profiles_from_pairs(pair_stats(events), catalog)


def profiles_from_pairs(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`user_profiles` from already counted pairs (``pair_stats`` rows)."""
    cats = catalog.select("product_id", "category").withColumn("in_catalog", F.lit(True))
    item = F.when(
        F.col("in_catalog"),
        F.struct("product_id", "interactions", "purchased", "category"),
    )
    profiles = (
        pairs.join(cats, "product_id", "left")
        .groupBy("user_id")
        .agg(F.collect_list(item).alias("items"))
    )
    top = _top_category(F.col("items"))
    return profiles.select(
        "user_id",
        "items",
        top["category"].alias("top_category"),
        (-top["neg_events"]).alias("top_events"),
    )


def top_affinity_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each user's most frequent category (ties: alphabetically first) and its event count."""
    return (
        user_profiles(events, catalog)
        .where(F.col("top_category").isNotNull())
        .select("user_id", "top_category", F.col("top_events").cast("bigint").alias("events"))
    )


def candidate_pairs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every user with history x every catalog product (the scoring universe)."""
    users = events.select("user_id").distinct()
    # The result is by definition users x products; the product side is the
    # bounded catalog, checked before it is broadcast.
    return users.crossJoin(bounded_broadcast(catalog.select("product_id")))


FEATURE_COLUMNS = [
    "user_id",
    "product_id",
    "is_cold_start",
    "interactions",
    "price",
    "avg_rating",
    "popularity_score",
    "user_affinity_match",
]


def _affinity(category: Column, top: Column) -> Column:
    """1 when the product's category equals the user's top category; NULL never matches."""
    return F.when(category == top, F.lit(1)).otherwise(F.lit(0))


def features_from_profiles(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Features of every profiled user against every catalog product; a user with null ``items`` is cold."""
    counts = F.map_from_entries(F.transform("items", lambda x: F.struct(x["product_id"], x["interactions"])))
    return (
        profiles.select("user_id", "top_category", counts.alias("counts"))
        .crossJoin(bounded_broadcast(catalog))
        .select(
            "user_id",
            "product_id",
            F.col("counts").isNull().alias("is_cold_start"),
            F.coalesce(F.try_element_at(F.col("counts"), F.col("product_id")), F.lit(0)).cast("bigint").alias("interactions"),
            "price",
            "avg_rating",
            "popularity_score",
            _affinity(F.col("category"), F.col("top_category")).alias("user_affinity_match"),
        )
    )


def build_features(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Features for every user with history x every product of ``catalog``."""
    return features_from_profiles(user_profiles(events, catalog), catalog)


def training_dataset(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Features and purchase label of observed pairs on catalog products (no negative sampling)."""
    return training_from_pairs(pair_stats(events), catalog)


def training_from_pairs(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`training_dataset` from already counted pairs (``pair_stats`` rows)."""
    attrs = catalog.select("product_id", "price", "avg_rating", "popularity_score")
    exploded = profiles_from_pairs(pairs, catalog).select(
        "user_id", "top_category", F.explode("items").alias("item")
    )
    return exploded.select(
        "user_id",
        F.col("item.product_id").alias("product_id"),
        F.col("item.interactions").cast("bigint").alias("interactions"),
        _affinity(F.col("item.category"), F.col("top_category")).alias("user_affinity_match"),
        F.col("item.purchased").cast("int").alias("purchased"),
    ).join(attrs, "product_id").select(
        "user_id",
        "product_id",
        "interactions",
        "price",
        "avg_rating",
        "popularity_score",
        "user_affinity_match",
        "purchased",
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Pairs with an event of type exactly ``add_to_cart`` and none of type exactly ``purchase``."""
    seen = [F.coalesce(F.bool_or(F.col("event_type") == kind), F.lit(False)).alias(kind) for kind in ("add_to_cart", "purchase")]
    return events.groupBy("user_id", "product_id").agg(*seen).where("add_to_cart AND NOT purchase").select("user_id", "product_id")


def features_for_pairs(listed: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Features of any listed (user_id, product_id) pairs on catalog products.

    The list only narrows the output: interactions and the top category come from all of a
    user's events and the whole catalog.  Users without events are cold.
    """
    wanted = listed.select("user_id", "product_id").distinct()
    pairs = pair_stats(events.join(wanted.select("user_id"), "user_id", "left_semi"))
    tops = profiles_from_pairs(pairs, catalog).select("user_id", "top_category", F.lit(True).alias("known"))
    joined = wanted.join(catalog, "product_id").join(pairs, ["user_id", "product_id"], "left").join(tops, "user_id", "left")
    return joined.select(
        "user_id",
        "product_id",
        F.col("known").isNull().alias("is_cold_start"),
        F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
        "price",
        "avg_rating",
        "popularity_score",
        _affinity(F.col("category"), F.col("top_category")).alias("user_affinity_match"),
    )


def features_for_users(users: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Features of chosen users, known or not, against every catalog product.

    Users without events are cold: interactions and affinity are 0 and
    ``is_cold_start`` is true.  Events of other users don't change the result, but
    it saves work to leave them out beforehand.
    """
    profiles = users.select("user_id").distinct().join(user_profiles(events, catalog), "user_id", "left")
    return features_from_profiles(profiles, catalog)


def changed_features(served: DataFrame, new_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Features that ``new_events`` change: of pairs that are new, or whose interactions or affinity differ.

    ``served`` has the features as they were, for every user x product of the same catalog, with
    recommendation_score.  That is all that is known about older events: only users with new events are
    read from it, and their new events are added to its counts.  A new event can move its user's top category
    and so change pairs that it doesn't name.  Adds ``change``, 'new' or 'changed', and ``previous_score``.
    """
    added = pair_stats(new_events).drop("purchased")
    before = served.join(added.select("user_id"), "user_id", "left_semi")
    counted = before.where("interactions > 0").select("user_id", "product_id", "interactions").unionByName(added)
    pairs = counted.groupBy("user_id", "product_id").agg(F.sum("interactions").alias("interactions"), F.lit(0).alias("purchased"))
    after = features_from_profiles(profiles_from_pairs(pairs, catalog), catalog)
    old = before.select(
        "user_id", "product_id", F.struct("interactions", F.col("user_affinity_match").cast("int")).alias("old"), F.col("recommendation_score").alias("previous_score")
    )
    change = F.when(F.col("old").isNull(), "new").when(F.col("old") != F.struct("interactions", "user_affinity_match"), "changed")
    return after.join(old, ["user_id", "product_id"], "left").withColumn("change", change).where("change IS NOT NULL").drop("old")
