"""The product catalog: one current row per product, validity, and the ranked fallback list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.functions.rules import valid_catalog_row

CATALOG_COLUMNS = ["product_id", "category", "price", "avg_rating", "popularity_score"]


def typed_products(raw: DataFrame) -> DataFrame:
    """Catalog columns by name with their types; text sources such as CSV are cast safely."""
    return raw.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("category").cast("string").alias("category"),
        F.col("price").try_cast("double").alias("price"),
        F.col("avg_rating").try_cast("double").alias("avg_rating"),
        F.col("popularity_score").try_cast("double").alias("popularity_score"),
        (F.col("updated_at").try_cast("timestamp") if "updated_at" in raw.columns else F.lit(None).cast("timestamp")).alias("updated_at"),
    )


def read_products(raw: DataFrame) -> DataFrame:
    """One row per non-null ``product_id``: the version with the latest ``updated_at``.

    ``versions`` counts stored rows of the id (exact repeats included) and
    ``valid`` applies the catalog rules.  NaN prices stay NaN.
    """
    latest = (
        typed_products(raw)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in CATALOG_COLUMNS[1:]]),
                F.struct(F.col("updated_at"), F.col("price"), F.col("popularity_score")),
            ).alias("row"),
            F.count(F.lit(1)).alias("versions"),
        )
    )
    return latest.select(
        "product_id",
        *[F.col("row")[c].alias(c) for c in CATALOG_COLUMNS[1:]],
        valid_catalog_row(F.col("row.price"), F.col("row.avg_rating"), F.col("row.popularity_score")).alias("valid"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def latest_catalog(raw: DataFrame) -> DataFrame:
    """Current version of every product, valid or not (five catalog columns and ``valid``)."""
    return read_products(raw).select(*CATALOG_COLUMNS, "valid")


def valid_catalog(raw: DataFrame) -> DataFrame:
    """Current versions that pass the catalog rules: the products that get scored."""
    return read_products(raw).where("valid").select(*CATALOG_COLUMNS)


def ranked_by_popularity(catalog: DataFrame, top: int | None = None) -> DataFrame:
    """One row holding the most popular products as an array, by popularity then product id.

    Array elements are structs of the catalog columns.  ``top`` keeps only the
    first products (a distributed top-k before the single collecting step), so
    the one row holds no more than the longest list any caller will cut from it.
    """
    if top is not None:
        catalog = catalog.where(F.col("popularity_score").isNotNull()).orderBy(
            F.desc("popularity_score"), F.asc("product_id")
        ).limit(max(int(top), 1))
    item = F.struct(
        (-F.col("popularity_score")).alias("neg_popularity"),
        F.col("product_id"),
        F.col("category"),
        F.col("price"),
        F.col("avg_rating"),
        F.col("popularity_score"),
    )
    return (
        catalog.where(F.col("popularity_score").isNotNull())
        .agg(F.array_sort(F.collect_list(item)).alias("ranked"))
        .select(
            F.transform(
                "ranked",
                lambda x, i: F.struct(
                    (i + 1).alias("rank"),
                    x["product_id"].alias("product_id"),
                    x["category"].alias("category"),
                    x["price"].alias("price"),
                    x["avg_rating"].alias("avg_rating"),
                    x["popularity_score"].alias("popularity_score"),
                ),
            ).alias("popular")
        )
    )
