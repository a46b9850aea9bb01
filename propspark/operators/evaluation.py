"""Quality of stored scores against observed purchases, and of a model on hold-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.functions.rules import is_number
from propspark.functions.stats import prefix_sums


def binarize(score: Column, threshold: float = 0.5) -> Column:
    """1 when strictly above the threshold, 0 otherwise, NULL for NULL or NaN scores."""
    return F.when(is_number(score), (score > F.lit(threshold)).cast("int"))


def binarize_scores(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    return rows.withColumn("predicted_purchase", binarize(F.col("recommendation_score"), threshold))


def evaluation_frame(scored: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scored pairs that were observed, with actual and predicted purchase.

    ``labels`` is (user_id, product_id, purchased) of observed pairs.
    """
    return scored.join(labels, ["user_id", "product_id"]).select(
        *[c for c in scored.columns if c not in ("user_id", "product_id")],
        "user_id",
        "product_id",
        F.col("purchased").cast("int").alias("actual_purchase"),
        binarize(F.col("recommendation_score"), threshold).alias("predicted_purchase"),
    )


def confusion(evaluation: DataFrame, keys=("run_hash",)) -> DataFrame:
    """tp, fp, fn, tn, precision and recall per key; a ratio with a zero denominator is 0."""
    ev = evaluation.where(F.col("predicted_purchase").isNotNull())
    a, p = F.col("actual_purchase") == 1, F.col("predicted_purchase") == 1
    counts = ev.groupBy(*keys).agg(
        F.count_if(a & p).alias("tp"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(~a & ~p).alias("tn"),
    )
    return counts.select(
        *keys,
        "tp",
        "fp",
        "fn",
        "tn",
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).cast("double").alias("recall"),
    )


def accuracy(scored: DataFrame, score: str = "score", label: str = "purchased", threshold: float = 0.5) -> DataFrame:
    """rows and share of rows whose thresholded score equals the label (0 without rows)."""
    hit = ((F.col(score) > F.lit(threshold)).cast("int") == F.col(label)).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.avg(hit), F.lit(0.0)).alias("accuracy"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "purchased") -> DataFrame:
    """Exact ROC AUC: P(score of a positive > score of a negative), ties counting one half.

    Rows are first reduced to class counts per distinct score; the count of
    negatives below each score comes from a bucketed prefix sum, so no step sorts
    the whole table in one task.  NULL when a class is absent.
    """
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    # Scores are probabilities: 4096 equal-width score buckets split the running sum.
    bucket = F.coalesce(F.floor(F.col("s") * 4096), F.lit(-1))
    with_below = prefix_sums(per_score, order="s", sums=["neg"], bucket=bucket, inclusive=False)
    return with_below.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_u"),
    ).select(
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )
