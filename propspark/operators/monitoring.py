"""Monitoring reports per scoring run, the retrain decision and alert rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.operators.drift import feature_drift_report
from propspark.operators.evaluation import confusion, evaluation_frame
from propspark.sources.snapshots import with_first_failed_rule

DRIFT_DETAIL_FIELDS = [
    "feature",
    "training_median",
    "prediction_median",
    "median_relative_diff",
    "median_drift_detected",
    "psi",
    "psi_drift_detected",
    "ks_statistic",
    "ks_p_value",
    "ks_drift_detected",
    "drift_detected",
]


def monitoring_report(runs: DataFrame, labels: DataFrame, baseline: DataFrame, threshold: float = 0.5, drift: DataFrame | None = None) -> DataFrame:
    """One report per run.

    ``runs`` holds accepted snapshot rows with ``run_hash`` and ``run_at``;
    ``labels`` the purchase label of every observed pair; ``baseline`` the
    training features.  Invalid snapshot rows are counted and left out.
    ``drift`` may pass an already computed :func:`feature_drift_report`.
    """
    checked = with_first_failed_rule(runs)
    valid = checked.where(F.col("failed_rule").isNull()).drop("failed_rule")
    per_run = checked.groupBy("run_hash").agg(
        F.max("run_at").alias("monitored_at"),
        F.count_if(F.col("failed_rule").isNotNull()).alias("invalid_rows"),
    )
    ev = evaluation_frame(valid.select("run_hash", "user_id", "product_id", "recommendation_score"), labels, threshold)
    quality = confusion(ev).select(
        "run_hash",
        "precision",
        "recall",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("evaluated_rows"),
        (F.col("tp") + F.col("fn")).alias("positive_labels"),
        (F.col("tp") + F.col("fp")).alias("predicted_positives"),
    )
    if drift is None:
        drift = feature_drift_report(baseline, valid, ["run_hash"], median_threshold=threshold)
    details = drift.groupBy("run_hash").agg(
        F.max(F.col("dataset_drift").cast("int")).alias("_drift"),
        F.to_json(F.array_sort(F.collect_list(F.struct(*DRIFT_DETAIL_FIELDS))), {"ignoreNullFields": "false"}).alias("feature_drift_details"),
    )
    rep = per_run.join(quality, "run_hash", "left").join(details, "run_hash", "left")
    precision = F.coalesce(F.col("precision"), F.lit(0.0))
    recall = F.coalesce(F.col("recall"), F.lit(0.0))
    return rep.select(
        "run_hash",
        "monitored_at",
        precision.alias("precision"),
        recall.alias("recall"),
        ((precision < threshold) | (recall < threshold)).alias("performance_drift_detected"),
        F.coalesce(F.col("_drift") == 1, F.lit(False)).alias("data_drift_detected"),
        F.coalesce(F.col("evaluated_rows"), F.lit(0)).cast("bigint").alias("evaluated_rows"),
        F.coalesce(F.col("positive_labels"), F.lit(0)).cast("bigint").alias("positive_labels"),
        F.coalesce(F.col("predicted_positives"), F.lit(0)).cast("bigint").alias("predicted_positives"),
        F.col("invalid_rows").cast("bigint"),
        "feature_drift_details",
    )


def retrain_decision(reports: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Retrain when precision or recall is strictly below the threshold, or data drifted."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("precision") < threshold, F.lit("precision")),
            F.when(F.col("recall") < threshold, F.lit("recall")),
            F.when(F.col("data_drift_detected"), F.lit("data_drift")),
        )
    )
    return reports.select(
        "run_hash",
        "precision",
        "recall",
        "data_drift_detected",
        (F.size(reasons) > 0).alias("retrain"),
        F.array_sort(reasons).alias("reason"),
    )


def drift_alerts(reports: DataFrame, drift: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Up to two alert rows per run: 'data_drift' with drifting features, 'retrain' with reasons."""
    flags = drift.groupBy("run_hash").agg(
        F.array_sort(F.collect_list(F.when(F.col("drift_detected"), F.col("feature")))).alias("drifting"),
        F.collect_list(
            F.struct("feature", "median_drift_detected", "psi_drift_detected", "ks_drift_detected", "drift_detected")
        ).alias("flags"),
    )
    decided = retrain_decision(reports, threshold).join(flags, "run_hash", "left")
    details = F.to_json(
        F.struct("precision", "recall", F.array_sort("flags").alias("features")),
        {"ignoreNullFields": "false"},
    )
    alerts = F.array_compact(
        F.array(
            F.when(F.col("data_drift_detected"), F.struct(F.lit("data_drift").alias("alert"), F.col("drifting").alias("features"))),
            F.when(F.col("retrain"), F.struct(F.lit("retrain").alias("alert"), F.col("reason").alias("features"))),
        )
    )
    return decided.select("run_hash", details.alias("details"), F.explode(alerts).alias("a")).select(
        "run_hash", "a.alert", "a.features", "details"
    )
