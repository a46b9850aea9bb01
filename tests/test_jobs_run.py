"""Every job runs end to end on small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from propspark.plans import jobs

JOBS = [
    "backtest_recommendations",
    "latency_report_by_period",
    "promote_model",
    "recommendation_conversions",
    "update_changed_scores",
    "update_drift_baseline",
    "batch_score_and_publish_explained",
    "export_request_metrics_at",
    "rank_abandoned_carts",
    "train_score_and_publish",
    "apply_request_filters",
    "approx_dataset_profile",
    "approx_latency_quantiles",
    "batch_score_and_publish",
    "binarize_scores",
    "build_features",
    "candidate_pairs",
    "category_counts",
    "check_coverage",
    "cold_start_users",
    "compact_responses",
    "compare_sessions",
    "compare_snapshots",
    "dataset_profile",
    "detailed_responses",
    "drift_alerts",
    "enrich_categories",
    "evaluation_frame",
    "export_request_metrics",
    "feature_drift_report",
    "features_for_users",
    "fit_logistic",
    "fit_scaler",
    "ingest_request_log",
    "interaction_counts",
    "ks_test",
    "latency_stats",
    "load_test_report",
    "lookup_user_predictions",
    "median_shift",
    "metric_exposition",
    "metric_series",
    "metrics_health",
    "metrics_history",
    "model_accuracy",
    "monitor_and_retrain",
    "monitor_scoring_runs",
    "observed_pairs",
    "parse_metric_scrapes",
    "popular_products",
    "precision_recall",
    "predict_proba",
    "psi",
    "purchase_labels",
    "read_events",
    "read_prediction_snapshots",
    "read_products",
    "recommend",
    "recommend_filtered",
    "replace_serving_table",
    "request_counters",
    "resolve_cold_start",
    "retrain_decision",
    "roc_auc",
    "running_request_metrics",
    "scale_features",
    "score_and_recommend",
    "serve_filtered_requests",
    "serve_user_requests",
    "session_summary",
    "stale_keys",
    "stratified_split",
    "stream_request_log_ingest",
    "stream_request_metrics",
    "top10_from_events",
    "top_affinity_category",
    "top_n_per_user",
    "train_propensity_model",
    "training_dataset",
    "validate_catalog",
    "validate_events",
    "validate_features",
    "validate_requests",
    "validate_snapshot",
    "write_monitoring_report",
    "write_prediction_snapshot",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_root, name):
    """On the copy with nulls and repeated keys when it is present, else on the smallest scale."""
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        folder = f"{data_root}/sf0.001"
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert all(len(r) == len(df.columns) for r in rows)
