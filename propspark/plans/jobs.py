"""Jobs that read a data set folder and return one result DataFrame.

Every public function takes ``(spark, folder)``, reads the raw tables it needs
from ``<folder>/<table>.parquet`` and returns a DataFrame.  Jobs that also store
results (snapshots, the serving table, reports, model versions, request logs)
write below the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.functions.scoring import FEATURES, FIXED_MODEL
from propspark.operators import drift as dr
from propspark.operators import evaluation as evl
from propspark.operators import features as feat
from propspark.operators import latency_summaries as summaries
from propspark.operators import load_test as lt
from propspark.operators import model as mdl
from propspark.operators import monitoring as mon
from propspark.operators import profile as prof
from propspark.operators import ranking
from propspark.operators import recommend as rec
from propspark.operators import request_metrics as rm
from propspark.operators import snapshots as snapdiff
from propspark.operators import validation as val
from propspark.operators.backtest import backtest
from propspark.operators.requests import USER_ID_PATTERN, requested_user
from propspark.operators.requests import validate_requests as _validate_requests
from propspark.operators.time_joins import in_force
from propspark.plans.monitoring import monitor_latest_and_retrain, monitor_runs, write_and_read_reports
from propspark.plans.monitoring import update_drift_baseline as update_baseline
from propspark.plans.publishing import (
    explain_publishing,
    replay_serving_replacement,
    rewrite_latest_snapshot,
    score_and_publish,
    train_score_publish,
    update_scores,
)
from propspark.plans.request_log import export_documents, ingest
from propspark.plans.training import fit_and_store, train_and_promote, train_model
from propspark.session import cut_lineage, new_run_folder, stored
from propspark.sources import catalog as cat
from propspark.sources import events as ev
from propspark.sources import logs
from propspark.sources import snapshots as snap
from propspark.sources.tables import read_table
from propspark.streaming.request_log import run_request_log_ingest_stream, run_request_metrics_stream

GET_ENDPOINT = "GET /recommendation"
FILTERED_ENDPOINT = "POST /recommendation_filtered"


# ---------------------------------------------------------------- inputs

def _raw(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _events(spark, folder) -> DataFrame:
    return ev.clean_events(_raw(spark, folder, "user_events"))


def _valid_catalog(spark, folder) -> DataFrame:
    return cat.valid_catalog(_raw(spark, folder, "products"))


def _latest_catalog(spark, folder) -> DataFrame:
    return cat.latest_catalog(_raw(spark, folder, "products")).drop("valid")


def _snapshots(spark, folder) -> DataFrame:
    return _raw(spark, folder, "score_snapshots")


def _stored(spark, folder) -> DataFrame:
    return snap.stored_predictions(_snapshots(spark, folder))


def _requests(spark, folder, endpoint: str | None = None) -> DataFrame:
    """(request_id, user_id) of requests whose body is a JSON object with a string user_id."""
    raw = _raw(spark, folder, "rec_requests")
    if endpoint is not None:
        raw = raw.where(F.col("endpoint") == endpoint)
    return raw.select("request_id", requested_user(F.col("body")).alias("user_id")).where(F.col("user_id").isNotNull())


def _requested_users(spark, folder) -> DataFrame:
    return _requests(spark, folder).select("user_id").distinct()


def _training(spark, folder) -> DataFrame:
    return feat.training_dataset(_events(spark, folder), _valid_catalog(spark, folder))


def _records(spark, folder) -> DataFrame:
    return logs.request_records(_raw(spark, folder, "api_log_lines"))


def _accepted_valid(spark, folder) -> DataFrame:
    return snap.valid_rows(snap.accepted_rows(_snapshots(spark, folder)))


# ---------------------------------------------------------------- loading and contracts

def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per event_id with an ``ok`` flag.

    Unusable events and the count of redelivered copies are written to a
    quarantine folder of this run.
    """
    raw = _raw(spark, folder, "user_events")
    events = ev.read_events(raw)
    run = new_run_folder(spark, "event_loads")
    events.where(~F.col("ok")).write.mode("errorifexists").parquet(f"{run}/quarantine")
    ev.duplicate_deliveries(raw).write.mode("errorifexists").parquet(f"{run}/deliveries")
    return events


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per product with validity and the number of stored versions."""
    return cat.read_products(_raw(spark, folder, "products"))


def read_prediction_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files with run hash and stamp of well-formed names."""
    return snap.read_prediction_snapshots(_snapshots(spark, folder))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    return val.validate_events(ev.read_events(_raw(spark, folder, "user_events")), _raw(spark, folder, "products"))


def validate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return val.validate_catalog(_raw(spark, folder, "products"))


def validate_features(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rule counts over every event user x every current catalog product (no validity filter).

    Users whose events all lack a product count as well.

    With ``strict`` the job fails when any feature row breaks a rule.
    """
    catalog = _latest_catalog(spark, folder)
    users = _raw(spark, folder, "user_events").where("user_id <> ''").select("user_id").distinct()
    profiles = users.join(feat.user_profiles(_events(spark, folder), catalog), "user_id", "left")
    report = val.validate_features(feat.features_from_profiles(profiles, catalog))
    if strict:
        val.require_empty(report, "feature rows break the feature contract")
    return report


def validate_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return val.validate_snapshot(_snapshots(spark, folder))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _validate_requests(_raw(spark, folder, "rec_requests"))


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    # Only distinct users are counted, which redelivered copies cannot change.
    return val.check_coverage(_snapshots(spark, folder), _raw(spark, folder, "user_events"), _raw(spark, folder, "products"))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    snaps = _snapshots(spark, folder)
    return prof.dataset_profile(
        ev.read_events(_raw(spark, folder, "user_events")),
        _raw(spark, folder, "products"),
        _latest_catalog(spark, folder),
        snap.latest_run_rows(snaps),
    )


def approx_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.approx_dataset_profile(_raw(spark, folder, "user_events"))


# ---------------------------------------------------------------- features

def observed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    events = _raw(spark, folder, "user_events").where(ev.usable())
    return feat.observed_pairs(events)


def interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feat.interaction_counts(_events(spark, folder))


def purchase_labels(spark: SparkSession, folder: str) -> DataFrame:
    return feat.purchase_labels(_events(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feat.category_counts(_events(spark, folder), _valid_catalog(spark, folder))


def top_affinity_category(spark: SparkSession, folder: str) -> DataFrame:
    return feat.top_affinity_category(_events(spark, folder), _valid_catalog(spark, folder))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    # The user set is the same before and after removing redelivered copies.
    usable = _raw(spark, folder, "user_events").where(ev.usable())
    return feat.candidate_pairs(usable, _valid_catalog(spark, folder))


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.build_features(_events(spark, folder), _valid_catalog(spark, folder))


def training_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return _training(spark, folder)


def _events_of(spark, folder, users: DataFrame) -> DataFrame:
    """Clean events of the given users only.

    Redelivered copies share their user, so restricting raw rows to the users
    before de-duplicating is exact and shuffles only those users' events.
    """
    raw = _raw(spark, folder, "user_events").join(users.select("user_id"), "user_id", "left_semi")
    return ev.clean_events(raw)


def features_for_users(spark: SparkSession, folder: str) -> DataFrame:
    users = _requested_users(spark, folder)
    return feat.features_for_users(users, _events_of(spark, folder, users), _valid_catalog(spark, folder))


def cold_start_users(spark: SparkSession, folder: str) -> DataFrame:
    """Requested users with no event at all, and how many requests named them."""
    reqs = _requests(spark, folder)
    # Copies of an event share its user, so the user set needs no de-duplication of events.
    users = _raw(spark, folder, "user_events").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return reqs.join(users, "user_id", "left_anti").groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))


# ---------------------------------------------------------------- scoring and ranking

def top10_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best valid products per event user under the fixed model."""
    features = feat.build_features(_events(spark, folder), _valid_catalog(spark, folder))
    scored = ranking.predict_proba(features, FIXED_MODEL)
    return ranking.top_n_per_user(scored, 10).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "product_id", "recommendation_score"
    )


def score_and_recommend(spark: SparkSession, folder: str, top_n: int | None = None) -> DataFrame:
    """Known requested users scored afresh; cold ones ranked by popularity."""
    users = _requested_users(spark, folder)
    feats = feat.features_for_users(users, _events_of(spark, folder, users), _valid_catalog(spark, folder))
    scored = feats.withColumn(
        "recommendation_score",
        F.when(F.col("is_cold_start"), F.col("popularity_score")).otherwise(FIXED_MODEL.probability()),
    )
    if top_n is not None:
        scored = ranking.top_n_per_user(scored, top_n).drop("rank")
    return scored


def rank_abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users put into the cart but never bought, the likeliest purchase first."""
    events = _events(spark, folder)
    features = feat.features_for_pairs(feat.abandoned_carts(events), events, _valid_catalog(spark, folder))
    return ranking.rank_listed_pairs(features).select(
        "user_id", "product_id", "rank", "interactions", "price", "avg_rating", "popularity_score", "user_affinity_match", "recommendation_score"
    )


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.predict_proba(_training(spark, folder), FIXED_MODEL, "score").select("user_id", "product_id", "score", "purchased")


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return evl.accuracy(predict_proba(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evl.roc_auc(predict_proba(spark, folder))


def top_n_per_user(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    rows = snap.accepted_rows(_snapshots(spark, folder)).where(
        ~F.isnan("recommendation_score") & F.col("recommendation_score").between(0.0, 1.0)
    )
    return ranking.top_n_per_user(rows, n, keys=("run_hash", "user_id")).select(
        "run_hash", "user_id", F.col("rank").cast("int").alias("rank"), "product_id", "recommendation_score"
    )


def popular_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return rec.popular_products(_valid_catalog(spark, folder), n)


# ---------------------------------------------------------------- training

def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.stratified_split(_training(spark, folder)).select("user_id", "product_id", "purchased", "split")


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    means, scales = mdl.fit_scaler(_training(spark, folder))
    return mdl.scaler_frame(spark, means, scales)


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = _training(spark, folder)
    means, scales = mdl.fit_scaler(rows)
    return mdl.scale_features(rows, means, scales)


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the L2 logistic fit on all training rows; stored as a model version."""
    return fit_and_store(spark, _training(spark, folder))


def train_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    return train_model(spark, _events(spark, folder), _raw(spark, folder, "products"))


def promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model version and promote it when it beats the served one on the same hold-out."""
    return train_and_promote(spark, _events(spark, folder), _raw(spark, folder, "products"))


# ---------------------------------------------------------------- evaluation and monitoring

def backtest_recommendations(spark: SparkSession, folder: str, split: str = "2026-07-17 00:00:00+00:00") -> DataFrame:
    """How well top-ten lists from the events before a moment foresee the purchases after it, against the popular products."""
    raw = _raw(spark, folder, "user_events")
    past = F.col("event_ts") < F.lit(split).cast("timestamp")
    return backtest(ev.clean_events(raw.where(past)), ev.purchases(raw.where(~past)), _valid_catalog(spark, folder))


def binarize_scores(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    rows = snap.accepted_rows(_snapshots(spark, folder))
    return evl.binarize_scores(rows, threshold).select("run_hash", "user_id", "product_id", "predicted_purchase")


def evaluation_frame(spark: SparkSession, folder: str) -> DataFrame:
    rows = snap.accepted_rows(_snapshots(spark, folder)).select("run_hash", "user_id", "product_id", "recommendation_score")
    return evl.evaluation_frame(rows, feat.purchase_labels(_events(spark, folder))).select(
        "run_hash", "user_id", "product_id", "recommendation_score", "actual_purchase", "predicted_purchase"
    )


def precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    return evl.confusion(evaluation_frame(spark, folder))


def _drift(spark, folder) -> DataFrame:
    return dr.feature_drift_report(_training(spark, folder), _accepted_valid(spark, folder), ["run_hash"])


def median_shift(spark: SparkSession, folder: str) -> DataFrame:
    base = dr.value_counts(_training(spark, folder), [])
    cur = dr.value_counts(_accepted_valid(spark, folder), ["run_hash"])
    return dr.median_shift(cut_lineage(base), cut_lineage(cur), ["run_hash"])


def psi(spark: SparkSession, folder: str) -> DataFrame:
    base = dr.value_counts(_training(spark, folder), [])
    cur = dr.value_counts(_accepted_valid(spark, folder), ["run_hash"])
    return dr.psi(cut_lineage(base), cut_lineage(cur), ["run_hash"])


def ks_test(spark: SparkSession, folder: str) -> DataFrame:
    base = dr.value_counts(_training(spark, folder), [])
    cur = dr.value_counts(_accepted_valid(spark, folder), ["run_hash"])
    return dr.ks_test(cut_lineage(base), cut_lineage(cur), ["run_hash"])


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return _drift(spark, folder)


def _reports_and_drift(spark, folder) -> tuple[DataFrame, DataFrame]:
    """Monitoring reports of every accepted run and the drift table they summarise.

    Pair counts are materialised once: they give both the purchase labels and
    the training baseline, so the events are de-duplicated a single time.
    """
    pairs = cut_lineage(feat.pair_stats(_events(spark, folder)))
    baseline = feat.training_from_pairs(pairs, _valid_catalog(spark, folder))
    # One small row per run and feature, read by the reports and the alerts.
    drift = cut_lineage(dr.feature_drift_report(baseline, _accepted_valid(spark, folder), ["run_hash"]))
    reports = mon.monitoring_report(
        snap.accepted_rows(_snapshots(spark, folder)),
        pairs.select("user_id", "product_id", "purchased"),
        baseline,
        drift=drift,
    )
    return reports, drift


def _reports(spark, folder) -> DataFrame:
    return _reports_and_drift(spark, folder)[0]


def monitor_scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    checked = snap.with_first_failed_rule(snap.accepted_rows(_snapshots(spark, folder)))
    quarantine = checked.where(F.col("failed_rule").isNotNull())
    return monitor_runs(spark, *_reports_and_drift(spark, folder), quarantine=quarantine)


def write_monitoring_report(spark: SparkSession, folder: str) -> DataFrame:
    return write_and_read_reports(spark, _reports(spark, folder))


def retrain_decision(spark: SparkSession, folder: str) -> DataFrame:
    return mon.retrain_decision(_reports(spark, folder))


def drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return mon.drift_alerts(*_reports_and_drift(spark, folder))


def update_drift_baseline(spark: SparkSession, folder: str, since: str = "2026-06-15 00:00:00+00:00") -> DataFrame:
    """Count the training values of the events received before a moment, then add the events since; returns the changed counts."""
    raw, catalog = _raw(spark, folder, "user_events"), _valid_catalog(spark, folder)
    late = F.col("received_at") >= F.lit(since).cast("timestamp")
    root = new_run_folder(spark, "drift_baseline")
    update_baseline(spark, ev.clean_events(raw.where(~late)), catalog, root)
    return update_baseline(spark, ev.clean_events(raw.where(late)), catalog, root)


def monitor_and_retrain(spark: SparkSession, folder: str) -> DataFrame:
    return monitor_latest_and_retrain(spark, folder)


# ---------------------------------------------------------------- snapshots and publishing

def _run(spark, folder, offset) -> DataFrame:
    return snap.latest_run_rows(_snapshots(spark, folder), offset)


def stale_keys(spark: SparkSession, folder: str) -> DataFrame:
    return snapdiff.stale_keys(_run(spark, folder, 1), _run(spark, folder, 0))


def compare_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snapdiff.compare_snapshots(_run(spark, folder, 1), _run(spark, folder, 0))


def write_prediction_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return rewrite_latest_snapshot(spark, _snapshots(spark, folder))


def replace_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    return replay_serving_replacement(spark, _snapshots(spark, folder))


def batch_score_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    return score_and_publish(spark, _events(spark, folder), _raw(spark, folder, "products"))


def train_score_and_publish(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Train a model version and publish scores of it, or of another stored ``version``."""
    return train_score_publish(spark, _events(spark, folder), _raw(spark, folder, "products"), version)


def batch_score_and_publish_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Which scoring outputs publishing accepts, and the rule that each refused one breaks."""
    return explain_publishing(spark, _events(spark, folder), _raw(spark, folder, "products"))


def update_changed_scores(spark: SparkSession, folder: str, since: str = "2026-06-15 00:00:00+00:00") -> DataFrame:
    """Publish scores of the events received before a moment, then update them with the events received since.

    Returns the rows that the update put into the serving table of this run.
    """
    raw, products = _raw(spark, folder, "user_events"), _raw(spark, folder, "products")
    late = F.col("received_at") >= F.lit(since).cast("timestamp")
    table = new_run_folder(spark, "serving")
    update_scores(spark, ev.clean_events(raw.where(~late)), products, table)
    changed = update_scores(spark, ev.clean_events(raw.where(late)), products, table)
    return changed.select(
        "user_id", "product_id", "change", "interactions", "price", "avg_rating", "popularity_score", "user_affinity_match", "previous_score", "recommendation_score"
    )


# ---------------------------------------------------------------- serving

def lookup_user_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return rec.lookup_user_predictions(_stored(spark, folder), _requested_users(spark, folder))


def enrich_categories(spark: SparkSession, folder: str) -> DataFrame:
    return rec.enrich_categories(_stored(spark, folder), _latest_catalog(spark, folder)).select(
        "user_id", "product_id", "recommendation_score", "category"
    )


def resolve_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    return rec.resolve_cold_start(_requests(spark, folder), _stored(spark, folder))


def recommend(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    users = _requested_users(spark, folder).withColumn("request_id", F.lit(0).cast("bigint"))
    answered = rec.answer_requests(users, _stored(spark, folder), _latest_catalog(spark, folder), _valid_catalog(spark, folder), n)
    return answered.select("user_id", "cold_start_flag", F.inline("items")).select(
        "user_id", "rank", "product_id", F.col("score").alias("recommendation_score"), "cold_start_flag"
    )


def compact_responses(spark: SparkSession, folder: str) -> DataFrame:
    answered = rec.answer_requests(_requests(spark, folder), _stored(spark, folder), _latest_catalog(spark, folder), _valid_catalog(spark, folder), 10)
    items = F.transform("items", lambda x: F.struct(x["product_id"].alias("product_id"), x["score"].alias("score")))
    out = answered.select("request_id", "user_id", "cold_start_flag", F.size("items").alias("count"), items.alias("items"))
    body = F.to_json(F.struct("user_id", "cold_start_flag", "count", F.col("items").alias("recommendations")))
    return out.withColumn("json", body)


def _valid_filtered_requests(spark, folder, endpoint=FILTERED_ENDPOINT) -> DataFrame:
    """Validated requests, materialised once: every later step reads them several times
    and the rule expressions are costly to plan and to evaluate again."""
    raw = _raw(spark, folder, "rec_requests")
    if endpoint is not None:
        raw = raw.where(F.col("endpoint") == endpoint)
    return cut_lineage(_validate_requests(raw))


def apply_request_filters(spark: SparkSession, folder: str) -> DataFrame:
    reqs = _valid_filtered_requests(spark, folder, None).where(F.col("error").isNull()).drop("error")
    return rec.apply_request_filters(reqs, _stored(spark, folder), _latest_catalog(spark, folder))


def recommend_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked items for every valid request, whichever endpoint received it."""
    reqs = _valid_filtered_requests(spark, folder, None).where(F.col("error").isNull()).drop("error")
    answered = rec.answer_requests(reqs, _stored(spark, folder), _latest_catalog(spark, folder), _valid_catalog(spark, folder), 10, filtered=True)
    return answered.select("request_id", "cold_start_flag", F.inline("items")).select(
        "request_id", "rank", "product_id", F.col("score").alias("recommendation_score"), "category", "cold_start_flag"
    )


def detailed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Detailed answers to valid filtered requests: every item's typed fields and the echoed category."""
    reqs = _valid_filtered_requests(spark, folder).where(F.col("error").isNull()).drop("error")
    answered = rec.answer_requests(reqs, _stored(spark, folder), _latest_catalog(spark, folder), _valid_catalog(spark, folder), 10, filtered=True)
    return rec.detailed_responses(answered)


_SERVED = "request_id BIGINT, user_id STRING, cold_start_flag BOOLEAN, count INT, items ARRAY<STRUCT<rank:INT,product_id:STRING,score:DOUBLE>>, error STRING"


def _served(answered: DataFrame) -> DataFrame:
    items = rec.items_rank_product_score(F.col("items"))
    return answered.select(
        "request_id", "user_id", "cold_start_flag", F.size("items").alias("count"), items.alias("items"), F.lit(None).cast("string").alias("error")
    )


def _error_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "request_id",
        "user_id",
        F.lit(None).cast("boolean").alias("cold_start_flag"),
        F.lit(0).alias("count"),
        F.array().cast("array<struct<rank:int,product_id:string,score:double>>").alias("items"),
        "error",
    )


def serve_filtered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every filtered request: items for valid ones, the first broken rule for others."""
    checked = _valid_filtered_requests(spark, folder)
    good = checked.where(F.col("error").isNull()).drop("error")
    bad = checked.where(F.col("error").isNotNull()).select("request_id", "error").join(
        _requests(spark, folder, FILTERED_ENDPOINT), "request_id", "left"
    )
    answered = rec.answer_requests(good, _stored(spark, folder), _latest_catalog(spark, folder), _valid_catalog(spark, folder), 10, filtered=True)
    return _served(answered).unionByName(_error_rows(bad))


def _plain_requests(spark, folder) -> tuple[DataFrame, DataFrame]:
    """Requests by user id alone, (request_id, user_id, received_at): those with a well-formed id, and the others."""
    raw = _raw(spark, folder, "rec_requests").where(F.col("endpoint") == GET_ENDPOINT)
    users = raw.select("request_id", requested_user(F.col("body")).alias("user_id"), "received_at")
    ok = F.coalesce(F.col("user_id").rlike(USER_ID_PATTERN), F.lit(False))
    return users.where(ok), users.where(~ok)


def serve_user_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer plain requests with the stored top ten or the popularity fallback."""
    good, bad = _plain_requests(spark, folder)
    bad = bad.withColumn("error", F.lit("invalid user_id"))
    fallback = _latest_catalog(spark, folder).where(F.col("popularity_score").isNotNull())
    answered = rec.answer_requests(good, _stored(spark, folder), _latest_catalog(spark, folder), fallback, 10)
    return _served(answered).unionByName(_error_rows(bad))


def recommendation_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the products that a plain request was answered with its user bought within seven days.

    Each request counts with the answer it got at the time, from the scoring run then in force.
    """
    requests, _ = _plain_requests(spark, folder)
    snapshots = _snapshots(spark, folder)
    runs = snap.runs_in_time(snapshots)
    asked = stored(in_force(requests, runs, "received_at", "run_at"), "conversions")
    scores = snap.valid_rows(snapshots.withColumnRenamed("file_name", "run_file"))
    catalog = _latest_catalog(spark, folder)
    answered = rec.answer_requests(asked, scores, catalog, catalog, 10, keys=("run_file", "user_id"))
    return rec.conversions(stored(answered, "conversions"), ev.purchases(_raw(spark, folder, "user_events")))


# ---------------------------------------------------------------- request log analytics

def ingest_request_log(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(spark, _raw(spark, folder, "api_log_lines"))


def request_counters(spark: SparkSession, folder: str) -> DataFrame:
    return rm.request_counters(_records(spark, folder))


def latency_stats(spark: SparkSession, folder: str, last_n: int = rm.LAST_N) -> DataFrame:
    return rm.latency_stats(_records(spark, folder), last_n)


def running_request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rm.running_request_metrics(_records(spark, folder))


def metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    return logs.metrics_snapshots(_raw(spark, folder, "api_log_lines")).orderBy(F.desc("ts"), F.desc("line_id"))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rm.approx_latency_quantiles(_records(spark, folder))


def latency_report_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Latency quantiles of days, weeks, months and the whole log, from hourly summaries stored once."""
    root = new_run_folder(spark, "latency_summaries")
    summaries.store_summaries(_records(spark, folder), root)
    return summaries.latencies_by_period(summaries.read_summaries(spark, root))


def _metrics_at(spark, folder, at):
    """Per-instance metrics and the export time (default: the latest record, epoch seconds)."""
    records = _records(spark, folder)
    if at is None:
        at = records.agg(F.max(F.unix_seconds("ts"))).first()[0]
    return rm.instance_metrics(records), F.lit(0 if at is None else int(at)).cast("bigint")


def metric_series(spark: SparkSession, folder: str, at: int | None = None) -> DataFrame:
    metrics, at_col = _metrics_at(spark, folder, at)
    return rm.metric_series(metrics, at_col)


def metric_exposition(spark: SparkSession, folder: str) -> DataFrame:
    return rm.metric_exposition(rm.instance_metrics(_records(spark, folder)))


def export_request_metrics(spark: SparkSession, folder: str, at: int | None = None) -> DataFrame:
    metrics, at_col = _metrics_at(spark, folder, at)
    return export_documents(spark, metrics, at_col)


def export_request_metrics_at(spark: SparkSession, folder: str, at: int = 1_785_542_400) -> DataFrame:
    """Exported documents and their values, stamped with the export time ``at`` in epoch seconds."""
    metrics = cut_lineage(rm.instance_metrics(_records(spark, folder)))
    latencies = [F.round(c, 2).alias(c) for c in ("latency_sum_ms", "latency_avg_ms", "latency_p50_ms", "latency_p95_ms")]
    values = metrics.select(
        "instance", F.timestamp_seconds(F.lit(at)).alias("exported_at"), "requests_total", "errors_total", "cold_start_total", "latency_count", *latencies
    )
    return values.join(export_documents(spark, metrics, F.lit(at).cast("bigint")), "instance")


def stream_request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return run_request_metrics_stream(spark, f"{folder.rstrip('/')}/api_log_lines.parquet")


def stream_request_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return run_request_log_ingest_stream(spark, f"{folder.rstrip('/')}/api_log_lines.parquet")


# ---------------------------------------------------------------- load tests

def parse_metric_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    return lt.parse_metric_scrapes(_raw(spark, folder, "metric_scrapes"))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lt.session_summary(_raw(spark, folder, "load_results"))


def compare_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return lt.compare_sessions(_raw(spark, folder, "metric_scrapes"))


def metrics_health(spark: SparkSession, folder: str, min_requests: int = 1) -> DataFrame:
    return lt.metrics_health(_raw(spark, folder, "metric_scrapes"), min_requests)


def load_test_report(spark: SparkSession, folder: str) -> DataFrame:
    return lt.load_test_report(_raw(spark, folder, "load_results"), _raw(spark, folder, "metric_scrapes"))
