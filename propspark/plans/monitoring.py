"""Monitoring jobs: store one report per run, emit alerts, and retrain when needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.operators import features as feat
from propspark.operators import monitoring as mon
from propspark.operators.drift import feature_drift_report, value_counts
from propspark.plans.training import train_on_pairs
from propspark.session import new_run_folder, stored
from propspark.sources import catalog as cat
from propspark.sources import events as ev
from propspark.sources import snapshots as snap
from propspark.sources import stores
from propspark.sources.tables import read_table

REPORT_COLUMNS = [
    "run_hash",
    "monitored_at",
    "precision",
    "recall",
    "performance_drift_detected",
    "data_drift_detected",
    "evaluated_rows",
    "positive_labels",
    "predicted_positives",
    "invalid_rows",
]


def monitor_runs(spark: SparkSession, reports: DataFrame, drift: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """Append each run's report (with per-feature details) and its alert rows; return the reports.

    The reports are materialised once into this run's folder and read back, so
    the alerts and the returned frame do not recompute the evaluation.  Snapshot
    rows that failed a rule, when given, are kept beside them.
    """
    run = new_run_folder(spark, "monitoring")
    if quarantine is not None:
        quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    stores.write_monitoring_reports(reports, f"{run}/reports")
    written = stores.read_monitoring_reports(spark, f"{run}/reports", reports.schema)
    mon.drift_alerts(written, drift).write.mode("errorifexists").parquet(f"{run}/alerts")
    return written.select(*REPORT_COLUMNS)


def write_and_read_reports(spark: SparkSession, reports: DataFrame) -> DataFrame:
    """Append every run's report under its run hash and return what a reader finds."""
    root = new_run_folder(spark, "monitoring") + "/reports"
    stores.write_monitoring_reports(reports, root)
    return stores.read_monitoring_reports(spark, root, reports.schema).select(
        "run_hash",
        "monitored_at",
        "precision",
        "recall",
        "performance_drift_detected",
        "data_drift_detected",
        "feature_drift_details",
    )


def monitor_latest_and_retrain(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Monitor the newest scoring run; retrain (append a model version) when it calls for it."""
    snaps = read_table(spark, folder, "score_snapshots")
    events = ev.clean_events(read_table(spark, folder, "user_events"))
    products_raw = read_table(spark, folder, "products")
    valid = cat.valid_catalog(products_raw)
    latest = snap.latest_run_rows(snaps)
    pairs = stored(feat.pair_stats(events), "monitoring")
    baseline = feat.training_from_pairs(pairs, valid)
    drift = stored(feature_drift_report(baseline, snap.valid_rows(latest), ["run_hash"], median_threshold=threshold), "monitoring")
    reports = mon.monitoring_report(latest, pairs.select("user_id", "product_id", "purchased"), baseline, threshold, drift)
    rows = monitor_runs(spark, reports, drift).collect()
    if not rows:
        return spark.createDataFrame([], _RESULT)
    r = rows[0]
    retrain = bool(r["precision"] < threshold or r["recall"] < threshold or r["data_drift_detected"])
    new_version = None
    if retrain:
        model = train_on_pairs(spark, pairs, products_raw, tag=f"retrain:{r['run_hash']}")
        new_version = int(model.first()["version"])
    return spark.createDataFrame(
        [(r["run_hash"], float(r["precision"]), float(r["recall"]), bool(r["performance_drift_detected"]), bool(r["data_drift_detected"]),
          int(r["evaluated_rows"]), retrain, bool(r["data_drift_detected"]), new_version)],
        _RESULT,
    )


_RESULT = (
    "run_hash STRING, precision DOUBLE, recall DOUBLE, performance_drift_detected BOOLEAN, data_drift_detected BOOLEAN, "
    "evaluated_rows BIGINT, retrain_triggered BOOLEAN, drift_notified BOOLEAN, new_version INT"
)


def update_drift_baseline(spark: SparkSession, new_events: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Add new events to the value counts that drift is measured against; returns the counts that changed.

    ``root`` keeps the counted pairs, in parts by user, and the value counts of their training rows.
    Only users with new events are looked at: their rows before leave the counts and their rows now
    enter them.  One more event moves a pair from one value to the next, so counts also fall.
    """
    pairs_root, counts_root = f"{root}/pairs", f"{root}/counts"
    added = stored(feat.pair_stats(new_events), "baselines")
    if added.isEmpty():
        return spark.createDataFrame([], "feature string, value double, previous_rows bigint, rows bigint")
    before = stores.read_users(spark, pairs_root, added)
    put = stores.replace_serving_table if before is None else stores.update_serving_table
    before = added.where("false") if before is None else before
    both = before.unionByName(added).groupBy("user_id", "product_id")
    after = stored(both.agg(F.sum("interactions").alias("interactions"), F.max("purchased").alias("purchased")), "baselines")

    leaving = value_counts(feat.training_from_pairs(before, catalog), []).withColumn("n", -F.col("n"))
    entering = value_counts(feat.training_from_pairs(after, catalog), [])
    change = leaving.unionByName(entering).groupBy("feature", "value").agg(F.sum("n").alias("n")).where("n <> 0")
    known = read_drift_baseline(spark, root).withColumnRenamed("n", "previous_rows")
    previous = F.coalesce("previous_rows", F.lit(0)).cast("bigint")
    changed = change.join(known, ["feature", "value"], "left").select("feature", "value", previous.alias("previous_rows"), (previous + F.col("n")).alias("rows"))
    changed = stored(changed, "baselines")

    put(spark, after.join(added.select("user_id", "product_id"), ["user_id", "product_id"], "left_semi"), pairs_root)
    stores.append_rows(changed.select("feature", "value", (F.col("rows") - F.col("previous_rows")).alias("n")), counts_root)
    return changed


def read_drift_baseline(spark: SparkSession, root: str) -> DataFrame:
    """(feature, value, n): the stored value counts, as the drift tests take them."""
    changes = stores.appended_rows(spark, f"{root}/counts", "feature STRING, value DOUBLE, n BIGINT")
    return changes.groupBy("feature", "value").agg(F.sum("n").alias("n")).where("n <> 0")
