"""Training job: labelled features, hold-out split, scaler, fit, evaluation, new model version."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.functions.scoring import FEATURES, FIXED_MODEL, LogisticModel
from propspark.operators import evaluation as evl
from propspark.operators import features as feat
from propspark.operators import model as mdl
from propspark.operators import validation as val
from propspark.session import new_run_folder, stored, work_root
from propspark.sources import catalog as cat
from propspark.sources import stores


def models_table(spark: SparkSession) -> str:
    """The shared model table of this work folder; versions only ever get appended."""
    return f"{work_root(spark)}/propspark/models"


def train_model(spark: SparkSession, events: DataFrame, products_raw: DataFrame, tag: str = "propensity", models_root: str | None = None) -> DataFrame:
    """Train on the events' observed pairs and append the model as a new version."""
    return train_on_pairs(spark, stored(feat.pair_stats(events), "training"), products_raw, tag, models_root=models_root)


def train_on_pairs(spark: SparkSession, pairs: DataFrame, products_raw: DataFrame, tag: str, models_root: str | None = None) -> DataFrame:
    """Train on already counted pairs of valid products and append the model as a new version."""
    return train_and_hold_out(spark, pairs, products_raw, tag, models_root=models_root)[0]


def train_and_hold_out(
    spark: SparkSession, pairs: DataFrame, products_raw: DataFrame, tag: str, test_size: float = 0.2, seed: int = 42, models_root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The new model version, and the labelled rows that it was not trained on.

    Pairs on products that are not valid catalog rows are written to a quarantine folder
    of this run.  The served version is never changed; the fixed model is version 1.
    """
    run = new_run_folder(spark, "training")
    valid = cat.valid_catalog(products_raw)
    quarantine = pairs.select("user_id", "product_id", "interactions").join(valid.select("product_id"), "product_id", "left_anti")
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")

    rows = stored(feat.training_from_pairs(pairs, valid), "training")
    val.require_empty(val.validate_features(rows), "training features break the feature contract")
    split = stored(mdl.stratified_split(rows, test_size=test_size, seed=seed), "training")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    means, scales = mdl.fit_scaler(train)
    coefficients, intercept, n_train = mdl.fit_logistic(mdl.scale_features(train, means, scales))
    scored = test.withColumn("score", mdl.as_model(means, scales, coefficients, intercept).probability())
    acc = evl.accuracy(scored).first()
    auc = evl.roc_auc(scored).first()["roc_auc"]
    root = models_root or models_table(spark)
    stores.store_first_model(spark, root, FIXED_MODEL)
    return stores.append_model(spark, root, tag, means, scales, coefficients, intercept, acc["accuracy"], auc, n_train, acc["rows"]), test


def train_and_promote(spark: SparkSession, events: DataFrame, products_raw: DataFrame, models_root: str | None = None) -> DataFrame:
    """Train a new version and put it into service if it ranks the hold-out's purchases better than the served one.

    One row with both versions' figures.  When another job promotes its model meanwhile, the new
    version is compared with that one.
    """
    root = models_root or models_table(spark)
    trained, held_out = train_and_hold_out(spark, stored(feat.pair_stats(events), "training"), products_raw, "propensity", models_root=root)
    new = trained.first()["version"]

    def figures(version: int) -> tuple[int, float | None, float]:
        scored = held_out.withColumn("score", model_version(spark, root, version).probability())
        return *evl.accuracy(scored).first(), evl.roc_auc(scored).first()["roc_auc"]

    rows, new_accuracy, new_auc = figures(new)
    while True:
        served = stores.served_model_version(spark, root)
        _, served_accuracy, served_auc = figures(served)
        better = None not in (new_auc, served_auc) and new_auc > served_auc
        promoted = better and stores.promote_model(spark, root, new, instead_of=served)
        if promoted or not better:
            break
        time.sleep(1)
    return spark.createDataFrame(
        [(served, new, rows, served_auc, new_auc, served_accuracy, new_accuracy, promoted)],
        "served_version INT, new_version INT, n_test BIGINT, served_auc DOUBLE, new_auc DOUBLE, served_accuracy DOUBLE, new_accuracy DOUBLE, promoted BOOLEAN",
    )


def model_version(spark: SparkSession, models_root: str, version: int) -> LogisticModel:
    """The stored parameters of one model version; an unknown version is an error."""
    row = stores.load_model(spark, models_root, version)
    if list(row["feature_cols"]) != list(FEATURES):
        raise ValueError(f"model {version} was trained on {row['feature_cols']}, expected {FEATURES}")
    return LogisticModel(tuple(row["means"]), tuple(row["scales"]), tuple(row["coefficients"]), float(row["intercept"]))


def fit_and_store(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Fit on all rows (scaled with their own scaler) and store the result as a model version.

    Returns (feature, coefficient) rows in model order plus '(intercept)'.
    """
    rows = stored(rows, "fits")
    means, scales = mdl.fit_scaler(rows)
    coefficients, intercept, n = mdl.fit_logistic(mdl.scale_features(rows, means, scales))
    stores.append_model(spark, new_run_folder(spark, "fits") + "/models", "fit", means, scales, coefficients, intercept, None, None, n, 0)
    data = [(f, float(w)) for f, w in zip(FEATURES, coefficients)] + [("(intercept)", float(intercept))]
    return spark.createDataFrame(data, "feature STRING, coefficient DOUBLE")
