"""Training steps: class-preserving split, population scaler, logistic fit optimality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from propspark.operators import model as mdl
from propspark.plans import jobs


def test_class_quotas_largest_remainder():
    assert mdl.class_quotas({0: 3, 1: 3}, 0.34) == {0: 1, 1: 2} or mdl.class_quotas({0: 3, 1: 3}, 0.34) == {0: 2, 1: 1}
    q = mdl.class_quotas({0: 80, 1: 21}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 101) and q == {0: 17, 1: 4}


def test_split_keeps_class_shares(spark, medium):
    rows = jobs.training_dataset(spark, medium)
    counts = {r[0]: r[1] for r in rows.groupBy("purchased").count().collect()}
    split = mdl.stratified_split(rows)
    test = {r[0]: r[1] for r in split.where("split = 'test'").groupBy("purchased").count().collect()}
    assert test == mdl.class_quotas(counts, 0.2)
    assert split.count() == rows.count()
    again = mdl.stratified_split(rows)

    def chosen(df):
        return {tuple(r) for r in df.where("split = 'test'").select("user_id", "product_id").collect()}

    assert chosen(split) == chosen(again)


def test_split_refuses_a_tiny_class(spark):
    rows = spark.createDataFrame([("u", f"p{i}", 0) for i in range(5)] + [("u", "q", 1)], "user_id STRING, product_id STRING, purchased INT")
    with pytest.raises(mdl.TrainingError):
        mdl.stratified_split(rows)


def test_scaler_uses_population_deviation_and_unit_scale_for_constants(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    means, scales = mdl.fit_scaler(rows, ["a", "b"])
    assert means == [2.0, 5.0] and scales == [1.0, 1.0]


def test_logistic_fit_is_a_stationary_point(spark, medium):
    rows = jobs.training_dataset(spark, medium)
    means, scales = mdl.fit_scaler(rows)
    scaled = mdl.scale_features(rows, means, scales).cache()
    coefs, intercept, n = mdl.fit_logistic(scaled)
    grad = mdl.logistic_gradient(scaled, coefs, intercept)
    assert n == rows.count()
    assert max(abs(g) for g in grad) < 1e-3 * n ** 0.5


def test_train_job_appends_versions(spark, small):
    first = jobs.train_propensity_model(spark, small).first()
    second = jobs.train_propensity_model(spark, small).first()
    assert second["version"] == first["version"] + 1
    assert list(first["feature_cols"]) == ["interactions", "price", "avg_rating", "popularity_score", "user_affinity_match"]
    assert 0.0 <= first["accuracy"] <= 1.0 and first["n_test"] > 0
