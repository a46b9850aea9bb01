"""Drift statistics on small samples built here, including shifted and constant ones."""

from __future__ import annotations

import pytest

from propspark.operators.drift import feature_drift_report

COLS = "interactions DOUBLE, price DOUBLE, avg_rating DOUBLE, popularity_score DOUBLE, user_affinity_match DOUBLE"


def frames(spark, base, cur):
    b = spark.createDataFrame([tuple(float(x) for x in row) for row in base], COLS)
    c = spark.createDataFrame([("r1", *(float(x) for x in row)) for row in cur], "run_hash STRING, " + COLS)
    return b, c


def by_feature(df):
    return {r["feature"]: r for r in df.collect()}


def test_shifted_samples_match_hand_computed_values(spark):
    base = [(4, 20, 2.0, 0.2, 1), (6, 25, 3.0, 0.4, 1), (9, 40, 4.5, 0.7, 0)]
    cur = [(30, 200, 1.0, 0.8, 0), (42, 300, 1.2, 0.9, 0), (50, 500, 1.4, 1.0, 0)]
    b, c = frames(spark, base, cur)
    rep = by_feature(feature_drift_report(b, c, ["run_hash"]))
    # Medians: 6 and 42, 25 and 300, 3 and 1.2, 0.4 and 0.9, 1 and 0.
    shifts = {"interactions": 6, "price": 11, "avg_rating": 0.6, "popularity_score": 1.25, "user_affinity_match": 1}
    assert {f: r["median_relative_diff"] for f, r in rep.items()} == pytest.approx(shifts)
    for f in ["interactions", "price", "avg_rating", "popularity_score"]:
        assert rep[f]["psi"] == pytest.approx(12.716860, rel=1e-6)
        assert rep[f]["ks_statistic"] == pytest.approx(1.0)
        assert rep[f]["ks_p_value"] == pytest.approx(0.099562, abs=1e-6)
        assert rep[f]["drift_detected"]
    assert rep["user_affinity_match"]["ks_statistic"] == pytest.approx(2 / 3)
    assert rep["user_affinity_match"]["ks_p_value"] == pytest.approx(0.517551, abs=1e-6)
    assert all(r["dataset_drift"] for r in rep.values())


def test_sample_against_itself_has_no_drift(spark):
    rows = [(i % 4, 10 + i, 3 + (i % 3) / 2, (i % 10) / 10, i % 2) for i in range(50)]
    b, c = frames(spark, rows, rows)
    rep = by_feature(feature_drift_report(b, c, ["run_hash"]))
    for r in rep.values():
        assert r["psi"] == pytest.approx(0.0, abs=1e-12)
        assert r["ks_statistic"] == pytest.approx(0.0)
        assert not r["drift_detected"]
        assert not r["dataset_drift"]


def test_constant_baseline_gives_zero_psi(spark):
    base = [(1, 5, 4.0, 0.5, 1)] * 6
    cur = [(2, 6, 3.0, 0.4, 0)] * 3
    b, c = frames(spark, base, cur)
    rep = by_feature(feature_drift_report(b, c, ["run_hash"]))
    assert all(r["psi"] == 0.0 for r in rep.values())
