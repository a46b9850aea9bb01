"""Sinks: snapshot round trips, serving-table replacement and refusals, report appends."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from propspark.sources import snapshots as snap
from propspark.sources import stores

ROW = "user_id STRING, product_id STRING, is_cold_start BOOLEAN, interactions BIGINT, price DOUBLE, avg_rating DOUBLE, popularity_score DOUBLE, user_affinity_match DOUBLE, recommendation_score DOUBLE"


def table(spark, pairs, score=0.5):
    return spark.createDataFrame([(u, p, False, 1, 10.0, 4.0, 0.5, 1.0, score) for u, p in pairs], ROW)


def test_snapshot_round_trip_and_no_overwrite(spark):
    root = tempfile.mkdtemp()
    rows = table(spark, [("u_1", "p_1"), ("u_2", "p_1"), ("u_2", "p_2")])
    path = snap.write_prediction_snapshot(rows, root, "20260101120000", "0a1b2c3d")
    assert path.endswith("predictions_20260101120000_0a1b2c3d")
    back = snap.read_snapshot_folder(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(Exception):
        snap.write_prediction_snapshot(rows, root, "20260101120000", "0a1b2c3d")
    assert snap.read_snapshot_folder(spark, path).count() == 3


def test_serving_table_replacement_counts(spark):
    root = tempfile.mkdtemp() + "/serving"
    old = table(spark, [("u_1", "p_1"), ("u_1", "p_2"), ("u_2", "p_1")])
    new = table(spark, [("u_1", "p_1"), ("u_3", "p_1")], 0.7)
    assert stores.replace_serving_table(spark, old, root)["inserted"] == 3
    counts = stores.replace_serving_table(spark, new, root)
    assert counts == {"written": 2, "inserted": 1, "updated": 1, "deleted": 2, "stored": 2}
    current = stores.read_serving_table(spark, root)
    assert sorted((r.user_id, r.product_id) for r in current.collect()) == [("u_1", "p_1"), ("u_3", "p_1")]


def test_refused_replacements_keep_the_old_table(spark):
    root = tempfile.mkdtemp() + "/serving"
    old = table(spark, [("u_1", "p_1")])
    stores.replace_serving_table(spark, old, root)
    with pytest.raises(stores.RefusedInput):
        stores.replace_serving_table(spark, old.where(F.lit(False)), root)
    with pytest.raises(stores.RefusedInput):
        stores.replace_serving_table(spark, table(spark, [("u_1", "p_1"), ("u_1", "p_1")]), root)
    assert stores.current_version(spark, root) == 1
    assert stores.read_serving_table(spark, root).count() == 1


def test_file_names_decide_accepted_runs(spark):
    names = ["predictions_20260602110808_16ff1a7e.csv", "predictions_latest.csv", "predictions_20260602110808_16FF1A7E.csv",
             "predictions_2026060211080_16ff1a7e.csv", "predictions_20260602110808_16ff1a7e.csv\n"]
    raw = spark.createDataFrame([(n,) for n in names], "file_name STRING")
    got = {r["file_name"]: r for r in snap.read_prediction_snapshots(raw).collect()}
    assert got[names[0]]["accepted"] and got[names[0]]["run_hash"] == "16ff1a7e"
    assert str(got[names[0]]["run_at"]) == "2026-06-02 11:08:08"
    assert [got[n]["accepted"] for n in names[1:]] == [False, False, False, False]


def test_reports_append_per_run(spark):
    root = tempfile.mkdtemp() + "/reports"
    rep = spark.createDataFrame([("aaaa0000", 0.5), ("bbbb1111", 0.7)], "run_hash STRING, precision DOUBLE")
    stores.write_monitoring_reports(rep, root)
    stores.write_monitoring_reports(rep.where("run_hash = 'aaaa0000'"), root)
    back = spark.read.parquet(root).groupBy("run_hash").count()
    assert {r[0]: r[1] for r in back.collect()} == {"aaaa0000": 2, "bbbb1111": 1}


def test_snapshot_job_round_trips_the_latest_run(spark, data_root):
    from conftest import rows_equal
    from propspark.plans import jobs

    folder = f"{data_root}/sf0.01"
    back = jobs.write_prediction_snapshot(spark, folder)
    raw = spark.read.parquet(f"{folder}/score_snapshots.parquet")
    want = snap.latest_run_rows(raw).select(*snap.SNAPSHOT_COLUMNS)
    ok, a, b, na, nb = rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])
    assert ok, (na, nb, a, b)


def test_interrupted_replacement_blocks_no_later_one(spark, tmp_path):
    table = str(tmp_path / "serving")
    rows = spark.createDataFrame([("u_1", "p_001", 0.5)], "user_id string, product_id string, recommendation_score double")
    stores.replace_serving_table(spark, rows, table)
    rows.write.parquet(f"{table}/data/version=2")
    rows.write.parquet(f"{table}/data/2-half")
    assert stores.replace_serving_table(spark, rows, table)["updated"] == 1
    assert stores.read_serving_table(spark, table).count() == 1


def test_run_hash_of_digits_stays_text(spark, tmp_path):
    reports = spark.createDataFrame([("00012345", 0.5)], "run_hash string, precision double")
    stores.write_monitoring_reports(reports, str(tmp_path / "r"))
    assert stores.read_monitoring_reports(spark, str(tmp_path / "r"), reports.schema).first()["run_hash"] == "00012345"


def test_snapshot_keeps_ids_as_they_are(spark, tmp_path):
    ids = ["u_1 ", "u_1", ' "u"\\', "a,b\nc"]
    schema = snap.SNAPSHOT_SCHEMA
    rows = spark.createDataFrame([(i, "p_001", False, 1, 1.0, 1.0, 1.0, 1.0, 0.5) for i in ids], schema)
    path = snap.write_prediction_snapshot(rows, str(tmp_path), "20260101000000", "0123abcd")
    assert sorted(r["user_id"] for r in snap.read_snapshot_folder(spark, path).collect()) == sorted(ids)
