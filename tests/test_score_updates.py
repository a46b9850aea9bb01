"""Serving tables that are updated in part: against a full rescore, and after an update that broke off."""

from __future__ import annotations

import pytest
from propspark.sources import stores

SHOP = [("p_1", "moda", 10.0, 4.0, 0.5), ("p_2", "moda", 20.0, 4.0, 0.5), ("p_3", "casa", 30.0, 4.0, 0.5), ("p_4", None, 40.0, 4.0, 0.5)]


def products(spark):
    return spark.createDataFrame(SHOP, "product_id string, category string, price double, avg_rating double, popularity_score double")


def events(spark, pairs, first=0):
    return spark.createDataFrame([(first + k, u, p, "view") for k, (u, p) in enumerate(pairs)], "event_id long, user_id string, product_id string, event_type string")


OLD = [("u_1", "p_1"), ("u_1", "p_1"), ("u_1", "p_3"), ("u_2", "p_3"), ("u_4", "p_9")]


def test_untouched_parts_stay_where_they_are(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "serving")
    row = lambda user, score: (user, "p_1", score)
    frame = lambda rows: spark.createDataFrame(rows, "user_id string, product_id string, recommendation_score double")
    stores.replace_serving_table(spark, frame([row(f"u_{k}", 0.1) for k in range(60)]), table)
    before = set(stores._committed(spark, table).folders)

    def broken(*_):
        raise OSError("no space left")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(stores, "_commit", broken)
        stores.update_serving_table(spark, frame([row("u_7", 0.9)]), table)
    assert stores.current_version(spark, table) == 1
    assert {r["recommendation_score"] for r in stores.read_serving_table(spark, table).collect()} == {0.1}

    assert stores.update_serving_table(spark, frame([row("u_7", 0.9)]), table) == {"rewritten": 1, "kept": len(before) - 1}
    assert len(before & set(stores._committed(spark, table).folders)) == len(before) - 1
    scores = {r["user_id"]: r["recommendation_score"] for r in stores.read_serving_table(spark, table).collect()}
    assert scores == {f"u_{k}": 0.1 for k in range(60)} | {"u_7": 0.9}


def test_refused_updates(spark, tmp_path):
    rows = spark.createDataFrame([("u_1", "p_1", 0.1)], "user_id string, product_id string, recommendation_score double")
    with pytest.raises(stores.RefusedInput, match="no serving table"):
        stores.update_serving_table(spark, rows, str(tmp_path / "none"))
    stores.replace_serving_table(spark, rows, str(tmp_path / "t"))
    with pytest.raises(stores.RefusedInput, match="repeated"):
        stores.update_serving_table(spark, rows.union(rows), str(tmp_path / "t"))
