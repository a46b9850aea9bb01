"""Value counts that are kept up to date, against full recounts."""

from __future__ import annotations

from propspark.operators import drift, features
from propspark.plans import monitoring


def test_counts_after_each_update_equal_a_recount(spark, tmp_path):
    # Made-up events; the third batch moves u_1's favourite category, and the last is only outside the catalog.
    catalog = spark.createDataFrame([("p_1", "moda", 10.0, 4.0, 0.5), ("p_2", "casa", 20.0, 4.0, 0.5)], "product_id string, category string, price double, avg_rating double, popularity_score double")
    batches = [[("u_1", "p_1"), ("u_1", "p_2"), ("u_2", "p_2")], [("u_2", "p_2"), ("u_3", "p_1")], [("u_1", "p_2")], [], [("u_4", "p_9")]]
    seen, root = [], str(tmp_path / "baseline")
    for batch in batches:
        rows = [(len(seen) + k, u, p, "view") for k, (u, p) in enumerate(batch)]
        seen += rows
        schema = "event_id long, user_id string, product_id string, event_type string"
        before = {(r["feature"], r["value"]): r["n"] for r in monitoring.read_drift_baseline(spark, root).collect()}
        changed = monitoring.update_drift_baseline(spark, spark.createDataFrame(rows, schema), catalog, root).collect()
        recount = drift.value_counts(features.training_dataset(spark.createDataFrame(seen, schema), catalog), []).collect()
        now = {(r["feature"], r["value"]): r["n"] for r in recount}
        assert {(r["feature"], r["value"]): r["n"] for r in monitoring.read_drift_baseline(spark, root).collect()} == now
        assert {(r["feature"], r["value"]): (r["previous_rows"], r["rows"]) for r in changed} == {
            k: (before.get(k, 0), now.get(k, 0)) for k in before.keys() | now.keys() if before.get(k, 0) != now.get(k, 0)
        }
    stored = monitoring.read_drift_baseline(spark, root)
    shift = drift.median_shift(stored, stored.selectExpr("'a' AS run", "*"), ["run"])
    assert {r["median_relative_diff"] for r in shift.collect()} == {0.0}
