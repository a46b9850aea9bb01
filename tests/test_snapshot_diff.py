"""Snapshot comparison against a row-by-row Python rendering of the tolerance rules."""

from __future__ import annotations

import math
import os

import pytest

from propspark.plans import jobs
from propspark.sources import snapshots as snap

COMPARED = ["is_cold_start", "interactions", "price", "avg_rating", "popularity_score", "user_affinity_match", "recommendation_score"]


def differs(a, b, numeric, rtol=1e-5, atol=1e-8):
    if not numeric:
        return a != b
    na, nb = a is None, b is None
    nan_a = not na and math.isnan(a)
    nan_b = not nb and math.isnan(b)
    if (na and nb) or (nan_a and nan_b):
        return False
    if na or nb or nan_a or nan_b:
        return True
    return abs(a - b) > atol + rtol * abs(b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compare_snapshots_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    raw = spark.read.parquet(f"{folder}/score_snapshots.parquet")
    runs = snap.runs_by_recency(raw)
    a = {(r["user_id"], r["product_id"]): r for r in snap.run_rows(raw, runs[1]).collect()}
    b = {(r["user_id"], r["product_id"]): r for r in snap.run_rows(raw, runs[0]).collect()}
    want = {}
    for key in set(a) | set(b):
        if key not in b:
            want[key] = ("only_a", [])
        elif key not in a:
            want[key] = ("only_b", [])
        else:
            cols = sorted(c for c in COMPARED if differs(a[key][c], b[key][c], c != "is_cold_start"))
            if cols:
                want[key] = ("differs", cols)
    got = {(r["user_id"], r["product_id"]): (r["status"], list(r["differing"])) for r in jobs.compare_snapshots(spark, folder).collect()}
    assert got == want
