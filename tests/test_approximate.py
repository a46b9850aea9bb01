"""Approximate profiles and quantiles stay within their stated error of exact answers."""

from __future__ import annotations

import math

import numpy as np

from propspark.plans import jobs


def test_approx_dataset_profile_within_error(spark, medium):
    raw = spark.read.parquet(f"{medium}/user_events.parquet")
    got = jobs.approx_dataset_profile(spark, medium).first()
    ids = raw.select("event_id").distinct().count()
    users = raw.where("user_id <> ''").select("user_id").distinct().count()
    products = raw.where("product_id IS NOT NULL").select("product_id").distinct().count()
    for approx, exact in [(got["event_ids_approx"], ids), (got["event_users_approx"], users), (got["event_products_approx"], products)]:
        assert abs(approx - exact) <= 0.05 * exact
    counts = np.sort(np.array([r[1] for r in raw.where("user_id <> ''").select("event_id", "user_id").distinct().groupBy("user_id").count().collect()]))
    n = len(counts)
    for q, value in [(0.5, got["events_per_user_p50"]), (0.99, got["events_per_user_p99"])]:
        lo = np.searchsorted(counts, value, side="left") + 1
        hi = np.searchsorted(counts, value, side="right")
        target = math.ceil(q * n)
        assert lo - math.ceil(0.01 * n) <= target <= hi + math.ceil(0.01 * n)
