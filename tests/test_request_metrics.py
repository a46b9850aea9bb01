"""Request metrics, load-test summaries and metric text round trips on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from propspark.operators import load_test as lt

REC = "line_id BIGINT, instance STRING, ts TIMESTAMP, latency_ms DOUBLE, is_error BOOLEAN, is_cold_start BOOLEAN"


def records(spark, latencies, instance="a"):
    t0 = dt.datetime(2026, 6, 1)
    rows = [(i, instance, t0 + dt.timedelta(seconds=i), lat, i % 3 == 0, i % 2 == 0) for i, lat in enumerate(latencies)]
    return spark.createDataFrame(rows, REC)


def test_session_summary_exclusive_p95(spark):
    calls = spark.createDataFrame(
        [("r", "known_users", 200, 10.0, False), ("r", "known_users", 200, 20.0, False), ("r", "known_users", 200, 100.0, False),
         ("r", "known_users", None, None, None), ("r", "cold_start", 200, 7.0, True)],
        "run_id STRING, session STRING, status_code INT, latency_ms DOUBLE, cold_start_flag BOOLEAN",
    )
    got = {r["session"]: r for r in lt.session_summary(calls).collect()}
    k = got["known_users"]
    assert (k["requests"], k["ok"], k["errors"]) == (4, 3, 1)
    assert k["p50_ms"] == 20.0 and k["p95_ms"] == pytest.approx(164.0)
    c = got["cold_start"]
    assert c["p50_ms"] == 7.0 and c["p95_ms"] == 7.0 and c["cold_responses"] == 1


def test_scrape_parsing_skips_noise_and_keeps_last_repeat(spark):
    # Made-up scrape text for the test.
    body = "\n".join([
        "# HELP x y", "", "recommendations_api_errors_total 3.0", 'python_gc{generation="0"} 5',
        'recommendations_api_latency_ms{quantile="0.5"} 14.18', "recommendations_api_errors_total 4.0  ",
    ])
    scrapes = spark.createDataFrame([(1, body), (2, "")], "scrape_id BIGINT, body STRING")
    got = {(r["scrape_id"], r["name"]): r["value"] for r in lt.parse_metric_scrapes(scrapes).collect()}
    assert got == {(1, "recommendations_api_errors_total"): 4.0, (1, "recommendations_api_latency_ms_p50"): 14.18}
