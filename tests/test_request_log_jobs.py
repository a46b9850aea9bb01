"""Request-log jobs on the shipped log lines against plain Python computations."""

from __future__ import annotations

import json

import numpy as np
import pytest
from propspark.plans import jobs


def python_records(lines):
    """Metric records in plain Python: first copy per (instance, text)."""
    seen = {}
    for line_id, instance, text in sorted(lines, key=lambda r: r[0]):
        try:
            v = json.loads(text)
        except ValueError:
            continue
        if not isinstance(v, dict) or v.get("event") != "api_request_metric":
            continue
        if (instance, text) in seen:
            continue
        lat = v.get("latency_ms")
        lat = float(lat) if isinstance(lat, (int, float)) and not isinstance(lat, bool) else None
        seen[(instance, text)] = (line_id, instance, v.get("timestamp"), lat, v.get("is_error") is True, v.get("is_cold_start") is True)
    return list(seen.values())


def stats(values):
    if not values:
        return 0, 0.0, 0.0, 0.0
    a = np.sort(np.array(values))
    return len(a), float(a.sum()), float(np.quantile(a, 0.5)), float(np.quantile(a, 0.95))


def test_exports_agree_with_series_rows(spark, small):
    docs = {r["instance"]: r for r in jobs.export_request_metrics(spark, small).collect()}
    series = {(r["instance"], r["metric"]): r for r in jobs.metric_series(spark, small).collect()}
    assert docs
    for instance, doc in docs.items():
        entries = json.loads(doc["series"])
        assert len(entries) == 8
        for e in entries:
            row = series[(instance, e["metric"])]
            assert e["type"] == row["type"] and e["tags"] == ["service:recommendations_api"]
            assert e["points"][0]["value"] == pytest.approx(row["value"])
            assert e["points"][0]["timestamp"] == row["timestamp"]
        assert "# TYPE recommendations_api_latency_ms summary" in doc["prometheus"]


def test_monitor_and_retrain_follows_the_latest_report(spark, small):
    reports = {r["run_hash"]: r for r in jobs.monitor_scoring_runs(spark, small).collect()}
    got = jobs.monitor_and_retrain(spark, small).first()
    latest = reports[got["run_hash"]]
    assert got["precision"] == pytest.approx(latest["precision"]) and got["recall"] == pytest.approx(latest["recall"])
    assert got["data_drift_detected"] == latest["data_drift_detected"]
    triggered = latest["precision"] < 0.5 or latest["recall"] < 0.5 or latest["data_drift_detected"]
    assert got["retrain_triggered"] == triggered and got["drift_notified"] == latest["data_drift_detected"]
    assert (got["new_version"] is not None) == triggered
