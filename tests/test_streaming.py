"""Streams over shipped log lines give the batch answer, whatever the micro-batch split."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from propspark.streaming import request_log as st


@pytest.fixture(scope="module")
def shipped(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/api_log_lines.parquet")
    return lines, [r[0] for r in lines.select(F.max("line_id")).collect()][0]


def write_parts(lines, folder, bounds, first=0):
    """Write the lines in shipping order as one file per line_id range."""
    for i, (lo, hi) in enumerate(bounds, start=first):
        lines.where((F.col("line_id") > lo) & (F.col("line_id") <= hi)).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def ranges(top, n):
    step = top // n + 1
    return [(k * step, (k + 1) * step) for k in range(n)]


def test_lowest_line_counts_whatever_the_order_of_arrival(spark):
    """Made-up log lines: the same text is shipped as line 9, then as line 3."""
    def line(latency, second):
        return f'{{"event": "api_request_metric", "timestamp": "2026-01-01T00:00:{second:02d}Z", "latency_ms": {latency}, "is_error": false}}'

    rows = [[(9, "a", line(5.0, 1)), (4, "a", line(7.0, 1))], [(3, "a", line(5.0, 1)), (10, "b", "no json")]]
    src, logged, metrics = (tempfile.mkdtemp(prefix="log-") for _ in range(3))
    for k, part in enumerate(rows):
        frame = spark.createDataFrame(part, "line_id BIGINT, instance STRING, line STRING")
        frame.withColumn("shipped_at", F.current_timestamp()).coalesce(1).write.parquet(f"{src}/part={k}")
        st.start_request_log_ingest(spark, src + "/*", logged).awaitTermination()
        st.start_request_metrics(spark, src + "/*", metrics, last_n=1).awaitTermination()
    assert sorted(r["line_id"] for r in st.read_ingested(spark, logged).collect()) == [3, 4]
    (found,) = st.latest_metrics(spark, metrics).collect()
    assert (found["requests_total"], found["latency_count"], found["latency_sum_ms"]) == (2, 1, 7.0)


def test_old_texts_are_forgotten(spark):
    """Made-up log lines over three days, one of them shipped again at once and one shipped three days late."""
    def line(day, latency):
        return f'{{"event": "api_request_metric", "timestamp": "2026-01-{day:02d}T00:00:00Z", "latency_ms": {latency}, "is_error": false}}'

    batches = [[(1, line(1, 5.0)), (2, line(1, 5.0))], [(3, line(2, 6.0)), (4, line(1, 5.0))], [(5, line(9, 7.0))], [(6, line(9, 8.0)), (7, line(3, 9.0))]]
    counts = {}
    for forget_after in (None, "2 days"):
        src, root = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="metrics-")
        for k, rows in enumerate(batches):
            frame = spark.createDataFrame([(n, "a", text) for n, text in rows], "line_id BIGINT, instance STRING, line STRING")
            frame.withColumn("shipped_at", F.current_timestamp()).coalesce(1).write.parquet(f"{src}/part={k}")
            st.start_request_metrics(spark, src + "/*", root, forget_after=forget_after).awaitTermination()
        (found,) = st.latest_metrics(spark, root).collect()
        counts[forget_after] = found["requests_total"]
    assert counts == {None: 5, "2 days": 4}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").count("RocksDB") == 0
