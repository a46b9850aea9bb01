"""Latency quantiles from merged hourly summaries, against sorted latencies."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from propspark.operators import latency_summaries as summaries
from propspark.plans import jobs

START = dt.datetime(2026, 6, 28, 22, 30, tzinfo=dt.timezone.utc)  # a Sunday


def check(row, latencies):
    """Each quantile occurs, and its rank is at most 1% of all from where it should be."""
    latencies = sorted(latencies)
    n = len(latencies)
    assert row["requests"] == n
    for q in (50, 95, 99):
        ranks = [k + 1 for k, x in enumerate(latencies) if x == row[f"p{q}_ms"]]
        wanted = math.ceil(q * n / 100)
        assert ranks and max(0, ranks[0] - wanted, wanted - ranks[-1]) <= n / 100, (q, n, ranks[:1], wanted)


@pytest.fixture(scope="module")
def records():
    """Made-up latencies: a busy instance and a quiet one, some without a time or a latency."""
    r = random.Random(3)
    at = lambda: START + dt.timedelta(seconds=r.randrange(5 * 86400))
    rows = [("busy", at(), r.lognormvariate(3, 1)) for _ in range(40_000)] + [("quiet", at(), float(r.randrange(9))) for _ in range(90)]
    return rows + [("quiet", None, 1.0), ("quiet", at(), None)]


SCHEMA = "instance string, ts timestamp, latency_ms double"


def test_periods(spark, tmp_path, records):
    root = str(tmp_path / "summaries")
    summaries.store_summaries(spark.createDataFrame(records, SCHEMA), root)
    timed = [(i, t, x) for i, t, x in records if t and x is not None]
    first = min(t for _, t, _ in timed).replace(minute=0, second=0)
    midnight = lambda t: t.replace(hour=0, minute=0, second=0)
    starts = {"day": midnight, "week": lambda t: midnight(t) - dt.timedelta(days=t.weekday()), "month": lambda t: midnight(t).replace(day=1), "all": lambda t: first}
    want = {}
    for instance, t, x in timed:
        for period, start in starts.items():
            for name in (instance, "*"):
                want.setdefault((period, start(t).replace(tzinfo=None), name), []).append(x)
    rows = summaries.latencies_by_period(summaries.read_summaries(spark, root)).collect()
    assert {(r["period"], r["period_start"], r["instance"]) for r in rows} == want.keys() and len(rows) == len(want)
    for r in rows:
        check(r, want[r["period"], r["period_start"], r["instance"]])


def test_any_hours_and_late_lines(spark, tmp_path, records):
    root = str(tmp_path / "summaries")
    day = lambda t: t and (t - START.replace(hour=0, minute=0)).days
    summaries.store_summaries(spark.createDataFrame(records, SCHEMA), root)
    late = records + [("quiet", START + dt.timedelta(days=2), 1e6)] * 5
    summaries.store_summaries(spark.createDataFrame([r for r in late if day(r[1]) == 2], SCHEMA), root)
    start, end = START.replace(minute=0) + dt.timedelta(hours=9), START.replace(minute=0) + dt.timedelta(hours=60)
    rows = {r["instance"]: r for r in summaries.latencies_between(summaries.read_summaries(spark, root), start, end).collect()}
    inside = [(i, x) for i, t, x in late if t and x is not None and start <= t < end]
    for name in ("busy", "quiet", "*"):
        check(rows[name], [x for i, x in inside if name in (i, "*")])


def test_stored_log(spark, medium):
    rows = {(r["period"], r["instance"]): r for r in jobs.latency_report_by_period(spark, medium).where("period = 'all'").collect()}
    records = jobs._records(spark, medium).where("ts IS NOT NULL AND latency_ms IS NOT NULL").collect()
    for name in {r["instance"] for r in records} | {"*"}:
        check(rows["all", name], [r["latency_ms"] for r in records if name in (r["instance"], "*")])
