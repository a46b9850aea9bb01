"""Requests joined with the run in force and with the purchases of the week after, on rows made here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from propspark.operators.time_joins import events_within, in_force
from propspark.plans import jobs

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)


def test_version_in_force(spark):
    r = random.Random(1)
    moments = [START + dt.timedelta(hours=r.randrange(24 * 60)) for _ in range(25)]
    versions = spark.createDataFrame([(m, f"v{m}") for m in set(moments)], "since timestamp, name string")
    times = [START + dt.timedelta(hours=r.randrange(-100, 24 * 80)) for _ in range(200)] + moments + [None]
    rows = spark.createDataFrame(list(enumerate(times)), "id int, at timestamp")
    got = {x["id"]: x["name"] for x in in_force(rows, versions, "at", "since").collect()}
    want = {k: None if t is None or t < min(moments) else f"v{max(m for m in moments if m <= t)}" for k, t in enumerate(times)}
    assert got == want
    assert {x["name"] for x in in_force(rows, versions.where("false"), "at", "since").collect()} == {None}
    assert in_force(rows.where("false"), versions, "at", "since").collect() == []


def test_events_within_equal_all_pairs(spark):
    r = random.Random(2)
    hours = lambda n: START + dt.timedelta(hours=n)
    events = [(r.choice("ab"), k, hours(r.randrange(500))) for k in range(300)]
    spans = [(k, r.choice("abc"), hours(s := r.randrange(-50, 500)), hours(s + r.choice([0, 1, 30, 168]))) for k in range(200)]
    found = events_within(spark.createDataFrame(spans, "span_id long, k string, start timestamp, end timestamp"), spark.createDataFrame(events, "k string, event_id long, at timestamp"), ["k"])
    got = {x["span_id"]: (x["events"], x["first_at"]) for x in found.collect()}
    want = {}
    for span, key, start, end in spans:
        inside = [at.replace(tzinfo=None) for k, _, at in events if k == key and start <= at < end]
        if inside:
            want[span] = len(inside), min(inside)
    assert got == want


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables made up for the test: three runs, two of them with one stamp, and four requests."""
    root = str(tmp_path_factory.mktemp("conversions"))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    score = lambda run, product, score: (f"predictions_{run}.csv", "u_1234", product, False, 0, 5.0, 3.0, 0.5, 0.0, score)
    write(
        [score("20260302120000_00000001", "p_1", 0.9), score("20260302120000_0000000f", "p_2", 0.8), score("20260303120000_0000000a", "p_3", 0.7), score("latest", "p_9", 0.9)],
        "file_name string, user_id string, product_id string, is_cold_start boolean, interactions long, price double, avg_rating double, popularity_score double, user_affinity_match double, recommendation_score double",
        "score_snapshots",
    )
    at = lambda days, seconds=0: START + dt.timedelta(days=days, seconds=seconds)
    asked = [(1, at(0, -1), "u_1234"), (2, at(0), "u_1234"), (3, at(1), "u_1234"), (4, at(1), "u_5678"), (5, at(1), "u_1")]
    write([(k, t, "GET /recommendation", f'{{"user_id": "{u}"}}') for k, t, u in asked], "request_id long, received_at timestamp, endpoint string, body string", "rec_requests")
    bought = [
        (1, "u_1234", "p_2", "purchase", at(0)),
        (1, "u_1234", "p_2", "purchase", at(0)),
        (2, "u_1234", "p_2", "purchase", at(7, -1)),
        (3, "u_1234", "p_2", "purchase", at(7)),
        (4, "u_1234", "p_3", "purchase", at(8)),
        (5, "u_1234", "p_3", "view", at(2)),
        (6, "u_5678", "p_7", "purchase", at(3)),
        (7, "u_5678", None, "purchase", at(3)),
    ]
    write(bought, "event_id long, user_id string, product_id string, event_type string, event_ts timestamp", "user_events")
    write([("p_7", "moda", 5.0, 3.0, 0.5, at(0)), ("p_2", "moda", 5.0, 3.0, 0.4, at(0))], "product_id string, category string, price double, avg_rating double, popularity_score double, updated_at timestamp", "products")
    return root


def test_conversions(spark, folder):
    rows = {r["request_id"]: tuple(r)[1:] for r in jobs.recommendation_conversions(spark, folder).collect()}
    naive = lambda days: (START + dt.timedelta(days=days)).replace(tzinfo=None)
    assert rows == {
        1: ("u_1234", None, True, 2, 1, 1, naive(0)),  # before the first run: the popular products; a purchase seven days later is too late
        2: ("u_1234", "0000000f", False, 1, 1, 2, naive(0)),  # the larger hash of one stamp
        3: ("u_1234", "0000000a", False, 1, 0, 0, None),
        4: ("u_5678", "0000000a", True, 2, 1, 1, naive(3)),
    }
