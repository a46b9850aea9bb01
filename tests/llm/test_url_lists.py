"""Captures on lists against replaying every entry's changes."""

import datetime as dt
import random

from propspark.llm import url_lists


def day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def replay(captures, changes):
    """The lists in force for each capture, found by walking through the changes in order."""
    out = set()
    for page, url, at in set(captures):
        rest = (url or "").partition("://")[2]
        host, _, path = rest.partition("?")[0].lower().partition("/")
        host, part = host.split(":")[0], path.split("/")[0]
        names = [host[k:] for k in range(len(host)) if k == 0 or host[k - 1] == "."] + ([f"{host}/{part}"] if part else [])
        state = {}
        for name, entry, action, dated in sorted((c for c in changes if None not in c), key=lambda c: (c[3], c[2])):
            if at and dated <= at:
                state[name, entry.lower()] = action
        out.add((page, url, at, tuple(sorted({n for (n, e), a in state.items() if a == "add" and e in names}))))
    return out


def test_deep_paths_and_whole_urls(spark):
    urls = ["https://a.example/users/name/post?id=1", "https://a.example/users/other", "http://a.example/users/name/"]
    given = spark.createDataFrame([(k, u, day(3)) for k, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    entries = [("deep", "a.example/users/name"), ("whole", urls[0]), ("top", "a.example/users/")]
    listed = spark.createDataFrame([(n, e, "add", day(1)) for n, e in entries], "list_name string, entry string, action string, dated timestamp")
    rows = {r["page_id"]: r["lists"] for r in url_lists.judge(given, listed).collect()}
    assert rows == {0: ["deep", "top", "whole"], 1: ["top"], 2: ["deep", "top"]}


def test_equals_replaying_changes(spark):
    r = random.Random(4)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "d.example", "ba.example"]
    captures = [(k, f"https://{r.choice(hosts)}{r.choice(['', '/', '/x', '/X/y?z', '?q=/x'])}", day(r.randrange(20))) for k in range(400)]
    captures += [captures[0], (1, None, day(3)), (None, "https://a.example", day(3)), (2, "not a url", None), (3, "http://A.example:80/x", day(9))]
    changes = [(r.choice(["spam", "adult"]), r.choice(hosts + ["a.example/x", "Example"]), r.choice(["add", "remove"]), day(r.randrange(20))) for _ in range(60)]
    changes += [(None, "a.example", "add", day(0)), ("spam", None, "add", day(0)), ("late", "a.example", "add", None)]
    given = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(changes, "list_name string, entry string, action string, dated timestamp")
    rows = url_lists.judge(given, listed).collect()
    assert {(r["page_id"], r["url"], r["fetched_at"], tuple(r["lists"])) for r in rows} == replay(captures, changes)
    assert len(rows) == len(set(captures)) and all(r["blocked"] == bool(r["lists"]) for r in rows)
    assert url_lists.judge(given, listed.where("false")).where("blocked").count() == 0
    assert url_lists.judge(given.where("false"), listed).count() == 0
