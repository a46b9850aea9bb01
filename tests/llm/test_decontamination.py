"""Leaked benchmark items against scoring every passage with every item."""

import random
import re

import numpy as np
import pytest

from propspark.llm import decontamination as d


@pytest.fixture(scope="module")
def made_up():
    """Made-up items and documents: clean ones, whole and half items inside, and items with a new answer."""
    r = random.Random(11)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: r.choice(common) if r.random() < 0.4 else "".join(r.choices("aeioustr", k=4))
    text = lambda n: [word() for _ in range(n)]
    items = [(k, " ".join(q), " ".join(a)) for k in range(60) for q, a in [(text(r.choice([3, 12, 40, 150])), text(r.choice([5, 20])))]]
    docs = []
    for k in range(150):
        words = text(r.choice([0, 5, 100, 600]))
        _, q, a = items[r.randrange(60)]
        inside = {0: [], 1: [q, a], 2: [q] + text(12), 3: q.split()[: len(q.split()) // 3]}[k % 4]
        at = r.randrange(len(words) + 1)
        docs.append((k, " ".join(words[:at] + inside + words[at:])))
    return items, docs


def test_search_equals_scoring_all(spark, made_up):
    items, docs = made_up
    index = next(d.indexes(spark.createDataFrame(items, "item_id long, question string, answer string")))
    dense = np.zeros((len(index.terms), len(index.parts)))
    for t, (at, scores) in enumerate(zip(index.items, index.scores)):
        dense[t, at] = scores
    hits = 0
    for _, text in docs:
        words = d.words_of(text)
        terms = np.array([index.terms.get(w, -1) for w in words], dtype=np.int64)
        got = {(start, k) for start, held, blocks in index.candidates(terms) for k, _ in index.search(held, blocks)}
        want = set()
        for start in range(0, max(1, len(words) - d.STRIDE), d.STRIDE):
            held = np.unique(terms[start : start + d.PASSAGE])
            scores = dense[held[held >= 0]].sum(axis=0)
            want |= {(start, int(k)) for k in np.flatnonzero(scores >= d.THRESHOLD)}
        assert got == want
        hits += len(want)
    assert hits > 30


def test_leaks_need_question_and_answer(spark, made_up, monkeypatch):
    items, docs = made_up
    table = spark.createDataFrame(docs + [(None, docs[1][1]), (1, docs[1][1]), (900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(None, "a", "b"), (77, None, None)], "item_id long, question string, answer string")
    got = [(r["doc_id"], r["item_id"]) for r in d.matches(table, benchmark).collect()]
    held = {(i, k) for i, text in docs for k, q, a in items if f" {q} {a} " in f" {text} "}
    assert held <= set(got)
    assert all(i is None or i % 4 == 1 for i, _ in got)
    assert len([x for x in got if x[0] == 1]) == 2 and any(i is None for i, _ in got)
    monkeypatch.setattr(d, "INDEX_PARTS", 25)
    assert sorted(got, key=repr) == sorted(((r["doc_id"], r["item_id"]) for r in d.matches(table, benchmark).collect()), key=repr)
    assert d.matches(table, benchmark.where("false")).count() == 0


def test_items_that_share_an_id_and_short_items(spark):
    one, two = "which river carries the finest sand to the sea", "how many planets turn around the nearest red star"
    items = spark.createDataFrame([(1, one, "the slow one"), (1, two, "three of them"), (2, "yes", ""), (3, None, "no")], "item_id long, question string, answer string")
    docs = [(1, f"a text {one} the slow one"), (2, f"{two} three of them"), (3, "a long text that says yes once and no twice"), (4, f"{one} the slow one {two} three of them")]
    got = d.matches(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(1, 1), (2, 1), (4, 1)]
    assert {r["item_id"] for r in d.short_items(items).collect()} == {2, 3}


def test_stored_documents_that_hold_an_item_are_found(spark, medium):
    from propspark.llm import jobs

    got = {(r["doc_id"], r["item_id"]) for r in jobs.leaked_documents(spark, medium).collect()}
    items = spark.read.parquet(f"{medium}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()
    plain = lambda t: " ".join(re.findall(r"\w+", t.lower()))
    assert got == {(x["doc_id"], b["item_id"]) for x in docs for b in items if f" {plain(b['text'])} " in f" {plain(x['text'])} "}
