"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from propspark.llm import jaccard


def brute_force(rows, n, percent):
    """(doc_id, set size, smallest linked doc_id) by comparing every pair."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(n, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if size else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {(i, len(s), top(i)) for i, s in sets.items()}


def edited_copies(seed, count):
    """Made-up texts: a few sources, copies with changed, dropped and added words, and shared passages."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdef", k=4))
    sources = [[word() for _ in range(r.choice([3, 9, 14, 40, 90, 300]))] for _ in range(12)]
    passage = [word() for _ in range(30)]
    rows = []
    for i in range(count):
        words = list(r.choice(sources))
        for _ in range(r.choice([0, 0, 1, 2, 5, 12])):
            at = r.randrange(len(words))
            words[at : at + r.choice([0, 1])] = [word()] if r.random() < 0.7 else []
            words = words or [word()]
        if r.random() < 0.3:
            words += passage
        rows.append((i * 7 + 3, " ".join(words)))
    odd = [(1, None), (2, ""), (4, " \t\n "), (5, "one"), (6, "ONE"), (8, "a b c"), (9, "a B c"), (11, "É x"), (12, "é x")]
    return rows + odd


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, n, percent):
    rows = edited_copies(n, 260)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in jaccard.similar_groups(docs, n, percent).collect()}
    assert got == brute_force(rows, n, percent)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    rows = edited_copies(5, 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in jaccard.similar_groups(docs, 4, 85).collect()}
    assert got == brute_force(rows, 4, 85)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_tiles(spark, percent):
    r = np.random.default_rng(percent)
    levels = jaccard.frequency_levels(r.pareto(1, 1 << jaccard.COUNTER_BITS))
    least = [x[0] for x in spark.range(12_000).orderBy("id").select(jaccard.shared_tiles(F.col("id"), percent)).collect()]
    found = 0
    for size in [1, 2, 6, 7, 9, 13, 20, 50, 200, 900, 4000]:
        for _ in range(60):
            one = np.unique(r.integers(0, 2**64, size, dtype=np.uint64))
            most = int(size * (100 - percent) / percent)
            gone = int(r.integers(0, most // 2 + 1))
            new = r.integers(0, 2**64, int(r.integers(0, most + 1)), dtype=np.uint64)
            two = np.unique(np.r_[r.permutation(one)[gone:], new])
            shared = len(np.intersect1d(one, two))
            if 100 * shared >= percent * (len(one) + len(two) - shared):
                tiles = len(np.intersect1d(jaccard.tile_keys(one, percent, levels), jaccard.tile_keys(two, percent, levels)))
                assert tiles >= max(least[len(one)], least[len(two)])
                found += 1
    assert found > 300


def test_rows_that_share_a_band():
    """Cut into batches anywhere, the same rows come out; the first and the last one always do."""
    rows = [(1, 10, 1), (2, 10, 2), (2, 12, 3), (2, 20, 4), (3, 5, 5), (3, 5, 6), (3, 6, 7), (4, 9, 8), (5, 9, 9)]
    for cut in range(len(rows) + 1):
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], list("abc")) for part in (rows[:cut], rows[cut:]) if part]
        out = [d for b in jaccard._shared_rows(80)(iter(batches)) for d in b.column(0).to_pylist()]
        assert out == [1, 2, 3, 5, 6, 7, 9]


def test_odd_rows_and_columns(spark):
    rows = [(1, "a b c d", 5), (1, "a b c d", 6), (None, "a b c d", 7), (None, None, 8), (2, "A B C D", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    got = sorted(map(tuple, jaccard.similar_groups(docs, 4, 85).collect()), key=repr)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 0, None), (None, 1, None)]
    assert jaccard.similar_groups(docs.where("false"), 4, 85).count() == 0


def test_common_passages_make_no_candidates(spark, monkeypatch):
    """Made-up texts that share a third of their words, and few of which are copies."""
    r = random.Random(8)
    words = lambda n: [f"w{r.randrange(10**9)}" for _ in range(n)]
    passage, linked = words(100), []
    texts = [words(200) + passage for _ in range(400)]
    texts += [t[:150] + words(1) + t[151:] for t in texts[:20]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(jaccard, "_group_links", lambda groups, members, percent, f=jaccard._group_links: linked.append(groups.count()) or f(groups, members, percent))
    components = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(docs, 5, 80).collect()}
    assert components == {k: k if k < 400 else k - 400 for k in range(420)}
    assert linked == [40]
