"""Periodic stretches against a search over all periods."""

import random

import numpy as np

from propspark.llm import repeats


def expected(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at - start + period >= max(24, 3 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up(r):
    """Words from a small set, with some stretches copied forward."""
    words = [r.randrange(r.choice([1, 2, 3, 30])) for _ in range(r.randrange(260))]
    for _ in range(r.randrange(4)):
        start, period = r.randrange(len(words) + 1), r.randrange(1, 40)
        for k in range(start + period, min(len(words), start + r.randrange(20, 160))):
            words[k] = words[k - period]
    return words


def test_equals_a_search_over_all_periods():
    r = random.Random(2)
    for _ in range(600):
        words = made_up(r)
        assert [tuple(x) for x in repeats.find_runs(np.array(words, np.uint64)).tolist()] == expected(words)


def test_transform_multiplies_polynomials():
    r = np.random.default_rng(1)
    a, b = r.integers(0, int(repeats.PRIME), (2, 16, 3)).astype(np.uint64)
    a[8:] = b[8:] = 0
    product = repeats.transform(repeats._mod(repeats.transform(a) * repeats.transform(b)), inverse=True)
    for k in range(3):
        plain = [sum(int(a[i, k]) * int(b[j - i, k]) for i in range(16) if 0 <= j - i < 16) for j in range(16)]
        assert [int(x) for x in product[:, k]] == [16 * x % int(repeats.PRIME) for x in plain]


def test_texts(spark):
    r = random.Random(4)
    texts = [None, "", " \n", "one", "ha " * 24, "ha " * 23, "é x\x1c 　y\t" * 30, "a b c " * 60_000]
    texts += [" ".join(map(str, made_up(r))) for _ in range(200)] * 2
    rows = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    want = []
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 180_000, 3)] if len(words) == 180_000 else expected(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((k // 2, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    got = [(x["doc_id"], x["n_words"], [tuple(run) for run in x["runs"]], x["collapsed"]) for x in repeats.collapse(rows).collect()]
    assert sorted(got) == sorted(want)
    assert repeats.collapse(rows.where("false")).collect() == []
