"""Backoff scores against counting in plain Python."""

import math
import random
from collections import Counter

import pytest

from propspark.llm import language_model as lm


def brute_force(rows):
    texts = [(i, (t or "").lower().split()) for i, t in rows]
    words = Counter(w for _, t in texts for w in t)
    total = sum(words.values())
    pairs = Counter(p for _, t in texts for p in zip(t, t[1:]))
    out = {}
    for i, t in texts:
        n, s = out.get(i, (0, 0.0))
        own, own_pairs = Counter(t), Counter(zip(t, t[1:]))
        for v, w in zip([None, *t], t):
            if together := pairs[v, w] - own_pairs[v, w]:
                s += math.log(together / (words[v] - own[v]))
            else:
                s += math.log(lm.BACKOFF * max(lm.UNSEEN, words[w] - own[w]) / max(1, total - len(t)))
        out[i] = (n + len(t), s)
    return out


@pytest.mark.parametrize("block, parts", [(lm.BLOCK, lm.PARTS), (300, 7)])
def test_equals_plain_counting(spark, monkeypatch, block, parts):
    monkeypatch.setattr(lm, "BLOCK", block)
    monkeypatch.setattr(lm, "PARTS", parts)
    r = random.Random(6)
    words = [f"{'Éa'[k % 2]}w{k}" for k in range(60)]
    rows = [(k, " ".join(words[int(60 * r.random() ** 2)] for _ in range(r.randrange(40)))) for k in range(2000)]
    rows += [(5000, None), (5001, ""), (None, "aw1 aw3"), (None, "aw1 aw3 aw5"), (5, "aw1 aw3"), (5002, "aw1 aw3 " * 20_000), (5003, "once only")]
    got = {x["doc_id"]: x for x in lm.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for i, (n, s) in want.items():
        assert got[i]["n_words"] == n and math.isclose(got[i]["log_score"], s, rel_tol=1e-9, abs_tol=1e-9)
        assert (got[i]["mean_log_score"] is None) == (n == 0)


def test_rare_words_count_and_noise_scores_lowest(spark):
    common = "the cat sat on the mat and the dog lay by the door " * 20_000
    # Made-up noise: words that no other text holds.
    rows = [(0, common), (1, common), (2, "the zebu sat"), (3, "a zebu"), (4, "a gnu"), (5, "qx1 zv2 kj3 qx1 zv2 kj3")]
    got = {x["doc_id"]: x["mean_log_score"] for x in lm.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(got, key=got.get) == 5
    assert got[3] > got[4]


def test_no_documents(spark):
    assert lm.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert lm.score(spark.createDataFrame([(1, " ")], "doc_id long, text string").repartition(3)).first()["n_words"] == 0
