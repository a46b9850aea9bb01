"""Targets against plain arithmetic, and mixtures that come near them."""

import pytest

from propspark.llm import mixing


def dealt(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Deal by weight, cap, and deal what lies above again, until nothing does."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        free = [s for s in names if target[s] < most * sizes[s]]
        total = sum(weight[s] for s in free)
        target |= {s: target[s] + left * weight[s] / total for s in free}
        left = sum(max(0, target[s] - most * sizes[s]) for s in free)
        target |= {s: min(target[s], most * sizes[s]) for s in free}
    return target


@pytest.mark.parametrize("sizes", [{"a": 10}, {"a": 1000, "B": 10, "é": 500, "": 7, None: 300, "😀": 0, "￮": 90}, {f"s{k}": k * k for k in range(40)}, {"a": 0, "b": 0}])
def test_targets(spark, sizes):
    found = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(dealt(sizes))


def test_more_than_the_sources_have(spark):
    with pytest.raises(ValueError, match="share"):
        mixing.targets(spark.createDataFrame([("a", 1)], "source string, source_size long"), share=3.0)


def documents(spark):
    """Made-up documents of very different lengths, some twice, with columns named like those of the mixture."""
    texts = [(k // 2 if k < 20 else k, None if k % 17 == 0 else "w " * (k * k % 400), ("big", "big", "mid", "low", None)[k % 5], 0.5, k) for k in range(1500)]
    return spark.createDataFrame(texts, "doc_id long, text string, source string, target double, mix int")


def test_mixture(spark):
    docs = documents(spark)
    sized = docs.withColumn("size", mixing.word_count("text"))
    plan = mixing.plan(sized)
    rows = mixing.with_copies(sized.repartition(5), plan).collect()
    assert len(rows) == 1500
    taken = {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    assert taken == pytest.approx({r["source"]: r["target"] for r in rows}, rel=0.01)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.with_copies(sized, mixing.plan(sized)).collect()))

    mixed = mixing.mix(docs, plan)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in rows)


def test_empty_table(spark):
    sized = documents(spark).where("false").withColumn("size", mixing.word_count("text"))
    assert mixing.with_copies(sized, mixing.plan(sized)).collect() == []
