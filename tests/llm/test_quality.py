"""Quality scores: held-out accuracy, the pair sum against all pairs, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from propspark.llm import jobs, quality


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (rows.loc[rows["quality"] == k, "score"].to_numpy() for k in (1, 0))
    assert len(bad) > 50
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert (rows["predicted"] == rows["quality"]).mean() > 0.9


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.Model(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, quality.FACTORS)))
    x = quality.features(["a b c b", None, "One two"], [7.0, float("nan"), 7.0])
    for row, got in enumerate(model.margins(x)):
        at = np.flatnonzero(x.rows == row)
        want = model.bias + sum(model.weights[x.ids[i]] * x.values[i] for i in at)
        want += sum(model.factors[x.ids[i]] @ model.factors[x.ids[j]] * x.values[i] * x.values[j] for i in at for j in at if i < j)
        assert np.isclose(got, want)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", 0.0), (1, "x " * 200_000, 4e5)], "doc_id long, text string, n_chars double")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, label int")
    for given in (labels, labels.where("false")):
        score = quality.score(quality.fit_on(docs, given))
        got = [r[0] for r in docs.select(score("text", "n_chars")).collect()]
        assert len(got) == 3 and all(0 <= s <= 1 for s in got)
    assert docs.where("false").select(score("text", "n_chars"), F.lit(1)).count() == 0
