"""Exact search against scoring every pair, and against its reference SQL."""

import math
import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from propspark.llm import jobs, vector_search


def brute_force(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


def answers(spark, rows, k=5):
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    df = df.select("vec_id", vector_search.quantised("v").alias("vector"))
    return {tuple(r) for r in vector_search.top_k(df, F.expr("vec_id % 50 = 0"), k).collect()}


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "BATCH_QUERIES", 7)
    r = np.random.default_rng(1)
    centres = r.normal(size=(6, 8))
    rows = [(i, (np.round(centres[i % 6] + 0.2 * r.normal(size=8), 1)).tolist()) for i in range(800)]
    rows += [(1000, None), (1001, [None] + [1.0] * 7), (1050, [math.nan] * 8), (1100, [math.inf] + [1.0] * 7), (1150, []), (1200, [0.5]), (1201, [0.25]), (None, [1.0] * 8)]
    rows += [(1250, rows[0][1]), (1251, rows[0][1])]
    assert answers(spark, rows) == brute_force(rows, 5)


def test_few_rows_and_large_numbers(spark):
    rows = [(0, [1e30, -2.0]), (1, [3e5, 1.0]), (2, [-3e5, 7.5])]
    got = answers(spark, rows)
    assert {(q, r, v) for q, r, v, _ in got} == {(0, 1, 1), (0, 2, 2)}
    assert answers(spark, [(50, [1.0])]) == set()
    assert answers(spark, [(7, [1.0])]) == set()


def test_equals_reference_sql(spark, medium):
    con = duckdb.connect()
    con.execute(f"create view embeddings as select * from '{os.path.join(medium, 'embeddings.parquet')}'")
    want = con.execute(jobs.TOP_VECTORS_SQL).fetchall()
    assert {tuple(r) for r in jobs.top_vectors(spark, medium).collect()} == set(want)
