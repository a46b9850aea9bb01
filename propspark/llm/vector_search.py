"""Exact top-k search by integer inner product, pruning whole blocks of vectors.

Vectors are dealt into shards of bounded size, and every shard meets every batch of queries
once.  Within a shard, vectors are ordered so that similar ones lie together and cut into
blocks.  A block keeps the largest and smallest value of every component; the sum over
components of the larger product with the query bounds every score in the block.  Each query
visits its blocks from the highest bound down and stops at the first block whose bound is
below its k-th best score so far.  The shards' answers are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.session import ship_by_value, stored

SHARD_ROWS = 8192
BATCH_QUERIES = 2048
BLOCK_ROWS = 64
# Products of integers up to this size, summed, are exact in a double.
EXACT = 2.0**53


def quantised(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) of every component, kept within 64 bits; null if any is null or not finite."""
    whole = F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_k_in_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's k best vectors; equal scores go to the smaller id."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    exact = np.float64 if largest < EXACT else object
    # Ordered by their strongest components, vectors that point the same way share a block.
    lead = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :2]
    rows = np.arange(len(vectors))
    order = np.lexsort((ids, vectors[rows, lead[:, -1]] > 0, lead[:, -1], vectors[rows, lead[:, 0]] > 0, lead[:, 0]))
    vectors, ids = vectors[order], ids[order]
    starts = np.arange(0, len(vectors), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    if exact is object:
        bounds = bounds * (1 + 1e-12 * np.sign(bounds)) + 1
        queries, vectors = (np.array([[int(x) for x in v] for v in m], dtype=object) for m in (queries, vectors))
    visit = np.argsort(-bounds, axis=1, kind="stable")
    best_scores = np.full((len(queries), k), -np.inf, dtype=exact)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        active = active[bounds[active, visit[active, step]] >= best_scores[active, k - 1]]
        if not len(active):
            break
        turn = visit[active, step]
        for block in np.unique(turn):
            who = active[turn == block]
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = queries[who] @ vectors[part].T
            scores = np.where(query_ids[who][:, None] == ids[part][None, :], -np.inf, scores)
            scores = np.concatenate([best_scores[who], scores], axis=1)
            names = np.concatenate([best_ids[who], np.broadcast_to(ids[part], (len(who), len(ids[part])))], axis=1)
            by_id = np.argsort(names, axis=1, kind="stable")
            scores, names = np.take_along_axis(scores, by_id, 1), np.take_along_axis(names, by_id, 1)
            keep = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best_scores[who], best_ids[who] = np.take_along_axis(scores, keep, 1), np.take_along_axis(names, keep, 1)
    most = np.iinfo(np.int64).max
    return [
        (int(q), int(v), max(-most - 1, min(most, int(s))))
        for q, scores, names in zip(query_ids, best_scores, best_ids)
        for s, v in zip(scores, names)
        if s != -np.inf
    ]


def _search(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["query"].to_numpy()
        width = rows["vector"].map(len).to_numpy()
        found = []
        for size in np.unique(width[asked]):
            q, v = rows[asked & (width == size)], rows[~asked & (width == size)]
            if len(v):
                found += top_k_in_shard(np.stack(q["vector"]), q["vec_id"].to_numpy(), np.stack(v["vector"]), v["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest integer inner product.

    ``vectors`` has vec_id and vector (see `quantised`); ``is_query`` picks the rows that ask.
    Every row except those with the query's own vec_id is a candidate.  Rows whose id or vector
    is null take no part, vectors of different lengths never match, and scores beyond 64 bits
    are returned as the nearest 64-bit integer.  A candidate repeated under one vec_id counts
    once, with its highest score; a repeated query is answered once.
    """
    ship_by_value(__name__)
    named = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows = stored(vectors.where(named).select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector", is_query.alias("query")), "vector_search")
    n, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, batches = -(-n // SHARD_ROWS), -(-asked // BATCH_QUERIES)
    if not asked:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("bigint").alias("score")).limit(0)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    deal = lambda count: F.expr(f"cast(pmod(xxhash64(vec_id), {count}) as int)")
    candidates = rows.select("vec_id", "vector", F.lit(False).alias("query"), deal(shards).alias("shard"), every(batches).alias("batch"))
    queries = rows.where("query").select("vec_id", "vector", "query", every(shards).alias("shard"), deal(batches).alias("batch"))
    found = candidates.unionByName(queries).groupBy("shard", "batch").applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
