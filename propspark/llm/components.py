"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.session import cut_lineage

EDGES_PER_PARTITION = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component being the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours are
    tied to its smallest neighbour, then its smaller neighbours are.  Both keep the
    graph's connectivity and shorten every path to the smallest node, so the number of
    rounds grows with the logarithm of the component size.  Neighbour lists are never
    gathered: a round is a grouped minimum and a join, which adaptive execution splits
    when one node has very many neighbours.  Few edges are kept in few partitions.  Edges
    with a null end are ignored.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = cut_lineage(pairs.where("a <> b and a is not null and b is not null").distinct())
    state = lambda edges: tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
    before = state(pairs)
    while True:
        parts = 1 + before[0] // EDGES_PER_PARTITION
        pairs = pairs.coalesce(parts)
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(parts)
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a").select(F.expr("if(b = low, a, b)").alias("a"), F.col("low").alias("b"))
        pairs = cut_lineage(near.coalesce(parts).distinct().coalesce(parts))
        now = state(pairs)
        if now == before:
            roots = pairs.select(F.col("b").alias("node")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node")))
        before = now
