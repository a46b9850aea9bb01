"""A mixture of documents in which every source has a set share of the words.

Words are added up by source, sources get their targets by weight, and target over size is how
often a source's documents are repeated: each one as often as the whole part of that rate says, and
once more with the fraction as its probability, as drawn from a hash of the document.  Nothing is
drawn by chance at run time, so reruns and lost tasks give the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.functions.stats import prefix_sums
from propspark.session import bounded_broadcast, stored

# Weights of the sources by code point, in turn.
WEIGHTS = (5, 2, 1)
# Words of the mixture for each word of the documents.
SHARE = 1.5
# No source is repeated more often than this.
MOST = 2.0
# Draws that each source tries; it keeps the one that comes nearest to its target.
SEEDS = 32


def word_count(text: str) -> Column:
    """Words of a text between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), one row for each source.

    The targets add up to ``share`` times all sizes and are dealt by weight.  None exceeds ``most``
    times its source's size; what would lie above is dealt among the others, by weight again.
    ``share`` must not exceed ``most``.  A null source comes last in the order of weights.
    """
    if share > most:
        raise ValueError("the sources can't give so many words: share must not exceed most")
    ordered = sizes.withColumns({"unnamed": F.col("source").isNull(), "one": F.lit(1)}).repartitionByRange("unnamed", "source")
    ordered = stored(ordered.withColumn("part", F.spark_partition_id()), "mixing")
    ranked = prefix_sums(ordered, ["unnamed", "source"], ["one"], F.col("part"), inclusive=False)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("one_before") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight")), "mixing")

    level = None  # words for each unit of weight
    while True:
        full = F.lit(False) if level is None else F.col("source_size") * most <= F.col("weight") * level
        total, taken, free = ranked.agg(F.sum("source_size"), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        reached = ((total or 0) * share - (taken or 0) * most) / free if free else level or 0.0
        if reached == level:
            break
        level = reached
    return ranked.select("source", "source_size", F.least(F.col("source_size") * most, F.col("weight") * level).alias("target"))


def _copies(rate: Column, seed: Column | int) -> Column:
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 53)) / (1 << 53)
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def _rated(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with the row of their source in a column ``mix``."""
    sources = sources.select(F.col("source").alias("mix_source"), F.struct("*").alias("mix"))
    return docs.join(bounded_broadcast(sources), F.col("source").eqNullSafe(F.col("mix_source"))).drop("mix_source")


def plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target, rate, seed): how often to repeat the documents of each source of ``docs`` (doc_id, source, size).

    ``docs`` is read twice, so it should be a written table.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = stored(targets(sizes, weights, share, most).withColumn("rate", rate), "mixing")
    taken = [F.sum(F.col("size") * _copies(F.col("mix.rate"), seed)).alias(f"s{seed}") for seed in range(SEEDS)]
    drawn = _rated(docs.select("doc_id", "source", "size"), rated).groupBy("mix").agg(*taken)
    missed = [F.struct(F.abs(F.col(f"s{seed}") - F.col("mix.target")).alias("by"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    return stored(drawn.select("mix.*", F.least(*missed)["seed"].alias("seed")), "mixing")


def with_copies(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size) with source_size, target and ``copies``, the number of times that a mixture by `plan` takes each row.

    Rows that are the same in doc_id and size are drawn alike.
    """
    found = _rated(docs.select("doc_id", "source", "size"), sources)
    return found.select("doc_id", "source", "size", "mix.source_size", "mix.target", _copies(F.col("mix.rate"), F.col("mix.seed")).alias("copies"))


def mix(docs: DataFrame, sources: DataFrame, text: str = "text") -> DataFrame:
    """The mixture itself: every row of ``docs`` (doc_id, source, text and others) as often as a `plan` says, with unchanged columns."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(text).alias("size"))
    copies = _copies(F.col("mix.rate"), F.col("mix.seed")).cast("int")
    return _rated(rows, sources).select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
