"""Feature drift between a baseline sample and current samples: median shift, PSI, KS.

Both samples are first reduced to value counts per feature.  Every statistic
below is then computed exactly from those small frequency tables: order
statistics are located by integer rank (no floating position rounding), so
results do not depend on how the raw rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.functions.scoring import FEATURES
from propspark.functions.stats import ks_p_value
from propspark.session import cut_lineage

DECILES = [(i, 10) for i in range(11)]


def value_counts(sample: DataFrame, keys: list[str], features: list[str] = FEATURES) -> DataFrame:
    """(keys..., feature, value, n): rows per distinct value of each feature."""
    # Rows with equal features are counted first: most repeat, and each becomes one row per feature.
    long = sample.groupBy(*keys, *features).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_rows",
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ).alias("kv"),
    ).select(*keys, "_rows", "kv.feature", "kv.value")
    return long.groupBy(*keys, "feature", "value").agg(F.sum("_rows").alias("n"))


def rank_quantiles(counts: DataFrame, keys: list[str], fractions: list[tuple[int, int]]) -> DataFrame:
    """Linearly interpolated quantiles at 0-based positions (n-1)*num/den, per group.

    ``counts`` is (keys..., value, n).  Returns (keys..., total, q_0, q_1, ...).
    """
    w_cum = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    c = counts.withColumn("_cum", F.sum("n").over(w_cum)).withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
    last = F.col("total") - 1
    aggs = []
    for i, (num, den) in enumerate(fractions):
        r = F.floor(last * num / den).cast("bigint")
        r_hi = F.least(r + 1, last)
        aggs.append(F.min(F.when(F.col("_cum") > r, F.col("value"))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("_cum") > r_hi, F.col("value"))).alias(f"_hi{i}"))
    grouped = c.groupBy(*keys, "total").agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("total")]
    for i, (num, den) in enumerate(fractions):
        frac = F.pmod(last * num, F.lit(den)).cast("double") / den
        out.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q_{i}"))
    return grouped.select(*out)


def median_shift(base_counts: DataFrame, cur_counts: DataFrame, keys: list[str], threshold: float = 0.5) -> DataFrame:
    base = rank_quantiles(base_counts, ["feature"], [(1, 2)]).select("feature", F.col("q_0").alias("training_median"))
    cur = rank_quantiles(cur_counts, [*keys, "feature"], [(1, 2)]).select(*keys, "feature", F.col("q_0").alias("prediction_median"))
    diff = F.abs(F.col("prediction_median") - F.col("training_median")) / F.greatest(F.abs(F.col("training_median")), F.lit(1e-9))
    return cur.join(F.broadcast(base), "feature").select(
        *keys,
        "feature",
        "training_median",
        "prediction_median",
        diff.alias("median_relative_diff"),
        (diff > threshold).alias("median_drift_detected"),
    )


def psi(base_counts: DataFrame, cur_counts: DataFrame, keys: list[str], buckets: int = 10, threshold: float = 0.25) -> DataFrame:
    """Population stability index on the baseline's quantile edges.

    Edges are the distinct baseline quantiles at i/buckets; bins are [e_k, e_k+1)
    with the last one closed.  Values outside the edges fall in no bin but stay
    in the denominator; shares are floored at 1e-6 and empty bins are kept.
    """
    fractions = [(i, buckets) for i in range(buckets + 1)]
    edges = rank_quantiles(base_counts, ["feature"], fractions).select(
        "feature",
        F.col("total").alias("n_base"),
        F.array_distinct(F.array(*[F.col(f"q_{i}") for i in range(buckets + 1)])).alias("edges"),
    )
    edges = F.broadcast(edges)

    def binned(counts: DataFrame, ks: list[str]) -> DataFrame:
        v = F.col("value")
        m = F.size("edges")
        idx = F.size(F.filter("edges", lambda e: e <= v)) - 1
        inside = (v >= F.element_at("edges", 1)) & (v <= F.element_at("edges", -1))
        return (
            counts.join(edges.select("feature", "edges"), "feature")
            .withColumn("bin", F.when(inside, F.least(idx, m - 2)))
            .where(F.col("bin").isNotNull())
            .groupBy(*ks, "feature", "bin")
            .agg(F.sum("n").alias("in_bin"))
        )

    cur_totals = cur_counts.groupBy(*keys, "feature").agg(F.sum("n").alias("n_cur"))
    bins = cur_totals.join(edges, "feature").select(
        *keys,
        "feature",
        "n_cur",
        "n_base",
        F.size("edges").alias("m"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))).alias("bin"),
    )
    e_bins = binned(base_counts, []).withColumnRenamed("in_bin", "base_in_bin")
    a_bins = binned(cur_counts, keys).withColumnRenamed("in_bin", "cur_in_bin")
    floor = F.lit(1e-6)
    e = F.greatest(F.coalesce(F.col("base_in_bin"), F.lit(0)) / F.col("n_base"), floor)
    a = F.greatest(F.coalesce(F.col("cur_in_bin"), F.lit(0)) / F.col("n_cur"), floor)
    terms = (
        bins.join(e_bins, ["feature", "bin"], "left")
        .join(a_bins, [*keys, "feature", "bin"], "left")
        .withColumn("term", F.when(F.col("m") >= 2, (a - e) * F.log(a / e)).otherwise(F.lit(0.0)))
    )
    value = F.abs(F.sum("term"))
    return terms.groupBy(*keys, "feature").agg(value.alias("psi")).withColumn("psi_drift_detected", F.col("psi") > threshold)


def ks_test(base_counts: DataFrame, cur_counts: DataFrame, keys: list[str], alpha: float = 0.05) -> DataFrame:
    """Two-sample KS statistic over all observed values and its asymptotic p-value."""
    groups = cur_counts.select(*keys, "feature").distinct()
    base = groups.join(base_counts.select("feature", "value", F.col("n").alias("nb")), "feature")
    both = base.join(cur_counts.withColumnRenamed("n", "nc"), [*keys, "feature", "value"], "full_outer").fillna(0, ["nb", "nc"])
    g = [*keys, "feature"]
    w_all = Window.partitionBy(*g)
    w_cum = w_all.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cdf = both.select(
        *g,
        (F.sum("nb").over(w_cum) / F.sum("nb").over(w_all)).alias("fb"),
        (F.sum("nc").over(w_cum) / F.sum("nc").over(w_all)).alias("fc"),
        F.sum("nb").over(w_all).alias("n1"),
        F.sum("nc").over(w_all).alias("n2"),
    )
    stat = cdf.groupBy(*g).agg(
        F.max(F.abs(F.col("fb") - F.col("fc"))).alias("ks_statistic"),
        F.first("n1").alias("n1"),
        F.first("n2").alias("n2"),
    )
    p = ks_p_value(F.col("ks_statistic"), F.col("n1"), F.col("n2"))
    return stat.select(*g, "ks_statistic", p.alias("ks_p_value")).withColumn("ks_drift_detected", F.col("ks_p_value") < alpha)


def feature_drift_report(
    baseline: DataFrame,
    current: DataFrame,
    keys: list[str],
    median_threshold: float = 0.5,
    psi_threshold: float = 0.25,
    alpha: float = 0.05,
) -> DataFrame:
    """One row per key and feature with all three tests; a key drifts when any feature does.

    The two frequency tables are computed once and materialised in the shared
    checkpoint folder: they are small (distinct values per feature), all three
    tests read them, and the large samples are then scanned exactly once.
    """
    base_counts = cut_lineage(value_counts(baseline, []))
    cur_counts = cut_lineage(value_counts(current, keys))
    g = [*keys, "feature"]
    rep = (
        median_shift(base_counts, cur_counts, keys, median_threshold)
        .join(psi(base_counts, cur_counts, keys, threshold=psi_threshold), g)
        .join(ks_test(base_counts, cur_counts, keys, alpha), g)
    )
    drift = F.col("median_drift_detected") | F.col("psi_drift_detected") | F.col("ks_drift_detected")
    rep = rep.withColumn("drift_detected", drift)
    return rep.withColumn("dataset_drift", F.max(F.col("drift_detected").cast("int")).over(Window.partitionBy(*keys)) == 1).select(
        *keys,
        "feature",
        "training_median",
        "prediction_median",
        "median_relative_diff",
        "median_drift_detected",
        "psi",
        "psi_drift_detected",
        "ks_statistic",
        "ks_p_value",
        "ks_drift_detected",
        "drift_detected",
        "dataset_drift",
    )
