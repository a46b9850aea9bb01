"""Exact order statistics and running sums that stay distributed.

A window ordered over a whole table runs in one task.  ``prefix_sums`` splits
the work in two levels instead: rows are grouped into ordered buckets, bucket
totals (a small table) give each bucket's offset, and the running sum inside a
bucket is a window partitioned by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(
    df: DataFrame,
    order: str | list[str],
    sums: list[str],
    bucket: Column,
    partition: list[str] | tuple[str, ...] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums of ``sums`` in ``order`` within ``partition``.

    ``bucket`` must be non-decreasing along ``order`` and ``order`` unique within a
    partition.  Adds ``<c>_cum`` (this row included) or ``<c>_before`` (rows
    strictly before it).
    """
    order = [order] if isinstance(order, str) else list(order)
    part = list(partition)
    suffix = "cum" if inclusive else "before"
    end = 0 if inclusive else -1
    b = df.withColumn("_bucket", bucket)
    # Running sums inside each bucket come first; bucket offsets are joined after.
    w_row = Window.partitionBy(*part, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = b.select("*", *[F.coalesce(F.sum(c).over(w_row), F.lit(0)).alias(f"_w_{c}") for c in sums])
    totals = b.groupBy(*part, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_bucket = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(w_bucket), F.lit(0)).alias(f"_o_{c}") for c in sums],
    )
    out = within.join(offsets, [*part, "_bucket"])
    for c in sums:
        out = out.withColumn(f"{c}_{suffix}", F.col(f"_o_{c}") + F.col(f"_w_{c}"))
    return out.drop("_bucket", *[f"_o_{c}" for c in sums], *[f"_w_{c}" for c in sums])


def ks_p_value(d: Column, n1: Column, n2: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov-Smirnov p-value.

    lambda = D * sqrt(n1 n2 / (n1 + n2)); p = 2 * sum_{k=1..terms} (-1)^(k-1) exp(-2 k^2 lambda^2),
    clamped to [0, 1], and 1 when lambda < 0.2.
    """
    n1d, n2d = n1.cast("double"), n2.cast("double")
    lam = d * F.sqrt(n1d * n2d / (n1d + n2d))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0)))


def order_statistic_picks(n: Column, q: float) -> tuple[Column, Column, Column]:
    """1-based ranks (lo, hi) and weight of hi for linear interpolation at position q*(n-1)."""
    pos = (n - 1).cast("double") * F.lit(q)
    lo = F.floor(pos).cast("bigint") + 1
    frac = pos - F.floor(pos)
    return lo, F.least(lo + 1, n.cast("bigint")), frac


def exclusive_p95_picks(n: Column) -> tuple[Column, Column, Column]:
    """1-based ranks (j, j+1) and weight d/20 of the exclusive 95% quantile.

    m = 19 (n + 1), j = floor(m / 20) clamped to [1, n - 1], d = m - 20 j.
    The weight may leave [0, 1]: the method extrapolates for small n.
    """
    m = F.lit(19) * (n + 1)
    j = F.least(F.greatest(F.floor(m / 20).cast("bigint"), F.lit(1)), n - 1)
    d = m - F.lit(20) * j
    return j, j + 1, d.cast("double") / 20.0
