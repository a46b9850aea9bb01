"""Training the propensity model: stratified hold-out split, scaler, L2 logistic fit.

Only model parameters and a few counts reach the driver.  The fit is MLlib's
distributed L-BFGS: gradients are summed on the executors.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.functions.scoring import FEATURES, LogisticModel
from propspark.functions.stats import prefix_sums


class TrainingError(ValueError):
    """Raised when the training data cannot produce a model."""


def class_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) shared by largest remainder.

    Ties in the remainder go to the larger class, then to the smaller label.
    """
    n = sum(counts.values())
    total = math.ceil(test_size * n - 1e-12)
    shares = {c: total * k / n for c, k in counts.items()}
    quotas = {c: int(math.floor(s)) for c, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(shares[c] - quotas[c]), -counts[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, label: str = "purchased", test_size: float = 0.2, seed: int = 42, keys=("user_id", "product_id")) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping class shares in the test set.

    Rows are ordered within their class by a seeded hash of their keys; the
    first ``quota`` rows of each class are the test set.  The rank comes from a
    bucketed prefix sum (hash buckets), so no class is sorted in a single task.
    A class with fewer than two rows is an error.
    """
    counts = {int(r[0]): int(r[1]) for r in rows.groupBy(label).count().collect()}
    if len(counts) < 2 or min(counts.values()) < 2:
        raise TrainingError(f"each class needs at least two rows, got {counts}")
    quotas = class_quotas(counts, test_size)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    keyed = rows.withColumn("_h", h).withColumn("_one", F.lit(1))
    ranked = prefix_sums(keyed, ["_h", *keys], ["_one"], F.shiftright(F.col("_h"), 52), partition=[label])
    quota = F.lit(None).cast("bigint")
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return ranked.withColumn("split", F.when(F.col("_one_cum") <= quota, "test").otherwise("train")).drop("_h", "_one", "_one_cum")


def fit_scaler(rows: DataFrame, features: list[str] = FEATURES) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation per feature; a constant feature gets scale 1."""
    row = rows.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features],
    ).first()
    means = [float(row[f"m_{f}"]) for f in features]
    scales = [float(row[f"s_{f}"]) if row[f"s_{f}"] and row[f"s_{f}"] > 0 else 1.0 for f in features]
    return means, scales


def scaler_frame(spark, means, scales, features: list[str] = FEATURES) -> DataFrame:
    return spark.createDataFrame(
        [(f, i + 1, float(m), float(s)) for i, (f, m, s) in enumerate(zip(features, means, scales))],
        "feature STRING, position INT, mean DOUBLE, scale DOUBLE",
    )


def scale_features(rows: DataFrame, means, scales, features: list[str] = FEATURES) -> DataFrame:
    """Replace each feature by (x - mean) / scale."""
    out = rows
    for f, m, s in zip(features, means, scales):
        out = out.withColumn(f, (F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s)))
    return out


def fit_logistic(scaled: DataFrame, label: str = "purchased", c: float = 1.0, max_iter: int = 1000, features: list[str] = FEATURES) -> tuple[list[float], float, int]:
    """Minimise C * sum(log-loss) + 0.5 * ||w||^2 with an unpenalised intercept.

    MLlib minimises mean log-loss + regParam/2 * ||w||^2, so regParam = 1/(C n)
    gives the same minimiser; inputs are already standardised.
    """
    n = scaled.count()
    if n == 0:
        raise TrainingError("no training rows")
    data = VectorAssembler(inputCols=features, outputCol="_x").transform(scaled.select(*features, F.col(label).cast("double").alias("_y")))
    lr = LogisticRegression(
        featuresCol="_x",
        labelCol="_y",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-12,
    )
    model = lr.fit(data)
    return [float(v) for v in model.coefficients.toArray()], float(model.intercept), n


def logistic_gradient(scaled: DataFrame, coefficients, intercept, label: str = "purchased", c: float = 1.0, features: list[str] = FEATURES) -> list[float]:
    """Gradient of the training objective at (coefficients, intercept): intercept first."""
    z = F.lit(float(intercept))
    for f, w in zip(features, coefficients):
        z = z + F.lit(float(w)) * F.col(f)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    r = p - F.col(label).cast("double")
    row = scaled.agg(F.sum(r).alias("b"), *[F.sum(r * F.col(f)).alias(f) for f in features]).first()
    return [c * row["b"]] + [c * row[f] + w for f, w in zip(features, coefficients)]


def as_model(means, scales, coefficients, intercept) -> LogisticModel:
    return LogisticModel(tuple(means), tuple(scales), tuple(coefficients), float(intercept))
