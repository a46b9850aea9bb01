"""The standardised logistic model as plain column arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model inputs, in the order the coefficients are stored.
FEATURES = ["interactions", "price", "avg_rating", "popularity_score", "user_affinity_match"]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: scaler (means, scales), coefficients and intercept per feature order."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float
    features: tuple[str, ...] = tuple(FEATURES)

    def margin(self) -> Column:
        z = F.lit(float(self.intercept))
        for name, mean, scale, coef in zip(self.features, self.means, self.scales, self.coefficients):
            z = z + F.lit(float(coef)) * ((F.col(name).cast("double") - F.lit(float(mean))) / F.lit(float(scale)))
        return z

    def probability(self) -> Column:
        """Positive-class probability, 1 / (1 + exp(-margin))."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))


# A fixed, hand-set model used by the scoring queries that do not train first.
FIXED_MODEL = LogisticModel(
    means=(0.8, 250.0, 3.3, 0.3, 0.2),
    scales=(2.5, 400.0, 1.0, 0.25, 0.4),
    coefficients=(0.6, -0.3, 0.15, 0.25, 0.3),
    intercept=-1.0,
)
