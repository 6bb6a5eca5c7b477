"""Z-score standardization using training statistics, safe across the full range of doubles.

Squaring overflows above about 1e154 and underflows below 1e-162. Very large and very small values
are therefore aggregated separately, each with its own scale factor (Blue, 1978), and the three sets
of moments are pooled using ``Decimal``. This still takes one pass and leaves other values unscaled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, stddev_pop

from starcast.functions.numeric import (
    MAX_DOUBLE,
    clamp_to_finite,
    snap_to_zero,
    sql_double,
)
from starcast.sources.filesystem import Folder

# Relative tolerance: merging partial means gives a constant column a stddev of about this fraction
# of its value.
MIN_STDDEV = 1e-12

# Magnitudes above this are divided by its square; those below its inverse are multiplied by it.
_MAX_SAFE_MAGNITUDE = 2.0**300


def unpivot_features(
    df: DataFrame, features: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot the feature columns into one (``position``, ``value``) row per row and feature.

    Aggregating by position is many times faster than a wide aggregate with a column per feature,
    whose generated code is too large for the JVM to compile.
    """
    values = ", ".join(f"double({name})" for name in features)
    return df.selectExpr(
        f"posexplode(array({values})) AS (position, value)", *passthrough_cols
    )


class FeatureScale(NamedTuple):
    """A feature's training mean and population standard deviation, or None if it has no values."""

    feature: str
    mean: float | None
    deviation: float | None

    @classmethod
    def pooled(cls, feature: str, partials: Sequence[Sequence[float]]) -> FeatureScale:
        """Pool partial statistics, each given as (scale, count, scaled mean, scaled stddev)."""
        if not partials:
            return cls(feature, None, None)
        with localcontext(prec=60):
            decimals = [map(Decimal, partial) for partial in partials]
            moments = [
                (n, scale * mean, scale * stddev) for scale, n, mean, stddev in decimals
            ]
            count = sum(n for n, _, _ in moments)
            mean = sum(n * group_mean for n, group_mean, _ in moments) / count
            sum_sq = sum(
                n * (stddev**2 + (group_mean - mean) ** 2)
                for n, group_mean, stddev in moments
            )
            stats = mean, (sum_sq / count).sqrt()
        return cls(
            feature, *(max(-MAX_DOUBLE, min(float(stat), MAX_DOUBLE)) for stat in stats)
        )

    @property
    def is_constant(self) -> bool:
        """Whether the feature is constant in the training data."""
        return self.mean is None or self.deviation <= MIN_STDDEV * abs(self.mean)

    @property
    def divisor(self) -> float:
        """The standard deviation, or 1 for a constant feature."""
        return 1.0 if self.is_constant else self.deviation

    @property
    def z_score(self) -> str:
        """The SQL expression for the feature's z-score, which is finite for all training rows."""
        value = self.feature
        mean = self.mean
        divisor = self.divisor
        if abs(mean or 0) > _MAX_SAFE_MAGNITUDE:
            # The difference of two finite doubles can overflow, so halve them first.
            value = f"{value} / 2"
            mean = mean / 2
            divisor = divisor / 2
        return f"(({value} - {sql_double(mean)}) / {sql_double(divisor)})"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler for an ordered list of features.

    MLlib's ``StandardScaler`` uses the sample standard deviation and only works on vectors.
    """

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute each feature's statistics in one pass, ignoring null, infinite and NaN values."""
        scale_sql = f"""CASE
            WHEN abs(value) > {sql_double(_MAX_SAFE_MAGNITUDE)} THEN {sql_double(_MAX_SAFE_MAGNITUDE**2)}
            WHEN abs(value) >= {sql_double(1 / _MAX_SAFE_MAGNITUDE)} OR value = 0 THEN 1D
            ELSE {sql_double(_MAX_SAFE_MAGNITUDE**-2)}
        END"""
        # Clamp to [min, max] so that a constant feature's mean is exact at any magnitude.
        mean_sql = "least(greatest(avg(value), min(value)), max(value))"
        moments = (
            unpivot_features(train, features)
            .where(F.abs("value") <= MAX_DOUBLE)
            .withColumn("unit", expr(scale_sql))
            .withColumn("value", expr("value / unit"))
            .groupBy("position", "unit")
            .agg(F.count("*"), expr(mean_sql), stddev_pop("value"))
        )
        partials = defaultdict(list)
        for position, *partial in moments.collect():
            partials[position].append(partial)
        return cls(
            tuple(
                FeatureScale.pooled(name, partials[i])
                for i, name in enumerate(features)
            )
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return [scale.feature for scale in self.scales]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score.

        Scores within rounding error of zero become 0. Scores that overflow are clamped to the
        finite range, which only happens for values far outside the training data.
        """
        scaled = df.withColumns(
            {scale.feature: expr(scale.z_score) for scale in self.scales}
        )
        return scaled.withColumns(
            {f: clamp_to_finite(snap_to_zero(col(f))) for f in self.features}
        )

    def vector(self, step: float | None = None) -> Column:
        """Return finite z-scores as an MLlib vector, rounded to ``step`` if set. Nulls become 0."""
        scores = [f"coalesce({scale.z_score}, 0)" for scale in self.scales]
        if step:
            scores = [
                f"rint({z} / {sql_double(step)}) * {sql_double(step)}" for z in scores
            ]
        max_double = sql_double(MAX_DOUBLE)
        scores = [f"least(greatest({z}, -{max_double}), {max_double})" for z in scores]
        return array_to_vector(expr(f"array({', '.join(scores)})"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the features, in order, with their means and standard deviations."""
        Folder(spark, path).write_json(
            "scales.json", [scale._asdict() for scale in self.scales]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler written by ``save``."""
        records = Folder(spark, path).read_json("scales.json")
        return cls(tuple(FeatureScale(**record) for record in records))
