"""Generalised linear models, fitted with Spark ML and scored with column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Family = Literal["binomial", "poisson"]

# L2 regularisation strength, roughly equivalent to a prior of this many rows.
PRIOR_ROWS = 4
# Round for reproducibility: further digits depend on task completion order.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by feature name. Predicts a probability (binomial) or a count (Poisson)."""

    family: Family
    intercept: float
    weights: Mapping[str, float]

    @property
    def is_constant(self) -> bool:
        return not self.weights

    def predict(
        self, features: Mapping[str, Column], offset: Column | float = 0.0
    ) -> Column:
        terms = (
            weight * _to_double_or_zero(features[name])
            for name, weight in self.weights.items()
        )
        score = sum(terms, F.lit(self.intercept) + offset)
        return 1 / (1 + F.exp(-score)) if self.family == "binomial" else F.exp(score)


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def fit_linear(
    df: DataFrame,
    family: Family,
    label: Column,
    features: Mapping[str, Column],
    weight: Column | None = None,
) -> LinearModel:
    """Fit a generalised linear model in a few passes over ``df``, treating null features as 0.

    Falls back to an intercept-only model only if an outcome never occurs or no feature varies.
    """
    train_df = df.select(
        label.cast("double").alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
        *(
            _to_double_or_zero(feature).alias(name)
            for name, feature in features.items()
        ),
    )
    stats = train_df.agg(
        F.count_if(F.col("label") > 0).alias("positives"),
        F.count_if(F.col("label") == 0).alias("zeros"),
        ((F.sum(F.col("label") * F.col("weight")) + 0.5) / (F.sum("weight") + 1)).alias(
            "rate"
        ),
        F.struct(*((F.min(name) < F.max(name)).alias(name) for name in features)).alias(
            "varies"
        ),
    ).first()
    varying_cols = [name for name in features if stats.varies[name]]
    min_outcome_count = (
        min(stats.positives, stats.zeros) if family == "binomial" else stats.positives
    )
    if not min_outcome_count or not varying_cols:
        rate = stats.rate or 0.5
        intercept = math.log(rate / (1 - rate) if family == "binomial" else rate)
        return LinearModel(family, intercept, {})
    estimator = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=PRIOR_ROWS / (stats.positives + stats.zeros),
        maxIter=15,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=varying_cols, outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    weights = dict(
        zip(varying_cols, model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist())
    )
    return LinearModel(family, round(model.intercept, WEIGHT_DECIMALS), weights)
