"""Evaluation metrics for binary classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_BINS = 10_000


def evaluate_classifier(df: DataFrame, outcome: Column, probability: Column) -> dict:
    """Compute ROC AUC, mean squared error and calibration metrics.

    All metrics come from one histogram of at most ``SCORE_BINS + 1`` rows. Scores in the same bin
    are treated as ties.
    """
    label = outcome.cast("int")
    histogram = sorted(
        df.groupBy(F.floor(probability * SCORE_BINS).alias("bin"))
        .agg(
            F.sum(label).alias("hits"),
            F.sum(1 - label).alias("misses"),
            F.sum(probability).alias("expected"),
            F.sum((probability - label) ** 2).alias("squared_error"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for score_bin in histogram:
        concordant_pairs += score_bin.hits * (negatives + score_bin.misses / 2)
        positives += score_bin.hits
        negatives += score_bin.misses
    return {
        "rows": positives + negatives,
        "roc_auc": _safe_divide(concordant_pairs, positives * negatives),
        "mean_squared_error": _safe_divide(
            sum(b.squared_error for b in histogram), positives + negatives
        ),
        "mean_probability": _safe_divide(
            sum(b.expected for b in histogram), positives + negatives
        ),
        "observed_rate": _safe_divide(positives, positives + negatives),
    }


def _safe_divide(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None
