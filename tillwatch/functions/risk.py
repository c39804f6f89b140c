"""Conversion of model log-odds to probabilities, predicted classes and risk bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transactions at or above the decision threshold are flagged; reports compare nearby thresholds.
DECISION_THRESHOLD = 0.5
REPORTED_THRESHOLDS = (0.3, 0.5, 0.7)

# Risk band labels, and the inclusive upper bounds of the lower two bands.
RISK_BANDS = ("Low", "Medium", "High")
BAND_THRESHOLDS = (0.3, 0.7)

# Absolute tolerance for comparing the output of two scorers.
SCORE_TOLERANCE = 1e-6


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def is_probability(value: Column) -> Column:
    """Return whether ``value`` is in [0, 1]; false for null and NaN."""
    return F.coalesce(value.between(0.0, 1.0), F.lit(False))


def predicted_class(
    probability: Column, threshold: Column | float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if ``probability`` is at or above ``threshold``, otherwise 0."""
    return (probability >= threshold).cast("int")


def risk_band(probability: Column) -> Column:
    """Return the risk band, independent of the decision threshold; null for null and NaN."""
    low, medium, high = RISK_BANDS
    return (
        F.when(probability <= BAND_THRESHOLDS[0], low)
        .when(probability <= BAND_THRESHOLDS[1], medium)
        .when(probability <= float("inf"), high)
    )


def is_close(
    left: Column, right: Column | float, tolerance: float = SCORE_TOLERANCE
) -> Column:
    """Return whether two numbers differ by at most ``tolerance``; false if either is null."""
    return F.coalesce(F.abs(left - right) <= tolerance, F.lit(False))
