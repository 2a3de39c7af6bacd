"""Probability calibration and ROC AUC for binary classifier scores.

Both need only the positive and negative counts in each narrow score bin. Spark computes this histogram in one
pass, and only a bounded number of bins is collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BINS = 10_000
# Keeps the coefficients finite when the classes are perfectly separable or one class is missing.
_L2_PENALTY = 1e-3
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class LogisticCurve:
    """A logistic model whose log odds are linear in the score."""

    intercept: float
    slope: float

    def at(self, score: Column) -> Column:
        """Return the calibrated probability for a score."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * score))


def fit_logistic_curve(
    df: DataFrame, score: Column, label_col: str, low: float, high: float
) -> LogisticCurve:
    """Fit a curve to the boolean `label_col` by maximum likelihood (Platt scaling), clipping out-of-range scores."""
    centres, positives, negatives = _histogram(df, score, label_col, low, high)
    design = np.column_stack([np.ones_like(centres), centres])
    weights = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = (
            design.T @ (positives - (positives + negatives) * probs)
            - _L2_PENALTY * weights
        )
        hessian = design.T * (
            (positives + negatives) * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-8 * (1 + np.abs(weights).max()):
            return LogisticCurve(*weights.tolist())
    raise ArithmeticError(
        f"The logistic curve has not settled after {_MAX_NEWTON_STEPS} steps."
    )


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Return the ROC AUC, counting ties as half, or None if either class is missing."""
    _, positives, negatives = _histogram(
        df, F.col(probability_col), label_col, 0.0, 1.0
    )
    n_pairs = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / n_pairs)
        if n_pairs
        else None
    )


def _histogram(
    df: DataFrame, score: Column, label_col: str, low: float, high: float
) -> tuple[np.ndarray, ...]:
    """Return the centres of the non-empty bins in ascending order, with their positive and negative counts."""
    score_bin = F.width_bucket(score, F.lit(low), F.lit(high), _NUM_BINS)
    counts = (
        df.groupBy(score_bin)
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
        .collect()
    )
    bins, positives, negatives = np.array(sorted(counts), dtype=float).reshape(-1, 3).T
    return low + (bins - 0.5) * (high - low) / _NUM_BINS, positives, negatives
