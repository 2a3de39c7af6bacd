"""Fit many small linear models in a single pass over the data.

Spark sums the feature cross-products per group. These sufficient statistics are additive, so one aggregation
supports a model per indicator and per step of a rolling backtest, where MLlib would need a pass for each.
Only the sums are collected to the driver: a few dozen numbers per group, regardless of its row count.

Features and targets are non-null SQL expressions; use the feature "1" for an intercept.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import literal_array, literal
from panelspark.operators.skew import collect_bounded

MAX_GROUPS = 200_000


@dataclass(frozen=True)
class LinearModel:
    """Features with their fitted coefficients."""

    features: list[str]
    coefficients: list[float]
    training_rows: int

    def score(self) -> Column:
        """Return the model's prediction as a column expression."""
        terms = zip(self.coefficients, self.features, strict=True)
        return F.expr(
            " + ".join(
                f"{literal(coefficient)} * ({feature})"
                for coefficient, feature in terms
            )
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics: the row count and the cross-product matrix of the features and target (target last)."""

    features: list[str]
    rows: int
    products: np.ndarray

    @classmethod
    def empty(cls, features: list[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(features, 0, np.zeros((len(features) + 1, len(features) + 1)))

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.features, self.rows + other.rows, self.products + other.products
        )

    def fit(
        self, ridge: float, prior: Mapping[str, float] | None = None
    ) -> LinearModel:
        """Fit a ridge regression that shrinks towards `prior` (default zero). With no rows, the result is the prior."""
        gram = self.products[:-1, :-1]
        xty = self.products[:-1, -1]
        # The second term keeps the system non-singular when features are collinear and the row count is large.
        penalty = ridge + 1e-10 * np.diag(gram)
        prior_coefficients = np.array(
            [(prior or {}).get(feature, 0.0) for feature in self.features]
        )
        coefficients = np.linalg.solve(
            gram + np.diag(penalty), xty + penalty * prior_coefficients
        )
        # Round off the last digits, which depend on Spark's floating-point summation order.
        return LinearModel(self.features, np.round(coefficients, 7).tolist(), self.rows)


def grouped_moments(
    df: DataFrame, group_col: str, features: list[str], target: str
) -> dict[Any, Moments]:
    """Compute the moments of each group, sorted by group key."""
    terms = [*features, target]
    upper_indices = np.triu_indices(len(terms))
    values = df.selectExpr(
        group_col, *[f"double({term}) AS _{index}" for index, term in enumerate(terms)]
    )
    sums_sql = ", ".join(
        f"sum(_{i} * _{j})" for i, j in zip(*upper_indices, strict=True)
    )
    totals = values.groupBy(group_col).agg(F.count("*"), F.expr(f"array({sums_sql})"))
    moments = {}
    for key, count, sums in sorted(
        collect_bounded(totals, MAX_GROUPS, "groups to fit")
    ):
        products = np.zeros((len(terms), len(terms)))
        products[upper_indices] = products.T[upper_indices] = sums
        moments[key] = Moments(features, count, products)
    return moments


def score_by_group(models: Mapping[Any, LinearModel], group_col: str) -> Column:
    """Score each row with its group's model, or return null if it has none. All models must share their features."""
    if not models:
        return F.lit(None).cast("double")
    coefficient_arrays = F.array(
        *[literal_array(model.coefficients) for model in models.values()]
    )
    coefficients = F.try_element_at(
        F.map_from_arrays(literal_array(models), coefficient_arrays), F.col(group_col)
    )
    features = next(iter(models.values())).features
    return sum(
        coefficients[index] * F.expr(feature) for index, feature in enumerate(features)
    )
