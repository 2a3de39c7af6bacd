"""Estimate year effects common to all countries, controlling for changes in which countries report.

This is a two-way (country and year) fixed-effects least-squares model. Demeaning by country removes the country
effects exactly. That leaves one normal equation per year, whose terms Spark aggregates across countries,
so no iteration is needed and each solve only handles the years of one indicator.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import FIRST_YEAR, YEARS
from panelspark.plans.macro.source import MacroSource, explode_years

# Pickle the pandas UDF below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = "indicator string, year int, country_count bigint, raw_mean double, year_effect double"


def indicator_two_way_effects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each percent indicator's yearly raw mean and its `year_effect` relative to the first observed year.

    The effect is null for years not connected to the first, directly or transitively, by shared reporting countries.
    """
    histories = (
        MacroSource.landed(spark, landing_dir)
        .only("unit = 'percent'")
        .valid_histories()
    )
    series_stats = histories.withColumn("known", F.array_compact("values")).selectExpr(
        "indicator",
        "values",
        "values AS history",
        "size(known) AS years",
        "aggregate(known, 0D, (total, value) -> total + value) AS total",
    )
    overlap_exprs = ", ".join(
        f"sum(IF(history[{index}] IS NULL, 0, 1 / years))"
        for index in range(len(YEARS))
    )
    equations = (
        explode_years(series_stats)
        .where("value IS NOT NULL")
        .groupBy("indicator", "year")
        .agg(
            F.count("*").alias("country_count"),
            F.avg("value").alias("raw_mean"),
            F.expr("sum(value - total / years) AS above_own_mean"),
            F.expr(f"array({overlap_exprs}) AS shared_with"),
        )
    )
    return equations.groupBy("indicator").applyInPandas(
        _solve_year_effects, _RESULT_SCHEMA
    )


def _solve_year_effects(equations: pd.DataFrame) -> pd.DataFrame:
    equations = equations.sort_values("year")
    overlap_matrix = np.stack(equations["shared_with"].to_numpy())[
        :, equations["year"] - FIRST_YEAR
    ]
    coefficient_matrix = np.diag(equations["country_count"]) - overlap_matrix
    connected_indices = np.flatnonzero(
        np.linalg.matrix_power(overlap_matrix > 0, len(equations))[0]
    )[1:]
    effects = np.full(len(equations), np.nan)
    effects[0] = 0.0
    effects[connected_indices] = np.linalg.solve(
        coefficient_matrix[np.ix_(connected_indices, connected_indices)],
        equations["above_own_mean"].to_numpy()[connected_indices],
    )
    return equations.drop(columns=["above_own_mean", "shared_with"]).assign(
        year_effect=effects
    )
