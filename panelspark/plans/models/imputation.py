"""Regression imputation of missing values in percent indicators.

The baseline estimate is the trend fitted to the country's other years. A per-indicator regression then adjusts
it using neighbouring years and the country's performance on other indicators in the same year. The regression
is trained on observed cells with leave-one-out features, computed as if each cell were missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.domain import PANEL_KEY
from panelspark.functions.numbers import clamp
from panelspark.operators.regression import grouped_moments, score_by_group
from panelspark.operators.skew import shuffle_partitions
from panelspark.plans.macro.source import SERIES_KEY, MacroSource, explode_years
from panelspark.sinks.scratch import materialize
from panelspark.sinks.warehouse import Warehouse

_FEATURES = ["1", "year - mean_year", "mean - trend", "neighbours - trend", "hardship"]
_RIDGE = 1.0
# Shrinks the slope towards zero when it is fitted to a few closely spaced years; in squared years.
_SLOPE_DAMPING = 4.0
_HOLDOUT_INTERVAL = 5


def indicator_imputation(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute the missing cells of every series with at least one value, publish them, and report the error.

    Every fifth year is held out and also imputed to measure the error. Holdout years vary by indicator.
    """
    histories = (
        MacroSource.landed(spark, landing_dir)
        .only("unit = 'percent'")
        .valid_histories()
    )
    # Rows per country are bounded by indicators x years, and both window partitionings reuse this one shuffle.
    cells = explode_years(
        histories.repartition(shuffle_partitions(histories), "country_code")
    )
    is_holdout = (F.col("year") + F.length("indicator")) % _HOLDOUT_INTERVAL == 0
    masked_df = cells.withColumns(
        {
            "hidden_value": F.when(is_holdout, F.col("value")),
            "value": F.when(~is_holdout, F.col("value")),
        }
    )
    features = materialize(
        _with_hardship(_with_leave_one_out_features(masked_df)).filter(
            "trend IS NOT NULL"
        )
    )

    moments_by_indicator = grouped_moments(
        features.filter("value IS NOT NULL"), "indicator", _FEATURES, "value - trend"
    )
    models = {
        indicator: moments.fit(_RIDGE)
        for indicator, moments in moments_by_indicator.items()
    }
    estimate = F.col("trend") + F.coalesce(
        score_by_group(models, "indicator"), F.lit(0.0)
    )
    imputed = clamp(estimate, F.col("min_valid"), F.col("max_valid")).alias("imputed")
    published_df = Warehouse(spark, warehouse_dir).publish(
        "indicator_imputation",
        features.filter("value IS NULL").select(
            *SERIES_KEY, "year", "hidden_value", imputed, "mean"
        ),
        checked_rows=F.count("hidden_value"),
        mean_abs_error=F.expr("avg(abs(imputed - hidden_value))"),
        mean_abs_error_of_series_mean=F.expr("avg(abs(mean - hidden_value))"),
    )
    return published_df.drop("mean")


def _with_leave_one_out_features(cells: DataFrame) -> DataFrame:
    """Add features computed only from the series' other years; all are null if no other year has a value."""
    year_window = Window.partitionBy(SERIES_KEY).orderBy("year")
    unbounded_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terms = {
        "n": "1",
        "x": "year",
        "y": "value",
        "xx": "year * year",
        "xy": "year * value",
    }
    row_terms = {
        name: F.expr(f"IF(value IS NULL, 0, {term})") for name, term in terms.items()
    }
    leave_one_out_df = cells.withColumns(
        {
            **{
                name: F.sum(term).over(unbounded_window) - term
                for name, term in row_terms.items()
            },
            "before": _nearest_non_null("lag").over(year_window),
            "after": _nearest_non_null("lead").over(year_window),
        }
    )
    interpolation_expr = "before.value + (after.value - before.value) * (year - before.year) / (after.year - before.year)"
    return leave_one_out_df.selectExpr(
        "*", "try_divide(x, n) AS mean_year", "try_divide(y, n) AS mean"
    ).selectExpr(
        *cells.columns,
        "mean_year",
        "mean",
        f"mean + (year - mean_year) * (xy - x * mean) / (xx - x * mean_year + {_SLOPE_DAMPING}D) AS trend",
        f"coalesce({interpolation_expr}, before.value, after.value) AS neighbours",
    )


def _nearest_non_null(window_function: str) -> Column:
    return F.expr(
        f"{window_function}(IF(value IS NULL, NULL, struct(year, value))) IGNORE NULLS"
    )


def _with_hardship(cells: DataFrame) -> DataFrame:
    """Add `hardship`: the number of the country-year's other indicators worse than trend minus the number better."""
    hardship_sign = F.expr(
        "coalesce(sign(value - trend) * (2 * int(higher_is_worse) - 1), 0)"
    )
    return cells.withColumn(
        "hardship",
        F.sum(hardship_sign).over(Window.partitionBy(PANEL_KEY)) - hardship_sign,
    )
