"""Indicator trends per country, computed from valid observations only and without imputation."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.domain import LAST_YEAR
from panelspark.plans.macro.source import SERIES_KEY, MacroSource

_MIN_OBSERVATIONS_FOR_TREND = 3


def indicator_now_vs_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each series' latest value, previous value, mean of all earlier values and direction of change."""
    history_window = _year_window().rowsBetween(Window.unboundedPreceding, -1)
    changes = _compute_annual_changes(spark, landing_dir).withColumns(
        {
            "history_mean": F.avg("value").over(history_window),
            "next_year": F.lead("year").over(_year_window()),
        }
    )
    return changes.filter("next_year IS NULL").selectExpr(
        *SERIES_KEY,
        "year AS latest_year",
        "previous_year",
        "value AS latest_value",
        "previous_value",
        "history_mean",
        "yearly_change",
        """CASE WHEN previous_value IS NULL THEN NULL
                WHEN value = previous_value THEN 'same'
                WHEN higher_is_worse IS NULL THEN IF(value > previous_value, 'up', 'down')
                ELSE IF((value > previous_value) = higher_is_worse, 'worse', 'better') END AS direction""",
    )


def indicator_yearly_change(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the annualized change and growth factor since the previous observation, and a three-year rolling mean.

    The mean covers the same calendar years as the food source's three-year averages.
    """
    three_year_mean = F.avg("value").over(_year_window().rangeBetween(-2, 0))
    growth_expr = "IF(value > 0 AND previous_value > 0, pow(value / previous_value, 1 / (year - previous_year)), NULL)"
    return _compute_annual_changes(spark, landing_dir).select(
        *SERIES_KEY,
        "year",
        "previous_year",
        "value",
        "yearly_change",
        F.expr(growth_expr).alias("growth_factor"),
        three_year_mean.alias("three_year_mean"),
    )


def indicator_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit a least-squares linear trend to each series with enough observations, and evaluate it at `LAST_YEAR`."""
    has_variance = F.min("value") < F.max("value")
    slope = F.when(has_variance, F.regr_slope("value", "year")).otherwise(0.0)
    series = (
        MacroSource.landed(spark, landing_dir).valid_observations().groupBy(SERIES_KEY)
    )
    trends = series.agg(
        F.count("*").cast("int").alias("observations"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        slope.alias("slope"),
        (F.avg("value") + slope * (LAST_YEAR - F.avg("year"))).alias(
            f"fitted_{LAST_YEAR}"
        ),
        F.when(
            has_variance,
            F.try_divide(slope * F.covar_pop("value", "year"), F.var_pop("value")),
        ).alias("r_squared"),
    )
    return trends.filter(F.col("observations") >= _MIN_OBSERVATIONS_FOR_TREND)


def _year_window() -> WindowSpec:
    return Window.partitionBy(SERIES_KEY).orderBy("year")


def _compute_annual_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pair each observation with the previous one, regardless of gaps, and compute the annualized change."""
    observations = MacroSource.landed(spark, landing_dir).valid_observations()
    lagged = observations.withColumns(
        {
            f"previous_{name}": F.lag(name).over(_year_window())
            for name in ("year", "value")
        }
    )
    return lagged.withColumn(
        "yearly_change", F.expr("(value - previous_value) / (year - previous_year)")
    )
