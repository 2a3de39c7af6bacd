"""Forecast next month's food prices with an autoregressive model pooled across all markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_start
from panelspark.operators.regression import Moments, grouped_moments, score_by_group
from panelspark.plans.models.price_history import (
    NAIVE_FORECAST_WEIGHTS,
    PRICE_FEATURES,
    PRICE_LEVEL,
    build_price_histories,
)
from panelspark.plans.prices.quotes import MARKET_SERIES_KEY
from panelspark.plans.prices.series import is_plausible, get_latest_month
from panelspark.sinks.scratch import materialize
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing

_FEATURES = ["1", *PRICE_FEATURES]
_RIDGE = 0.1
_BACKTEST_MONTHS = 12


def price_forecast(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each series' forecast for next month, plus a walk-forward backtest of the past twelve months.

    Each month has its own model, fitted only to earlier months to avoid look-ahead bias. The backtest error
    is reported alongside that of a naive last-price baseline.
    """
    quotes = Landing(spark, landing_dir).read("price_quotes")
    next_month = (get_latest_month(quotes).first()[0] or 0) + 1
    histories = materialize(
        build_price_histories(quotes, next_month).drop("country_code", "is_spike")
    )

    moments_by_month = grouped_moments(
        histories.filter(is_plausible(F.expr(PRICE_LEVEL))),
        "month",
        _FEATURES,
        PRICE_LEVEL,
    )
    models = {}
    for target_month in range(next_month - _BACKTEST_MONTHS, next_month + 1):
        training_moments = sum(
            (
                moments
                for month, moments in moments_by_month.items()
                if month < target_month
            ),
            Moments.empty(_FEATURES),
        )
        models[target_month] = training_moments.fit(_RIDGE, NAIVE_FORECAST_WEIGHTS)

    forecasts = histories.filter(F.col("month") >= min(models)).select(
        *MARKET_SERIES_KEY,
        month_start("month").alias("month_start"),
        F.col("price").alias("actual"),
        (F.col("usual") * F.exp(score_by_group(models, "month"))).alias("forecast"),
        "last_price",
    )
    published_df = Warehouse(spark, warehouse_dir).publish(
        "price_forecast",
        forecasts,
        checked_rows=F.count("actual"),
        mean_abs_log_error=F.expr("avg(abs(ln(forecast / actual)))"),
        mean_abs_log_error_of_last_price=F.expr("avg(abs(ln(last_price / actual)))"),
    )
    return published_df.drop("last_price")
