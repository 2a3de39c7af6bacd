"""Estimate the probability of a food price spike next month from price history and the country's recent unrest.

A regression predicts the price level, so it trains on every month rather than only the rare spikes. Logistic
calibration then maps that level to a probability. Training takes two passes, regardless of the number of months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_index, month_start
from panelspark.operators.calibration import (
    LogisticCurve,
    area_under_roc,
    fit_logistic_curve,
)
from panelspark.operators.regression import LinearModel, Moments, grouped_moments
from panelspark.operators.skew import Groups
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

SPIKE_MODEL = "price_spike_model"

# Inclusive lookback range of each conflict feature, in months before the scored month.
_UNREST_FEATURES = {
    "unrest_last_month": (1, 1),
    "unrest_before": (2, 3),
    "unrest_past_year": (1, 12),
}
_FEATURES = ["1", *PRICE_FEATURES, *_UNREST_FEATURES]
_SCORED_MONTHS = 12
_RIDGE = 0.1
# Clipping range for predicted levels, expressed as log ratios to the usual price.
_LEVEL_RANGE = (-2.0, 2.0)


def price_spike_risk(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train the model on all but the latest year, save it, and publish risk scores for that holdout year.

    Reports the ROC AUC: the probability that a month with a spike scores higher than one without.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    quotes = landing.read("price_quotes")
    latest_month = get_latest_month(quotes).first()[0] or 0
    features = build_spike_features(
        quotes, landing.read("conflict_events"), latest_month
    )
    labelled_df = materialize(features.filter("is_spike IS NOT NULL"))
    is_holdout = F.col("month") > latest_month - _SCORED_MONTHS
    warehouse.save_model(SPIKE_MODEL, _fit(labelled_df.filter(~is_holdout)))

    scored_df = score_spike_risk(labelled_df.filter(is_holdout), warehouse)
    risks = scored_df.select(
        *MARKET_SERIES_KEY,
        month_start("month").alias("month_start"),
        "is_spike",
        "risk"
    )
    published_df = warehouse.publish("price_spike_risk", risks)
    warehouse.report(SPIKE_MODEL, auc=area_under_roc(published_df, "risk", "is_spike"))
    return published_df


def build_spike_features(
    quotes: DataFrame, events: DataFrame, end_month: int
) -> DataFrame:
    """Build model features for each series and month through `end_month`, which may be the upcoming month.

    An event is counted in every month that any of its versions is dated in. Using only the latest version would
    cause data leakage when a correction moves the event into the scored month.
    """
    grouped_events = events.groupBy(
        "country_code", month_index("event_date").alias("dated")
    )
    event_counts = grouped_events.agg(F.count_distinct("event_id").alias("events"))
    max_lookback = max(max_lag for _, max_lag in _UNREST_FEATURES.values())
    lagged_counts = event_counts.withColumn(
        "age", F.explode(F.lit(list(range(1, max_lookback + 1))))
    )
    unrest_features = lagged_counts.groupBy(
        "country_code", F.expr("dated + age AS month")
    ).agg(
        *[
            F.log1p(
                F.sum(F.when(F.col("age").between(*lag_range), F.col("events")))
            ).alias(name)
            for name, lag_range in _UNREST_FEATURES.items()
        ]
    )
    quotes_with_month = quotes.withColumn("month", month_index("quoted_on"))
    series_groups, country_month_groups = Groups.measure_each(
        quotes_with_month, MARKET_SERIES_KEY, ["country_code", "month"]
    )
    joined_df = country_month_groups.join(
        build_price_histories(quotes, end_month, series_groups), unrest_features, "left"
    )
    return joined_df.fillna(0.0, list(_UNREST_FEATURES)).drop(
        "country_code", "last_price"
    )


def score_spike_risk(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the saved model's `risk` to rows from `build_spike_features`."""
    model = warehouse.load_model(SPIKE_MODEL)
    return features.withColumn(
        "risk",
        LogisticCurve(**model["curve"]).at(LinearModel(**model["level"]).score()),
    )


def _fit(training_df: DataFrame) -> dict[str, dict]:
    moments_by_month = grouped_moments(
        training_df.filter(is_plausible(F.expr(PRICE_LEVEL))),
        "month",
        _FEATURES,
        PRICE_LEVEL,
    )
    level_model = sum(moments_by_month.values(), Moments.empty(_FEATURES)).fit(
        _RIDGE, NAIVE_FORECAST_WEIGHTS
    )
    calibration_curve = fit_logistic_curve(
        training_df, level_model.score(), "is_spike", *_LEVEL_RANGE
    )
    return {"level": vars(level_model), "curve": vars(calibration_curve)}
