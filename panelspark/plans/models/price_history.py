"""Point-in-time price features for forecasting models, built from the data available before each month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.fill import carry_forward
from panelspark.operators.skew import Groups
from panelspark.plans.prices.quotes import MARKET_SERIES_KEY, compute_monthly_prices
from panelspark.plans.prices.series import month_window, is_plausible, flag_price_spikes

# The three recent lags capture level and momentum; the two from a year ago capture seasonality.
_RECENT_LAGS = [1, 2, 3]
_SEASONAL_LAGS = [11, 12]
PRICE_FEATURES = [f"lag_{months}" for months in _RECENT_LAGS + _SEASONAL_LAGS]
# The regression target, and the prior weights for sparse training data: a naive last-price forecast.
PRICE_LEVEL = "ln(price / usual)"
NAIVE_FORECAST_WEIGHTS = {"lag_1": 1.0}


def build_price_histories(
    quotes: DataFrame, end_month: int, series_groups: Groups | None = None
) -> DataFrame:
    """Return one row per series and `month` through `end_month` that has enough prices in the preceding year.

    Features are log ratios of lagged prices to the `usual` price, which makes them comparable across currencies.
    The features and `country_code` use earlier months only. `price` is the month's observed price, or null.
    """
    monthly_prices = compute_monthly_prices(
        quotes, series_groups or MARKET_SERIES_KEY, country_code=F.min("country_code")
    )
    filled_df = carry_forward(
        monthly_prices, MARKET_SERIES_KEY, "month", "priced", end_month
    )
    window = month_window(MARKET_SERIES_KEY)
    lagged_df = filled_df.select(
        *MARKET_SERIES_KEY,
        "month",
        F.expr("IF(month = priced, price, NULL) AS own_price"),
        F.lag("country_code").over(window).alias("country_code"),
        *[
            F.lag("price", lag).over(window).alias(f"price_{lag}")
            for lag in _RECENT_LAGS + _SEASONAL_LAGS
        ],
    )
    flagged_df = flag_price_spikes(
        lagged_df.withColumnRenamed("own_price", "price"), MARKET_SERIES_KEY
    )

    def plausible_log_ratio(lag: int) -> Column:
        return F.when(is_plausible(_lagged_log_ratio(lag)), _lagged_log_ratio(lag))

    # Replace an outlier with a nearby month's value. If all recent lags are outliers, treat them as genuine.
    recent_features = [
        F.coalesce(
            *map(
                plausible_log_ratio, _RECENT_LAGS[index:] + _RECENT_LAGS[:index][::-1]
            ),
            _lagged_log_ratio(lag),
        )
        for index, lag in enumerate(_RECENT_LAGS)
    ]
    seasonal_features = [
        F.coalesce(plausible_log_ratio(lag), F.lit(0.0)) for lag in _SEASONAL_LAGS
    ]
    return flagged_df.select(
        *MARKET_SERIES_KEY,
        "month",
        "country_code",
        "price",
        "usual",
        "is_spike",
        F.col("price_1").alias("last_price"),
        *[
            feature.alias(name)
            for feature, name in zip(
                recent_features + seasonal_features, PRICE_FEATURES, strict=True
            )
        ],
    )


def _lagged_log_ratio(lag: int) -> Column:
    return F.expr(f"ln(price_{lag} / usual)")
