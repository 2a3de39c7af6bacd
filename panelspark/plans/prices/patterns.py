"""Price seasonality and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.ordering import with_median
from panelspark.operators.skew import Groups
from panelspark.plans.prices.quotes import (
    COUNTRY_SERIES_KEY,
    MARKET_SERIES_KEY,
    compute_monthly_prices,
    filter_valid_quotes,
)
from panelspark.plans.prices.series import (
    month_window,
    with_log_change,
    flag_isolated_outliers,
)
from panelspark.sources.landing import Landing

# Minimum price ratio to the year's average month for a month to count as lean season.
_LEAN_SEASON_FACTOR = 1.05
# A quote that differs from its series' median by this factor, in either direction, is likely a decimal point error.
_OUTLIER_FACTOR = 5
_MIN_QUOTES_FOR_OUTLIER = 5


def price_seasonality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute seasonal price factors per country, commodity and calendar month, to time aid for the lean season.

    `seasonal_factor` is relative to the year's average month. It is chained from each calendar month's mean log
    change and detrended to remove inflation, so only commodities with changes in all twelve months are included.
    Quotes flagged by `price_decimal_slips` are excluded first. Isolated monthly outliers are excluded too, which
    catches decimal point errors in years with too few quotes for the quote-level check.
    """
    group_keys = ["country_code", "commodity"]
    quotes = Landing(spark, landing_dir).read("price_quotes")
    series_groups = Groups.measure(quotes, MARKET_SERIES_KEY)
    clean_quotes = _flag_outlier_quotes(quotes, series_groups).filter("NOT is_slip")
    monthly_prices = flag_isolated_outliers(
        compute_monthly_prices(
            clean_quotes, series_groups.within(quotes, COUNTRY_SERIES_KEY)
        ),
        COUNTRY_SERIES_KEY,
    )
    changes = with_log_change(
        monthly_prices.filter("NOT is_slip"), COUNTRY_SERIES_KEY, "month"
    ).filter("change IS NOT NULL")
    by_calendar_month = changes.groupBy(
        *group_keys, F.expr("month % 12 + 1 AS month")
    ).agg(F.count("*").alias("changes"), F.avg("change").alias("change"))
    cumulative_window = month_window(group_keys)
    year_window = cumulative_window.rangeBetween(-12, 12)
    log_level = F.sum("change").over(cumulative_window) - F.col("month") * F.avg(
        "change"
    ).over(year_window)
    complete_groups = by_calendar_month.withColumns(
        {"level": log_level, "months": F.count("*").over(year_window)}
    ).filter("months = 12")
    factors = complete_groups.withColumn(
        "seasonal_factor", F.exp(F.col("level") - F.avg("level").over(year_window))
    )
    is_lean = F.col("seasonal_factor") >= _LEAN_SEASON_FACTOR
    return factors.select(
        *group_keys, "month", "changes", "seasonal_factor", is_lean.alias("is_lean")
    )


def price_decimal_slips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find quotes with a likely decimal point error and suggest a corrected price for the market to review.

    Medians are robust to these errors, but months with only one or two quotes and the price jump alerts are not.
    """
    quotes = Landing(spark, landing_dir).read("price_quotes")
    outliers = _flag_outlier_quotes(
        quotes, Groups.measure(quotes, MARKET_SERIES_KEY)
    ).filter("is_slip")
    suggested_price = "price / pow(10, rint(log10(price / median))) AS suggested_price"
    return outliers.selectExpr(
        "quote_id",
        *MARKET_SERIES_KEY,
        "quoted_on",
        "price",
        "median AS usual_price",
        suggested_price,
    )


def _flag_outlier_quotes(quotes: DataFrame, series_groups: Groups) -> DataFrame:
    """Return deduplicated valid quotes with their series' yearly `median` and an `is_slip` outlier flag."""
    valid_quotes = (
        filter_valid_quotes(quotes)
        .drop("reported_at")
        .withColumn("year", F.year("quoted_on"))
    )
    quotes_with_median = with_median(
        valid_quotes,
        series_groups.within(valid_quotes, [*MARKET_SERIES_KEY, "year"]),
        "price",
        "quote_id",
    )
    is_outlier = (
        f"price >= {_OUTLIER_FACTOR} * median OR median >= {_OUTLIER_FACTOR} * price"
    )
    return quotes_with_median.withColumn(
        "is_slip", F.expr(f"group_size >= {_MIN_QUOTES_FOR_OUTLIER} AND ({is_outlier})")
    )
