"""Country-level food prices. Prices are in local currency, so levels are never compared between countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import quantile_bands
from panelspark.functions.periods import month_index, month_start
from panelspark.operators.fill import carry_forward
from panelspark.operators.ordering import with_median
from panelspark.operators.skew import Groups
from panelspark.plans.prices.quotes import (
    COUNTRY_SERIES_KEY,
    MARKET_SERIES_KEY,
    compute_monthly_prices,
    filter_valid_quotes,
)
from panelspark.plans.prices.series import month_window, with_log_change
from panelspark.sources.landing import Landing

# An HLL sketch with 2**14 registers has a standard error below 1%.
_SKETCH_BITS = 14


def food_price_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute a chained monthly food price index per country, starting at 100.

    Each link is the geometric mean of the price ratios of series priced in both months, so the index is unaffected
    by markets entering or leaving and by commodity price levels. Months without a link carry the index forward.
    """
    monthly_prices = compute_monthly_prices(
        Landing(spark, landing_dir).read("price_quotes"), COUNTRY_SERIES_KEY
    )
    log_level = F.sum(F.coalesce("change", F.lit(0.0))).over(
        month_window(["country_code"])
    )
    chained_index = compute_matched_changes(monthly_prices, "month").withColumn(
        "price_index", 100 * F.exp(log_level)
    )
    return carry_forward(chained_index, ["country_code"], "month", "priced").select(
        "country_code",
        month_start("month").alias("month_start"),
        F.expr("IF(month = priced, matched_series, 0) AS matched_series"),
        F.expr("IF(month = priced, exp(change), NULL) AS link"),
        "price_index",
    )


def market_price_premium(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the ratio of each market's monthly price to the national median across markets to detect shortages."""
    quotes = Landing(spark, landing_dir).read("price_quotes")
    with_month = quotes.withColumn("month", month_index("quoted_on"))
    series_groups, country_groups = Groups.measure_each(
        with_month, COUNTRY_SERIES_KEY, ["country_code", "commodity", "month"]
    )
    return with_median(
        compute_monthly_prices(quotes, series_groups),
        country_groups,
        "price",
        "market_id",
    ).select(
        "country_code",
        *MARKET_SERIES_KEY,
        month_start("month").alias("month_start"),
        "price",
        F.expr("median AS national_price"),
        F.expr("price / median AS premium"),
        F.expr("group_size AS market_count"),
    )


def approx_price_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of quoted prices per country, commodity and year."""
    group_keys = ["country_code", "commodity", "year"]
    quotes = filter_valid_quotes(
        Landing(spark, landing_dir).read("price_quotes")
    ).withColumn("year", F.year("quoted_on"))

    def compute_quantiles(deduplicated: DataFrame) -> DataFrame:
        return deduplicated.groupBy(group_keys).agg(
            F.count("*").alias("quotes"), *quantile_bands("price")
        )

    prices = quotes.select("quote_id", *group_keys, "price")
    return Groups.measure(quotes, group_keys).aggregate(
        prices, ["quote_id"], lambda df: df.distinct(), compute_quantiles
    )


def approx_market_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate distinct reporting markets per month and per year, by country and overall (null country code).

    Quotes are scanned once to build an HLL sketch per country and month; the rollups are unions of those sketches.
    """
    quotes = filter_valid_quotes(Landing(spark, landing_dir).read("price_quotes"))
    sketches = quotes.groupBy(
        "country_code", F.trunc("quoted_on", "month").alias("month")
    ).agg(F.hll_sketch_agg("market_id", _SKETCH_BITS).alias("markets"))
    labels_sql = "array(format_string('%04d-%02d', year(month), month(month)), format_string('%04d', year(month)))"
    rollup_sketches = sketches.withColumn(
        "period_label", F.explode(F.expr(labels_sql))
    ).withColumn("country_code", F.explode(F.array("country_code", F.lit(None))))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("markets"))
    return rollup_sketches.groupBy("country_code", "period_label").agg(
        estimate.alias("market_estimate")
    )


def compute_matched_changes(prices: DataFrame, period_col: str) -> DataFrame:
    """Count series also priced in the previous period and average their log `change`, per country and period."""
    per_period = with_log_change(prices, COUNTRY_SERIES_KEY, period_col).groupBy(
        "country_code", period_col
    )
    return per_period.agg(
        F.count("change").alias("matched_series"), F.avg("change").alias("change")
    )
