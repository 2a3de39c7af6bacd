"""Aggregation of raw quotes to one price per series and period, shared by all price jobs.

The price is a median, so it is robust to a decimal point error in periods with at least three quotes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_index, month_start
from panelspark.operators.ordering import grouped_median
from panelspark.operators.skew import Groups
from panelspark.session import run_concurrently
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing

# A series is one commodity in one market. National aggregates also group by the quote's country code.
MARKET_SERIES_KEY = ["market_id", "commodity"]
COUNTRY_SERIES_KEY = [*MARKET_SERIES_KEY, "country_code"]


def price_monthly_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the `price_monthly` table and quarantine quotes with a null or non-positive price.

    A market's country comes from the market registry, falling back to the quotes for unregistered markets.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    quotes = landing.read("price_quotes")

    def publish_monthly_prices() -> DataFrame:
        min_max_aggs = {
            "quoted_in": F.min("country_code"),
            "min_price": F.min("price"),
            "max_price": F.max("price"),
        }
        monthly_prices = compute_monthly_prices(
            quotes, MARKET_SERIES_KEY, **min_max_aggs
        ).join(landing.read("markets"), "market_id", "left")
        output = monthly_prices.withColumn(
            "month_start", month_start("month")
        ).selectExpr(
            *MARKET_SERIES_KEY,
            "month_start",
            "coalesce(country_code, quoted_in) AS country_code",
            "country_code IS NOT NULL AS is_registered",
            "quotes",
            "price AS median_price",
            "min_price",
            "max_price",
        )
        return warehouse.publish("price_monthly", output, quotes_used=F.sum("quotes"))

    def quarantine_invalid_quotes() -> None:
        invalid_quotes = quotes.filter("price IS NULL OR price <= 0").distinct()
        reason = F.when(F.isnull("price"), "no_price").otherwise("not_positive")
        warehouse.quarantine(
            "price_quarantine",
            invalid_quotes.withColumn("reason", reason),
            ["no_price", "not_positive"],
        )

    published, _, quotes_read = run_concurrently(
        spark, publish_monthly_prices, quarantine_invalid_quotes, quotes.count
    )
    warehouse.report(
        "price_monthly_load",
        quotes_read=quotes_read,
        **warehouse.last_report("price_monthly"),
    )
    return published


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a positive price, without deduplicating them."""
    return quotes.filter("price > 0")


def compute_monthly_prices(
    quotes: DataFrame, series: list[str] | Groups, **min_max_aggs: Column
) -> DataFrame:
    """Apply `compute_median_prices` per calendar `month`, expressed as a `month_index`."""
    return compute_median_prices(
        quotes.withColumn("month", month_index("quoted_on")),
        series,
        "month",
        **min_max_aggs,
    )


def compute_median_prices(
    quotes: DataFrame,
    series: list[str] | Groups,
    period_col: str,
    **min_max_aggs: Column
) -> DataFrame:
    """Return the median `price` and the count of distinct valid `quotes` per series and period.

    A single shuffle by series covers deduplication, the median and any downstream window over the series.
    Skewed series are split across tasks instead. `series` is a list of key columns or precomputed `Groups`.
    """
    groups = series if isinstance(series, Groups) else Groups.measure(quotes, series)
    valid_quotes = filter_valid_quotes(quotes).select(
        "quote_id", *COUNTRY_SERIES_KEY, period_col, "price"
    )
    medians = grouped_median(
        valid_quotes, groups, [period_col], "price", "quote_id", **min_max_aggs
    )
    return medians.withColumnsRenamed({"median": "price", "group_size": "quotes"})
