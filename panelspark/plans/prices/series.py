"""Time series analysis of monthly prices per market and commodity."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions.numbers import sorted_median
from panelspark.functions.periods import month_index, month_start
from panelspark.operators.fill import carry_forward
from panelspark.plans.prices.quotes import (
    MARKET_SERIES_KEY,
    compute_monthly_prices,
    filter_valid_quotes,
)
from panelspark.sources.landing import Landing

# Minimum number of observed months required for a twelve-month statistic.
MIN_MONTHS_OF_YEAR = 6
# Minimum ratio of a price to its baseline to count as a spike.
SPIKE_FACTOR = 1.25
# An isolated month that differs from the others by this factor is likely a decimal point error.
_IMPLAUSIBLE_FACTOR = 4


def price_volatility(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the rolling twelve-month standard deviation of log price changes, including the current month."""
    changes = with_log_change(
        _load_monthly_prices(spark, landing_dir), MARKET_SERIES_KEY, "month"
    )
    year_window = month_window(MARKET_SERIES_KEY).rangeBetween(-11, 0)
    rolling_stats = changes.withColumns(
        {
            "changes": F.count("change").over(year_window),
            "spread": F.stddev_samp("change").over(year_window),
        }
    )
    return rolling_stats.select(
        *MARKET_SERIES_KEY,
        month_start("month").alias("month_start"),
        "price",
        F.col("changes").cast("int"),
        F.when(F.col("changes") >= MIN_MONTHS_OF_YEAR, F.col("spread")).alias(
            "volatility"
        ),
    )


def price_now_vs_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the ratio of each series' latest price to its year-ago price, past-year mean and seasonal mean."""
    age = F.max("month").over(Window.partitionBy(MARKET_SERIES_KEY)) - F.col("month")
    latest_price = F.max_by("price", "month")

    def ratio_to_mean(condition: str) -> Column:
        return latest_price / F.expr(
            f"avg(price) FILTER (WHERE age > 0 AND {condition})"
        )

    by_series = (
        _load_monthly_prices(spark, landing_dir)
        .withColumn("age", age)
        .groupBy(MARKET_SERIES_KEY)
    )
    return by_series.agg(
        month_start(F.max("month")).alias("month_start"),
        latest_price.alias("price"),
        ratio_to_mean("age = 12").alias("vs_year_ago"),
        ratio_to_mean("age <= 12").alias("vs_past_year"),
        ratio_to_mean("age % 12 = 0").alias("vs_season"),
        F.coalesce(
            latest_price > F.expr("max(price) FILTER (WHERE age > 0)"), F.lit(False)
        ).alias("is_record_high"),
    )


def price_spike_episodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group consecutive price spike months into episodes and return each episode with its peak."""
    spikes = flag_price_spikes(
        _load_monthly_prices(spark, landing_dir), MARKET_SERIES_KEY
    ).filter("is_spike")
    # Gaps and islands: month minus row number is constant across consecutive months.
    with_episode = spikes.withColumns(
        {
            "episode": F.col("month")
            - F.row_number().over(month_window(MARKET_SERIES_KEY)),
            "ratio": F.expr("price / usual"),
        }
    )
    episodes = with_episode.groupBy(*MARKET_SERIES_KEY, "episode").agg(
        month_start(F.min("month")).alias("first_month"),
        month_start(F.max("month")).alias("last_month"),
        F.count("*").cast("int").alias("spike_months"),
        F.max("ratio").alias("peak_ratio"),
        month_start(F.expr("min_by(month, struct(-ratio, month))")).alias("peak_month"),
    )
    return episodes.drop("episode")


def price_forward_fill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Forward-fill every series through the latest priced month, recording each price's source month and age."""
    quotes = Landing(spark, landing_dir).read("price_quotes")
    monthly_prices = compute_monthly_prices(quotes, MARKET_SERIES_KEY)
    return carry_forward(
        monthly_prices,
        MARKET_SERIES_KEY,
        "month",
        "priced",
        through=get_latest_month(quotes).scalar(),
    ).select(
        *MARKET_SERIES_KEY,
        month_start("month").alias("month_start"),
        "price",
        month_start("priced").alias("data_month"),
        F.expr("month - priced AS age_months"),
    )


def month_window(series_keys: list[str]) -> WindowSpec:
    """Return a per-series window ordered by month. Partition size is bounded by the number of months."""
    return Window.partitionBy(series_keys).orderBy("month")


def get_latest_month(quotes: DataFrame) -> DataFrame:
    """Return a single-value DataFrame holding the latest month with a valid quote, or null if there is none."""
    return filter_valid_quotes(quotes).select(month_index(F.max("quoted_on")))


def with_log_change(
    prices: DataFrame, series_keys: list[str], period_col: str
) -> DataFrame:
    """Add `change`, the period-over-period log price ratio, which is null if the previous period is missing."""
    window = Window.partitionBy(series_keys).orderBy(period_col)
    is_consecutive = F.lag(period_col).over(window) == F.col(period_col) - 1
    return prices.withColumn(
        "change",
        F.when(is_consecutive, F.log(F.col("price") / F.lag("price").over(window))),
    )


def is_plausible(log_ratio: Column) -> Column:
    """Check whether the log ratio of two prices in a series is within the outlier threshold."""
    return F.abs(log_ratio) < math.log(_IMPLAUSIBLE_FACTOR)


def flag_isolated_outliers(
    monthly_prices: DataFrame, series_keys: list[str]
) -> DataFrame:
    """Add `is_slip`, which flags prices far above or far below both the previous and the next price.

    Persistent level shifts of any size are not flagged, nor are the first and last prices of a series.
    """
    log_ratio_prev, log_ratio_next = (
        F.log(F.col("price") / offset_fn("price").over(month_window(series_keys)))
        for offset_fn in (F.lag, F.lead)
    )
    is_outlier = (
        ~is_plausible(log_ratio_prev)
        & ~is_plausible(log_ratio_next)
        & (log_ratio_prev * log_ratio_next > 0)
    )
    return monthly_prices.withColumn("is_slip", F.coalesce(is_outlier, F.lit(False)))


def flag_price_spikes(monthly_prices: DataFrame, series_keys: list[str]) -> DataFrame:
    """Add `usual` (the median of the prior twelve months) and `is_spike`, dropping months with too little history."""
    with_history = monthly_prices.withColumn(
        "past",
        F.sort_array(
            F.collect_list("price").over(
                month_window(series_keys).rangeBetween(-12, -1)
            )
        ),
    )
    with_baseline = with_history.filter(
        F.array_size("past") >= MIN_MONTHS_OF_YEAR
    ).withColumn("usual", sorted_median("past"))
    return with_baseline.withColumn(
        "is_spike", F.col("price") >= SPIKE_FACTOR * F.col("usual")
    ).drop("past")


def _load_monthly_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    return compute_monthly_prices(
        Landing(spark, landing_dir).read("price_quotes"), MARKET_SERIES_KEY
    )
