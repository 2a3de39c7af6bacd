"""Per-country analysis of whether food prices rise after conflict events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import correlation
from panelspark.plans.conflict.events import monthly_events
from panelspark.plans.prices.national import compute_matched_changes
from panelspark.plans.prices.quotes import COUNTRY_SERIES_KEY, compute_monthly_prices
from panelspark.plans.prices.series import flag_price_spikes
from panelspark.sources.landing import Landing

_COUNTRY_MONTH = ["country_code", "month"]
_LAGS = [0, 1, 2, 3]
_MIN_MONTHS_FOR_CORRELATION = 12
# Treat log changes that differ by less than this as equal, to allow for floating-point error.
_CHANGE_TOLERANCE = 1e-14


def conflict_price_correlation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Correlate each country's monthly event count with its price changes 0 to 3 months later."""
    landing = Landing(spark, landing_dir)
    price_changes = compute_matched_changes(
        compute_monthly_prices(landing.read("price_quotes"), COUNTRY_SERIES_KEY),
        "month",
    )
    lagged = (
        price_changes.filter("matched_series > 0")
        .withColumn("lag_months", F.explode(F.lit(_LAGS)))
        .withColumn("month", F.col("month") - F.col("lag_months"))
        .join(monthly_events(landing.read("conflict_events")), _COUNTRY_MONTH, "left")
    )
    month_count = F.count("*")
    coefficient = correlation(
        F.col("change"), F.coalesce("event_count", F.lit(0)), _CHANGE_TOLERANCE
    )
    return lagged.groupBy("country_code", "lag_months").agg(
        month_count.alias("months"),
        F.when(month_count >= _MIN_MONTHS_FOR_CORRELATION, coefficient).alias(
            "correlation"
        ),
    )


def conflict_spike_lift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each country's lift: the price spike rate after conflict months divided by that after other months."""
    landing = Landing(spark, landing_dir)
    spike_flags = flag_price_spikes(
        compute_monthly_prices(landing.read("price_quotes"), COUNTRY_SERIES_KEY),
        COUNTRY_SERIES_KEY,
    )
    monthly_spikes = spike_flags.groupBy(_COUNTRY_MONTH).agg(
        F.count("*").alias("judged"), F.count_if("is_spike").alias("spikes")
    )
    previous_month_events = monthly_events(landing.read("conflict_events")).withColumn(
        "month", F.col("month") + 1
    )

    cohort_conditions = {
        "conflict": F.isnotnull("event_count"),
        "calm": F.isnull("event_count"),
    }
    count_exprs = [
        F.sum(F.when(condition, F.col(count_column)).otherwise(0)).alias(
            f"{count_column}_{cohort}"
        )
        for cohort, condition in cohort_conditions.items()
        for count_column in ("judged", "spikes")
    ]
    lift_sql = "try_divide(try_divide(spikes_conflict, judged_conflict), try_divide(spikes_calm, judged_calm))"
    totals = (
        monthly_spikes.join(previous_month_events, _COUNTRY_MONTH, "left")
        .groupBy("country_code")
        .agg(*count_exprs)
    )
    return totals.withColumn("lift", F.expr(lift_sql))
