"""Weekly statistics from the stream of price quotes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import utc_date
from panelspark.operators.versions import MergeRule, aggregate_each
from panelspark.plans.prices.quotes import filter_valid_quotes
from panelspark.session import run_concurrently
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from panelspark.streaming.runner import run_stream, settled

LATE_AFTER_DAYS = 30

_WEEK_KEY = ["country_code", "commodity", "week_start"]
_WEEKLY_MERGE_RULE = MergeRule(
    _WEEK_KEY,
    totals={
        **aggregate_each("sum", "quotes", "late_quotes", "total_price"),
        "mean_price": "try_divide(sum(total_price), sum(quotes))",
        "min_price": "min(min_price)",
        "max_price": "max(max_price)",
    },
)


def stream_price_windows(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update `price_weekly` with price statistics per country, commodity and week (starting on Monday).

    Quotes reported more than 30 days after their quote date are counted separately, excluded from the price
    statistics and written to `late_quotes`. Lateness depends only on the quote, not on stream progress, so
    a replay produces the same results.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    weekly_stats = warehouse.table("price_weekly", _WEEKLY_MERGE_RULE)
    late_quotes = warehouse.table("late_quotes")
    is_late = F.date_diff(utc_date("reported_at"), "quoted_on") > LATE_AFTER_DAYS

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settled(spark, batch_df, batch_id) as quotes:
            updates = quotes.withColumn(
                "week_start", F.trunc("quoted_on", "week")
            ).select(
                *_WEEK_KEY,
                (~is_late).cast("bigint").alias("quotes"),
                is_late.cast("bigint").alias("late_quotes"),
                *[
                    F.when(~is_late, F.col("price")).alias(f"{stat}_price")
                    for stat in ("total", "min", "max")
                ],
            )
            run_concurrently(
                spark,
                partial(weekly_stats.merge, updates, batch_id=batch_id),
                partial(
                    late_quotes.append,
                    quotes.filter(is_late).drop("batch_id"),
                    batch_id=batch_id,
                ),
            )

    run_stream(
        deduplicate_quote_stream(Landing(spark, landing_dir).stream("price_quotes")),
        weekly_stats,
        write_batch,
    )
    return weekly_stats.read().drop("total_price")


def deduplicate_quote_stream(quotes: DataFrame) -> DataFrame:
    """Return valid quotes deduplicated by `quote_id`, however late duplicates arrive. Only IDs are kept in state."""
    return filter_valid_quotes(quotes).dropDuplicates(["quote_id"])
