"""Streaming watch list of food prices in countries with recent unrest.

Spark's stream-stream join cannot retract rows, which event corrections require. Instead, the state holds monthly
price aggregates and the latest version of each event. Both are written to tables partitioned by month, and the
join is recomputed only for the months affected by each micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_index, month_start
from panelspark.operators.versions import MergeRule
from panelspark.plans.conflict.events import event_totals
from panelspark.session import run_concurrently
from panelspark.sinks.tables import Table
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from panelspark.streaming.prices import deduplicate_quote_stream
from panelspark.streaming.runner import collect_distinct_months, run_stream, settled

_COUNTRY_MONTH_KEY = ["country_code", "month"]
_ENTRY_KEY = ["country_code", "commodity", "month"]


def stream_conflict_price_watch(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the `price_watch` table: monthly prices for countries with unrest in the same or previous month."""
    warehouse = Warehouse(spark, warehouse_dir)
    latest_by = partial(MergeRule, order=["batch_id"])
    prices = warehouse.table("watched_prices", latest_by(_ENTRY_KEY), "month")
    events = warehouse.table(
        "watched_events",
        latest_by([*_COUNTRY_MONTH_KEY, "event_id"], live="is_current"),
        "month",
    )
    watch = warehouse.table(
        "price_watch",
        latest_by(["country_code", "commodity", "month_start"], live="event_count > 0"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settled(spark, batch_df, batch_id) as updates_df:
            prices_df = updates_df.filter("event_id IS NULL").select(
                *_ENTRY_KEY, "quotes", "mean_price", "batch_id"
            )
            # Emit a row for each country-month in an event's version history, so superseded rows are retracted.
            events_df = updates_df.withColumn("place", F.explode("places")).selectExpr(
                "place.*",
                "event_id",
                "place = latest.place AS is_current",
                "latest.fatalities",
                "batch_id",
            )
            run_concurrently(
                spark,
                partial(prices.append, prices_df, batch_id=batch_id),
                partial(events.append, events_df, batch_id=batch_id),
            )
            affected_keys_df = (
                prices_df.select(_COUNTRY_MONTH_KEY)
                .union(_expand_to_next_month(events_df).select(_COUNTRY_MONTH_KEY))
                .distinct()
            )
            watch.append(
                _build_watch_entries(prices, events, affected_keys_df, batch_id),
                batch_id=batch_id,
            )

    run_stream(
        _aggregate_prices_and_events(Landing(spark, landing_dir)),
        watch,
        write_batch,
        "update",
    )
    return watch.read().drop("batch_id")


def _aggregate_prices_and_events(landing: Landing) -> DataFrame:
    """Return one row per price entry and per event from a single aggregation, as update mode allows only one."""
    quotes_df = deduplicate_quote_stream(landing.stream("price_quotes")).withColumn(
        "month", month_index("quoted_on")
    )
    country_month = F.struct(
        "country_code", month_index("event_date").alias("month")
    ).alias("place")
    versions_df = landing.stream("conflict_events").select(
        "event_id", "updated_at", country_month, "fatalities"
    )
    combined_df = quotes_df.select(*_ENTRY_KEY, "price").unionByName(
        versions_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*_ENTRY_KEY, "event_id").agg(
        F.count("price").alias("quotes"),
        F.avg("price").alias("mean_price"),
        F.max(F.struct("updated_at", "place", "fatalities")).alias("latest"),
        F.collect_set("place").alias("places"),
    )


def _expand_to_next_month(events_df: DataFrame) -> DataFrame:
    """Explode each event into one row for its own month and one for the following month."""
    return events_df.withColumn("month", F.expr("explode(array(month, month + 1))"))


def _build_watch_entries(
    prices: Table, events: Table, affected_keys_df: DataFrame, batch_id: int
) -> DataFrame:
    """Recompute the entries for the affected country-months. Entries with no remaining events get a count of 0."""
    months = collect_distinct_months(affected_keys_df)
    events_df = events.read().filter(
        F.col("month").isin([month - lag for month in months for lag in (0, 1)])
    )
    unrest_df = (
        _expand_to_next_month(events_df)
        .groupBy(_COUNTRY_MONTH_KEY)
        .agg(*event_totals())
    )
    prices_df = (
        prices.read()
        .filter(F.col("month").isin(months))
        .join(affected_keys_df, _COUNTRY_MONTH_KEY, "left_semi")
    )
    return (
        prices_df.join(unrest_df, _COUNTRY_MONTH_KEY, "left")
        .fillna(0, ["event_count", "fatalities"])
        .select(
            "country_code",
            "commodity",
            month_start("month").alias("month_start"),
            "quotes",
            "mean_price",
            "event_count",
            "fatalities",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
    )
