"""Streaming alerts for sharp price increases over a market's previous report."""

import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelspark.functions.periods import month_index, utc_date
from panelspark.operators.ordering import with_previous
from panelspark.operators.skew import Groups
from panelspark.operators.versions import MergeRule
from panelspark.plans.prices.quotes import MARKET_SERIES_KEY, filter_valid_quotes
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import materialize
from panelspark.sinks.tables import Table
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from panelspark.streaming.prices import deduplicate_quote_stream
from panelspark.streaming.runner import collect_distinct_months, run_stream, settled

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JUMP_FACTOR = 1.5

# `instant` is the report timestamp in epoch microseconds, and `month` is its month index in UTC.
_SORT_KEY = ["instant", "quote_id"]
_REPORT_COLUMNS = [*MARKET_SERIES_KEY, *_SORT_KEY, "price"]
_SERIES_STATE_SCHEMA = "market_id bigint, commodity string, instant bigint, quote_id bigint, price double, months array<int>"
# Python call overhead far exceeds the work per series, so series are hashed into this many state buckets.
# Changing this value invalidates existing checkpoints.
_STATE_BUCKETS = 8192
_IS_JUMP = f"coalesce(price >= {JUMP_FACTOR}D * previous.price, false)"


def stream_price_jump_alerts(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append to `price_alerts` each quote that is at least 1.5 times the previous price in its series.

    In-order quotes need only the last price of each series, which is kept in state. An out-of-order quote is
    sorted among the stored reports of the surrounding months. If that changes or invalidates the next quote's
    alert, a row whose `kind` is correction or withdrawal is appended. No alert is written twice.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    alerts = warehouse.table(
        "price_alerts",
        MergeRule(["quote_id"], ["batch_id"], live="kind != 'withdrawal'"),
    )
    history = warehouse.table("price_reports", partition_by="month")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settled(spark, batch_df, batch_id) as df:
            quotes = df.where("months IS NULL").drop("months")
            reports = _with_earlier_reports(
                quotes, df.where("months IS NOT NULL"), history, batch_id
            )
            run_concurrently(
                spark,
                partial(history.append, quotes, batch_id=batch_id),
                lambda: alerts.append(
                    _compute_alert_updates(reports, batch_id), batch_id=batch_id
                ),
            )

    valid_quotes = filter_valid_quotes(
        Landing(spark, landing_dir).stream("price_quotes")
    )
    timestamped_df = valid_quotes.withColumns(
        {
            "instant": F.unix_micros("reported_at"),
            "month": month_index(utc_date("reported_at")),
        }
    )
    reports = timestamped_df.select(*_REPORT_COLUMNS, "month")
    run_stream(
        deduplicate_quote_stream(reports).unionByName(
            _get_previous_states(reports), allowMissingColumns=True
        ),
        alerts,
        write_batch,
    )
    return alerts.read().drop("kind", "batch_id")


def _get_previous_states(reports: DataFrame) -> DataFrame:
    """Return the pre-batch state (last report and all `months`) of each previously seen series in a batch."""
    # Reports with a null series key or timestamp cannot be tracked, and nulls would make pandas cast IDs to float.
    latest_reports = reports.dropna().mapInPandas(
        _keep_latest_per_month, reports.schema
    )
    buckets = latest_reports.withColumn(
        "bucket", F.pmod(F.xxhash64(*MARKET_SERIES_KEY), F.lit(_STATE_BUCKETS))
    ).groupBy("bucket")
    state_schema = f"series array<struct<{_SERIES_STATE_SCHEMA}>>"
    return buckets.applyInPandasWithState(
        _update_series_state,
        _SERIES_STATE_SCHEMA,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _keep_latest_per_month(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest report per series and month before the shuffle, so that hot keys do not cause skew."""
    for reports in batches:
        yield reports.sort_values(_SORT_KEY).drop_duplicates(
            [*MARKET_SERIES_KEY, "month"], keep="last"
        )


def _update_series_state(
    bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (state_rows,) = state.getOption or [[]]
    previous = {
        (market, commodity): (tuple(latest), months)
        for market, commodity, *latest, months in state_rows
    }
    updated = {}
    for reports in batches:
        for row in zip(
            *[reports[name].tolist() for name in (*_REPORT_COLUMNS, "month")],
            strict=True,
        ):
            key, report, month = row[:2], row[2:-1], row[-1]
            latest, months = updated.get(key) or previous.get(key) or (report, [])
            updated[key] = max(latest, report), (
                months if month in months else [*months, month]
            )
    state.update(
        (
            [
                (*key, *latest, sorted(months))
                for key, (latest, months) in (previous | updated).items()
            ],
        )
    )
    if previous_rows := [
        (*key, *latest, list(months))
        for key, (latest, months) in previous.items()
        if key in updated
    ]:
        yield pd.DataFrame(previous_rows, columns=[*_REPORT_COLUMNS, "months"])


def _with_earlier_reports(
    quotes: DataFrame, states: DataFrame, history: Table, batch_id: int
) -> DataFrame:
    """Union the batch's quotes, flagged `is_new`, with reports from earlier batches that may be adjacent to them."""
    reports = quotes.selectExpr(*_REPORT_COLUMNS, "true AS is_new", "false AS was_jump")
    if states.isEmpty():
        return reports
    batch_aggs = [
        F.min(F.struct(*_SORT_KEY)).alias("first"),
        F.collect_set("month").alias("touched"),
    ]
    existing_series = materialize(
        states.join(
            quotes.groupBy(MARKET_SERIES_KEY).agg(*batch_aggs), MARKET_SERIES_KEY
        )
    )
    in_order = F.struct(*_SORT_KEY) < F.col("first")
    reports = reports.union(
        existing_series.where(in_order).selectExpr(*_REPORT_COLUMNS, "false", "false")
    )

    adjacent_months = "array_max(filter(months, other -> other < own)), array_min(filter(months, other -> other > own))"
    lookup_months = f"array_intersect(months, flatten(transform(touched, own -> array(own, {adjacent_months}))))"
    lookup_keys = existing_series.where(~in_order).selectExpr(
        *MARKET_SERIES_KEY, f"explode({lookup_months}) AS month"
    )
    if not (months := collect_distinct_months(lookup_keys)):
        return reports
    history_df = history.read().where(
        F.col("month").isin(months) & (F.col("batch_id") < batch_id)
    )
    earlier_reports = materialize(
        history_df.join(lookup_keys, lookup_keys.columns, "left_semi")
    )
    lagged_df = with_previous(
        earlier_reports,
        Groups.measure(earlier_reports, MARKET_SERIES_KEY),
        _SORT_KEY,
        ["price"],
    )
    return reports.union(lagged_df.selectExpr(*_REPORT_COLUMNS, "false", _IS_JUMP))


def _compute_alert_updates(reports: DataFrame, batch_id: int) -> DataFrame:
    """Return the alert changes for new quotes and for existing quotes that now directly follow a new one."""
    lagged_df = with_previous(
        reports,
        Groups.measure(reports, MARKET_SERIES_KEY),
        _SORT_KEY,
        ["quote_id", "price", "is_new"],
    )
    return lagged_df.where(
        f"(is_new OR previous.is_new) AND (was_jump OR {_IS_JUMP})"
    ).selectExpr(
        "quote_id",
        *MARKET_SERIES_KEY,
        "timestamp_micros(instant) AS reported_at",
        "price",
        "previous.quote_id AS previous_quote_id",
        "previous.price AS previous_price",
        "price / previous.price AS ratio",
        f"CASE WHEN NOT was_jump THEN 'alert' WHEN {_IS_JUMP} THEN 'correction' ELSE 'withdrawal' END AS kind",
        f"bigint({batch_id}) AS batch_id",
    )
