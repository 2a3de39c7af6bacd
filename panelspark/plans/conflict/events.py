"""Conflict events are versioned. Only the latest version determines an event's location, date and severity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.periods import month_index
from panelspark.operators.versions import (
    MergeRule,
    aggregate_each,
    get_latest_records,
    filter_by_batch_ids,
)
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.arrivals import iter_pending_batches
from panelspark.sources.landing import Landing

_LATEST_VERSION_RULE = MergeRule(
    ["event_id"], ["updated_at"], aggregate_each("min", "first_issued")
)
_MONTHLY_SUMS_RULE = MergeRule(
    ["country_code", "month_start", "event_type"],
    totals=aggregate_each(
        "sum", "event_count", "fatalities", "unknown_tolls", "corrected_events"
    ),
)


def conflict_monthly_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new event versions into `conflict_current` and overwrite its summary table `conflict_monthly`.

    The summary is updated incrementally: for each event with a new version, the previous contribution is subtracted
    and the new one added. It is fully recomputed on the first run, and after a run that failed between the two writes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    current_table = warehouse.table("conflict_current", _LATEST_VERSION_RULE)
    monthly_table = warehouse.table("conflict_monthly")

    def get_summary_inputs() -> dict[str, str]:
        return {"conflict_current": current_table.folders()[-1]}

    def is_summary_up_to_date() -> bool:
        return (
            current_table.exists()
            and monthly_table.progress().get("inputs") == get_summary_inputs()
        )

    previous_events = current_table.read() if is_summary_up_to_date() else None
    event_versions = (
        Landing(spark, landing_dir)
        .read("conflict_events")
        .withColumn("first_issued", F.col("updated_at"))
    )
    for batch_filter, processed_days in iter_pending_batches(
        event_versions, "updated_at", current_table.progress().get("days", {}), 1
    ):
        current_table.merge(
            event_versions.filter(batch_filter), progress={"days": processed_days}
        )
    if not current_table.exists():
        current_table.merge(event_versions)
    if is_summary_up_to_date():
        return monthly_table.read()

    if previous_events is None:
        contributions = _monthly_contributions(current_table.read())
    else:
        batch = current_table.read_last_write()
        replaced_events = filter_by_batch_ids(previous_events, batch, "event_id")
        latest_events = _LATEST_VERSION_RULE.combine(replaced_events.unionByName(batch))
        contributions = (
            monthly_table.read()
            .unionByName(_monthly_contributions(latest_events))
            .unionByName(_monthly_contributions(replaced_events, sign=-1))
        )
    return warehouse.publish(
        "conflict_monthly",
        _MONTHLY_SUMS_RULE.combine(contributions).filter("event_count > 0"),
        get_summary_inputs(),
    )


def current_events(event_versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each event, with its country, date and any `extra_columns`."""
    columns = ["event_id", "updated_at", "country_code", "event_date", *extra_columns]
    return get_latest_records(
        event_versions.select(columns), ["event_id"], ["updated_at"]
    )


def monthly_events(event_versions: DataFrame) -> DataFrame:
    """Return `event_count` per country and `month`. Months without events are omitted."""
    by_month = current_events(event_versions).groupBy(
        "country_code", month_index("event_date").alias("month")
    )
    return by_month.agg(F.count("*").alias("event_count"))


def event_totals() -> list[Column]:
    """Return the `event_count` and `fatalities` aggregate expressions, treating null fatalities as zero."""
    return [
        F.count("*").alias("event_count"),
        F.sum(F.coalesce("fatalities", F.lit(0))).alias("fatalities"),
    ]


def _monthly_contributions(events: DataFrame, sign: int = 1) -> DataFrame:
    """Return each event's contribution to the monthly summary. A `sign` of -1 retracts the contribution."""
    return events.selectExpr(
        "country_code",
        "trunc(event_date, 'month') AS month_start",
        "coalesce(event_type, 'unknown') AS event_type",
        f"{sign}L AS event_count",
        f"{sign}L * coalesce(fatalities, 0) AS fatalities",
        f"IF(fatalities IS NULL, {sign}L, 0) AS unknown_tolls",
        f"IF(first_issued < updated_at, {sign}L, 0) AS corrected_events",
    )
