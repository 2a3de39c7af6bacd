"""Incrementally update indicator values from a stream of revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import YEARS
from panelspark.operators.versions import MergeRule, aggregate_each
from panelspark.plans.macro.revisions import FIRST_RELEASE, RELEASE_ORDER
from panelspark.plans.macro.source import CELL_KEY, SERIES_KEY, MacroSource
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from panelspark.streaming.runner import run_stream, settled

_NEW_VALUE = "IF(is_deleted, NULL, obs_value) AS obs_value"


def stream_macro_revisions(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision and the revision count of each revised cell into `revised_cells`."""
    merge_rule = MergeRule(CELL_KEY, RELEASE_ORDER, aggregate_each("sum", "revisions"))
    table = Warehouse(spark, warehouse_dir).table("revised_cells", merge_rule)
    deduplicated_df = (
        Landing(spark, landing_dir)
        .stream("macro_revisions")
        .dropDuplicates(["revision_id"])
    )
    updates = deduplicated_df.selectExpr(
        *CELL_KEY,
        "revision_id",
        "published_at",
        "is_deleted",
        _NEW_VALUE,
        "1 AS revisions",
    )
    run_stream(
        updates,
        table,
        lambda batch_df, batch_id: table.merge(batch_df, batch_id=batch_id),
    )
    return table.read()


def stream_latest_indicators(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update `latest_indicators` with the latest value per country and indicator.

    The base records enter the first batch as initial releases that any revision overrides. The state holds all
    tracked years of a series in one fixed-size row, so deleting the latest value falls back to the previous one.
    """
    landing = Landing(spark, landing_dir)
    source = MacroSource.landed(spark, landing_dir)
    merge_rule = MergeRule(SERIES_KEY, ["batch_id"], live="value IS NOT NULL")
    table = Warehouse(spark, warehouse_dir).table("latest_indicators", merge_rule)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settled(spark, batch_df, batch_id) as updates:
            table.append(source.of_countries(updates), batch_id=batch_id)

    initial_releases = landing.stream("macro_records", at_once=True).selectExpr(
        *CELL_KEY, "obs_value", *FIRST_RELEASE
    )
    releases = initial_releases.union(
        landing.stream("macro_revisions").selectExpr(
            *CELL_KEY, _NEW_VALUE, *RELEASE_ORDER
        )
    )
    run_stream(
        _get_latest_values(source.with_records(releases).long_records()),
        table,
        write_batch,
        "update",
    )
    return table.read().drop("batch_id")


def _get_latest_values(releases: DataFrame) -> DataFrame:
    """Return the latest value per series. If none remains, emit a null tombstone that replaces the stored row."""
    year_aggs = [
        f"""named_struct('year', {year},
            'release', max(struct(published_at, revision_id, value)) FILTER (WHERE year = {year}),
            'least', min(value) FILTER (WHERE year = {year}))"""
        for year in reversed(YEARS)
    ]
    # Without a revision, the maximum initial value is selected. It is valid only if no other value conflicts with it.
    is_valid = "IF(each.release.revision_id IS NULL, each.release.value = each.least, each.release.value IS NOT NULL)"
    series_df = releases.groupBy(SERIES_KEY).agg(
        F.expr(f"array({', '.join(year_aggs)}) AS years")
    )
    latest_df = series_df.withColumn(
        "newest", F.expr(f"get(filter(years, each -> {is_valid}), 0)")
    )
    return latest_df.selectExpr(
        *SERIES_KEY,
        "newest.year AS data_year",
        "newest.release.value",
        "newest.release.revision_id",
    )
