"""A materialized master view, updated incrementally from source revisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import PANEL_KEY, YEARS
from panelspark.operators.versions import MergeRule, diff_by_key
from panelspark.plans.dashboard.staging import Staging
from panelspark.plans.dashboard.view import (
    BENCHMARK_MEASURES,
    build_master_view,
    format_measures,
    with_country_attributes,
)
from panelspark.plans.food.panel import FOOD_PANEL
from panelspark.plans.macro.panel import (
    MACRO_INPUTS,
    build_benchmarks,
    build_macro_panel,
    with_benchmarks,
)
from panelspark.plans.macro.revisions import apply_revisions
from panelspark.plans.macro.source import MacroSource
from panelspark.plans.poverty.load import POVERTY_RECORDS
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import materialize
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.arrivals import iter_pending_batches

_MATERIALIZED_VIEW_TABLE = "master_view_copy"
_OTHER_SOURCES = [FOOD_PANEL, POVERTY_RECORDS]


def master_view_incremental(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply pending revisions to the table `master_view_copy` and return the changed rows.

    The first call materializes the unrevised view. Only countries with new revisions are then recomputed,
    across all years because values are forward-filled. For other countries, only years with changed benchmarks
    are refreshed. If any other input has changed since the last call, all countries are recomputed.
    """
    staging = Staging(spark, landing_dir, warehouse_dir)
    view_table = staging.warehouse.table(
        _MATERIALIZED_VIEW_TABLE,
        MergeRule(PANEL_KEY, ["version"], live="NOT is_deleted"),
    )
    macro_fingerprints = staging.landing.fingerprints(MACRO_INPUTS)
    source = MacroSource.landed(spark, landing_dir)
    revisions = staging.landing.read("macro_revisions")
    revised_source = source.with_records(apply_revisions(source.records, revisions))
    *other_sources, benchmarks, (revised_countries, processed_days) = run_concurrently(
        spark,
        *[partial(staging.store, name) for name in _OTHER_SOURCES],
        lambda: materialize(build_benchmarks(revised_source)),
        partial(
            _find_pending_revisions, revisions, view_table.progress().get("days", {})
        ),
    )
    input_versions = {
        **macro_fingerprints,
        **{name: staging.warehouse.table(name).folders() for name in _OTHER_SOURCES},
    }
    benchmarks_by_year = {str(row.year): list(row) for row in benchmarks.collect()}

    def initialize_table_if_missing() -> None:
        if not view_table.exists():
            view = build_master_view(
                build_macro_panel(source), *other_sources, source.countries
            )
            progress = {
                "version": 0,
                "basis": input_versions,
                "days": {},
                "benchmarks": dict.fromkeys(map(str, YEARS), []),
            }
            view_table.replace(
                view.selectExpr("*", "0 AS version", "false AS is_deleted"),
                progress=progress,
            )

    def rebuild_view(records: DataFrame) -> DataFrame:
        panel = build_macro_panel(source.with_records(records), benchmarks)
        return materialize(build_master_view(panel, *other_sources, source.countries))

    if view_table.progress().get("basis", input_versions) != input_versions:
        before = stored_master_view(staging.warehouse)
        after = rebuild_view(revised_source.records)
    elif view_table.progress().get("days") == processed_days:
        before = after = stored_master_view(staging.warehouse).limit(0)
    else:
        affected_records = revised_source.records.join(
            revised_countries.toDF("economy"), "economy", "left_semi"
        )
        _, rebuilt_rows = run_concurrently(
            spark, initialize_table_if_missing, partial(rebuild_view, affected_records)
        )
        stored_view = stored_master_view(staging.warehouse)
        stored_benchmarks = view_table.progress()["benchmarks"]
        changed_years = [
            year
            for year in YEARS
            if stored_benchmarks.get(str(year)) != benchmarks_by_year.get(str(year))
        ]
        stale_rows = stored_view.filter(F.col("year").isin(changed_years)).join(
            revised_countries, "country_code", "left_anti"
        )
        before = stored_view.join(
            revised_countries, "country_code", "left_semi"
        ).unionByName(stale_rows)
        after = rebuilt_rows.unionByName(
            _with_new_benchmarks(stale_rows, benchmarks, source.countries)
        )

    changes = staging.warehouse.publish(
        "master_view_changes", diff_by_key(before, after, PANEL_KEY)
    )
    version = view_table.progress()["version"] + 1
    changed_rows = changes.selectExpr(
        *PANEL_KEY, "new.*", f"{version} AS version", "new IS NULL AS is_deleted"
    )
    view_table.append(
        changed_rows,
        progress={
            "version": version,
            "basis": input_versions,
            "days": processed_days,
            "benchmarks": benchmarks_by_year,
        },
    )
    return changes.selectExpr(
        *PANEL_KEY,
        "change_kind",
        "array_join(changed_columns, ',') AS changed_columns",
        "old.poverty_ratio AS old_poverty_ratio",
        "new.poverty_ratio AS new_poverty_ratio",
    )


def stored_master_view(warehouse: Warehouse) -> DataFrame:
    """Read the current rows of the materialized master view."""
    return (
        warehouse.table(_MATERIALIZED_VIEW_TABLE).read().drop("version", "is_deleted")
    )


def _find_pending_revisions(
    revisions: DataFrame, done: dict[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the economies with pending revisions, and the `done` checkpoint to save once they are applied."""
    is_pending, processed_days = next(
        iter_pending_batches(revisions, "landed_at", done, 1), (F.lit(False), done)
    )
    return (
        materialize(
            revisions.filter(is_pending)
            .selectExpr("economy AS country_code")
            .distinct()
        ),
        processed_days,
    )


def _with_new_benchmarks(
    view: DataFrame, benchmarks: DataFrame, countries: DataFrame
) -> DataFrame:
    enriched = with_country_attributes(
        with_benchmarks(view.drop(*BENCHMARK_MEASURES), benchmarks), countries
    )
    return enriched.withColumns(format_measures(BENCHMARK_MEASURES)).selectExpr(
        *view.columns
    )
