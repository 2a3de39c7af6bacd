"""Data quality checks on the indicator records before they reach the dashboard."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import (
    BENCHMARK_COLUMNS,
    FIRST_YEAR,
    LAST_YEAR,
    PANEL_INDICATORS,
    PANEL_KEY,
)
from panelspark.functions.numbers import sorted_median
from panelspark.functions.periods import label_year
from panelspark.functions.sql import evaluate_once, is_in
from panelspark.operators.skew import Groups
from panelspark.plans.macro.source import (
    CELL_KEY,
    SERIES_KEY,
    MacroSource,
    explode_years,
)
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import materialize
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing

REJECTION_REASONS = [
    "bad_time",
    "unknown_series",
    "unknown_economy",
    "year_out_of_range",
    "conflict",
]

_SOURCE_SERIES = ["series", "economy"]
# Five standard deviations of a normal distribution, in median absolute deviations.
_JUMP_THRESHOLD_MADS = 7.413
_MIN_OBSERVATIONS_FOR_JUMP = 8


class PivotResult(NamedTuple):
    """Pivoted rows, conflicting cells, the column their `name` comes from, and skew statistics by economy."""

    wide: DataFrame
    conflicts: DataFrame
    named_by: str
    economies: Groups


def macro_duplicate_cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return cells with duplicate records, labeled `conflict` if their values differ and `repeat` otherwise."""
    records = Landing(spark, landing_dir).read("macro_records")

    def count_per_value(df: DataFrame) -> DataFrame:
        # Grouping normalizes -0.0 to 0.0, so min and max use the original values instead of the grouping key.
        return df.groupBy(*CELL_KEY, "obs_value").agg(
            F.count("*").alias("records"), F.min("obs_value").alias("value")
        )

    def aggregate_per_cell(value_counts: DataFrame) -> DataFrame:
        return value_counts.groupBy(CELL_KEY).agg(
            F.sum("records").alias("records"),
            F.expr("sum(IF(obs_value IS NULL, records, 0)) AS null_records"),
            F.count("obs_value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )

    cells = Groups.measure(records, _SOURCE_SERIES).aggregate(
        records, ["time_label", "obs_value"], count_per_value, aggregate_per_cell
    )
    return cells.filter("records > 1").withColumn(
        "kind", F.expr("IF(distinct_values > 1, 'conflict', 'repeat')")
    )


def macro_rejected_records(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that the panel load rejects, each with its first matching rejection reason."""
    source = MacroSource.landed(spark, landing_dir)
    return quarantine_records(
        source, pivot_and_detect_conflicts(source), Warehouse(spark, warehouse_dir)
    )


def pivot_and_detect_conflicts(source: MacroSource) -> PivotResult:
    """Pivot once for both the panel and conflict detection, while concurrently checking for hot `economy` keys."""
    series_counts = source.catalog.groupBy("indicator").count()
    wide, economy_groups, has_column_per_series = run_concurrently(
        source.records.sparkSession,
        lambda: materialize(source.wide_rows()),
        partial(Groups.measure, source.records, ["economy"]),
        series_counts.filter(
            (F.col("count") > 1) | ~is_in("indicator", PANEL_INDICATORS)
        ).isEmpty,
    )
    if has_column_per_series:
        conflicts = wide.filter("conflicts != ''").withColumn(
            "name", F.expr("explode(split(conflicts, ','))")
        )
        return PivotResult(wide, conflicts, "indicator", economy_groups)
    cells = source.long_records().groupBy(*PANEL_KEY, F.col("series").alias("name"))
    return PivotResult(
        wide,
        cells.agg(F.expr("min(value) < max(value) AS differs")).filter("differs"),
        "series",
        economy_groups,
    )


def quarantine_records(
    source: MacroSource, pivoted: PivotResult, warehouse: Warehouse
) -> DataFrame:
    """Overwrite `macro_quarantine` with the rejected records, unchanged except for an added `reason` column.

    Null values and exact duplicates are not reasons for rejection.
    """
    with_catalog = source.records.join(
        source.as_lookup(source.catalog), "series", "left"
    )
    enriched = pivoted.economies.join(
        with_catalog, _build_economy_lookup(source.countries, pivoted.conflicts), "left"
    )
    year = label_year(F.col("time_label"))
    rejection_rules = [
        year.isNull(),
        F.isnull("indicator"),
        F.isnull("is_country") & ~is_in("economy", BENCHMARK_COLUMNS),
        ~year.between(FIRST_YEAR, LAST_YEAR),
        F.expr(f"array_contains(conflicts, time_label || {pivoted.named_by})"),
    ]
    reason = F.coalesce(
        *[
            F.when(condition, name)
            for condition, name in zip(rejection_rules, REJECTION_REASONS, strict=True)
        ]
    )
    flagged = enriched.select(
        *source.records.columns, evaluate_once(reason).alias("reason")
    )
    return warehouse.quarantine(
        "macro_quarantine", flagged.filter("reason IS NOT NULL"), REJECTION_REASONS
    )


def indicator_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return values outside the valid range (`range`) or far from the median of the country's series (`jump`).

    Jump detection uses the median and median absolute deviation (MAD), which are robust to outliers.
    """
    source = MacroSource.landed(spark, landing_dir)
    series_stats = (
        source.of_countries(source.histories())
        .withColumn("known", F.sort_array(F.array_compact("values")))
        .withColumn("series_median", sorted_median("known"))
        .withColumn(
            "deviations",
            F.expr("sort_array(transform(known, value -> abs(value - series_median)))"),
        )
        .withColumns(
            {
                "series_mad": sorted_median("deviations"),
                "observations": F.array_size("known"),
            }
        )
    )
    value, mad = F.col("value"), F.col("series_mad")
    has_history = (F.col("observations") >= _MIN_OBSERVATIONS_FOR_JUMP) & (mad > 0)
    is_jump = has_history & (
        F.abs(value - F.col("series_median")) > _JUMP_THRESHOLD_MADS * mad
    )
    reason = F.when(
        ~value.between(F.col("min_valid"), F.col("max_valid")), "range"
    ).when(is_jump, "jump")
    flagged = explode_years(series_stats).select(
        *SERIES_KEY, "year", value, "series_median", mad, reason.alias("reason")
    )
    return flagged.filter("reason IS NOT NULL")


def _build_economy_lookup(countries: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return each economy's `is_country` flag and `conflicts` array (at most one entry per tracked year and series)."""
    conflict_keys = conflicts.selectExpr("country_code", "'YR' || year || name", "NULL")
    combined = conflict_keys.union(
        countries.selectExpr("country_code", "NULL", "true")
    ).toDF("economy", "conflict", "is_country")
    return combined.groupBy("economy").agg(
        F.expr("max(is_country) is_country"), F.expr("array_agg(conflict) conflicts")
    )
