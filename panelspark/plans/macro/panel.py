"""The wide country-by-year indicator panel, with poverty benchmarks joined to each row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import BENCHMARK_COLUMNS, PANEL_INDICATORS, PANEL_KEY
from panelspark.functions.numbers import round_doubles
from panelspark.functions.sql import is_in
from panelspark.operators.fill import fill_forward_backward
from panelspark.operators.reshape import pivot_unique, require_unique
from panelspark.plans.macro.quality import (
    pivot_and_detect_conflicts,
    quarantine_records,
)
from panelspark.plans.macro.source import CELL_KEY, MacroSource
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import scratch_scope
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing

MACRO_PANEL = "macro_panel"
MACRO_INPUTS = ["macro_records", "series_catalog", "countries"]
_MEASURES = [*PANEL_INDICATORS, *BENCHMARK_COLUMNS.values()]
MACRO_PANEL_SCHEMA = ", ".join(
    ["country_code string, year int", *[f"{name} double" for name in _MEASURES]]
)
_STORED_DECIMALS = 4


def macro_panel_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the staging table `macro_panel`, and quarantine invalid records.

    Cells with conflicting values are left null. With `strict`, any duplicate cell key raises
    `RepeatedKeyError` instead, before anything is written.
    """
    fingerprints = Landing(spark, landing_dir).fingerprints(MACRO_INPUTS)
    source = MacroSource.landed(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if strict:
        require_unique(source.records, CELL_KEY)
    with scratch_scope(spark):
        pivoted = pivot_and_detect_conflicts(source)
        wide = pivoted.wide
        published, _ = run_concurrently(
            spark,
            lambda: warehouse.publish(
                MACRO_PANEL,
                _assemble_panel(source.of_countries(wide), _extract_benchmarks(wide)),
                fingerprints,
            ),
            partial(quarantine_records, source, pivoted, warehouse),
        )
    return published


def macro_poverty_benchmarks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the yearly poverty ratio benchmarks for the world, the regions and the income groups."""
    return build_benchmarks(MacroSource.landed(spark, landing_dir))


def build_macro_panel(
    source: MacroSource, benchmarks: DataFrame | None = None
) -> DataFrame:
    """Build one row per tracked country and reported year, with its values (never imputed) and the `benchmarks`.

    By default, the benchmarks are derived from `source`.
    """
    wide = source.wide_rows()
    return _assemble_panel(
        source.of_countries(wide),
        _extract_benchmarks(wide) if benchmarks is None else benchmarks,
    )


def build_benchmarks(source: MacroSource) -> DataFrame:
    """Return each benchmark group's poverty ratio for every year in which any of the groups has a record.

    Gaps are forward-filled and then backward-filled, so that charts show a continuous benchmark line.
    """
    return _extract_benchmarks(source.wide_rows())


def with_benchmarks(df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Left-join the benchmarks on `year`. They have at most one row per tracked year, so they are broadcast."""
    return df.join(F.broadcast(benchmarks), "year", "left")


def _assemble_panel(wide: DataFrame, benchmarks: DataFrame) -> DataFrame:
    return with_benchmarks(
        round_doubles(wide, _STORED_DECIMALS), benchmarks
    ).selectExpr(*PANEL_KEY, *_MEASURES)


def _extract_benchmarks(wide: DataFrame) -> DataFrame:
    benchmark_rows = wide.filter(is_in("country_code", BENCHMARK_COLUMNS))
    is_covered = F.expr("bool_or(true) AS is_covered")
    per_year = pivot_unique(
        benchmark_rows,
        ["year"],
        "country_code",
        "poverty_ratio",
        BENCHMARK_COLUMNS,
        is_covered,
    )
    filled = fill_forward_backward(
        per_year, ["is_covered"], "year", list(BENCHMARK_COLUMNS.values())
    )
    return round_doubles(filled.drop("is_covered"), _STORED_DECIMALS)
