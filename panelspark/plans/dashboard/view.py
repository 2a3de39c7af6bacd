"""The master view: all three sources joined into one row per country and year, in the dashboard's display units."""

from collections.abc import Container
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import (
    BENCHMARK_COLUMNS,
    ENERGY_ADEQUACY_ITEM,
    FOOD_INSECURITY_ITEM,
    PANEL_KEY,
    REGIONS,
    UNDERNOURISHMENT_ITEM,
    country_region,
)
from panelspark.functions.numbers import cast_to_double, round_scaled
from panelspark.operators.fill import fill_forward, with_provenance
from panelspark.operators.fuse import merge_sources
from panelspark.plans.dashboard.staging import VIEW_TABLES, Staging
from panelspark.plans.food.panel import FOOD_COLUMNS
from panelspark.plans.poverty.load import METRICS
from panelspark.plans.poverty.surveys import with_survey_year
from panelspark.session import run_concurrently
from panelspark.sinks.warehouse import Warehouse

MASTER_VIEW = "master_view"

# Formatters that scale and round staging values for display.
_round_millions = partial(round_scaled, shift=6, digits=2)
_round_share = partial(round_scaled, shift=2, digits=4)
_round_rate = partial(round_scaled, digits=2)
_round_index = partial(round_scaled, digits=3)

# Maps each measure to its source column and formatter, in output column order.
_MEASURES = {
    "total_population_millions": ("total_population", _round_millions),
    "population_growth_pct": ("population_growth_annual_pct", _round_share),
    "rural_population_pct": ("rural_population_pct", _round_share),
    "fertility_rate": ("fertility_rate_total", _round_rate),
    "regional_poverty_avg": ("regional_poverty_avg", _round_share),
    "poverty_ratio": ("poverty_ratio", _round_share),
    "child_stunting_pct": ("child_stunting_pct", _round_share),
    "low_birthweight_pct": ("low_birthweight_pct", _round_share),
    "agri_employment_pct": ("agri_employment_pct", _round_share),
    "energy_adequacy": (FOOD_COLUMNS[ENERGY_ADEQUACY_ITEM], _round_share),
    "fao_undernourishment_pct": (FOOD_COLUMNS[UNDERNOURISHMENT_ITEM], _round_share),
    "food_insecurity_pct": (FOOD_COLUMNS[FOOD_INSECURITY_ITEM], _round_share),
    "mpi_headcount_pct": ("poverty_headcount_pct", _round_share),
    "mpi_intensity": ("deprivation_intensity", _round_share),
    "mpi_score": ("mpi_score", _round_index),
    "poverty_ratio_raw": ("poverty_ratio_raw", _round_share),
    "child_stunting_pct_raw": ("child_stunting_pct_raw", _round_share),
    "mpi_score_raw": ("mpi_score_raw", _round_index),
    "world_poverty_avg": (BENCHMARK_COLUMNS["WLD"], _round_share),
    "low_income_poverty_avg": (BENCHMARK_COLUMNS["LIC"], _round_share),
    "lower_middle_income_poverty_avg": (BENCHMARK_COLUMNS["LMC"], _round_share),
}
# These measures are reported irregularly, so the last known value is forward-filled into later years.
FORWARD_FILLED_MEASURES = [
    "poverty_ratio",
    "child_stunting_pct",
    "low_birthweight_pct",
    "agri_employment_pct",
    "energy_adequacy",
    "fao_undernourishment_pct",
    "food_insecurity_pct",
    "mpi_headcount_pct",
    "mpi_intensity",
    "mpi_score",
]
BENCHMARK_MEASURES = [name for name in _MEASURES if name.endswith("_poverty_avg")]
_PROVENANCE = {
    "poverty_ratio": "poverty_data_year",
    "child_stunting_pct": "stunting_data_year",
}


def master_view(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the view `master_view` over the three staging tables, first loading any that are missing or stale.

    The view is not materialized. Country filters are pushed down to the scans, while year filters apply only
    after the forward fill, so neither changes any values.
    """
    staging = Staging(spark, landing_dir, warehouse_dir)
    run_concurrently(spark, *[partial(staging.store, name) for name in VIEW_TABLES])
    return open_warehouse(spark, staging.warehouse.root)[MASTER_VIEW]


def open_warehouse(
    spark: SparkSession, warehouse_dir: str, prefix: str = ""
) -> dict[str, DataFrame]:
    """Register current snapshots of the staging tables and the master view as temp views, and return them by name.

    Works in any session, needs only the warehouse, and runs no loads. Set a `prefix` for the view names
    to open several warehouses in the same session.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {name: warehouse.table(name).read() for name in VIEW_TABLES}
    tables[MASTER_VIEW] = build_master_view(*tables.values())
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
    return tables


def build_view_from_staging(staging: Staging) -> DataFrame:
    """Build the master view as a single plan without creating tables, so Spark prunes unused columns and sources."""
    return build_master_view(*map(staging.read, VIEW_TABLES))


def build_master_view(
    macro: DataFrame, food: DataFrame, poverty: DataFrame, countries: DataFrame
) -> DataFrame:
    """Join the staging tables into the view. Measures may be numbers or strings; non-numeric strings become null.

    The macro panel is the join spine, so food and poverty values from years it lacks are not forward-filled.
    """
    # Record provenance before casting: any non-null source value sets the data year, even a non-numeric string.
    macro_with_provenance = with_provenance(macro, "year", _PROVENANCE)
    spine = cast_to_double(macro_with_provenance, macro.drop(*PANEL_KEY).columns)
    sources = [
        cast_to_double(food, list(FOOD_COLUMNS.values())),
        cast_to_double(with_survey_year(poverty), METRICS).select(*PANEL_KEY, *METRICS),
    ]
    raw_columns = {
        name: F.col(name.removesuffix("_raw"))
        for name in _MEASURES
        if name.endswith("_raw")
    }
    fill_columns = [
        *[_MEASURES[name][0] for name in FORWARD_FILLED_MEASURES],
        *_PROVENANCE.values(),
    ]
    merged = merge_sources(spine, sources, PANEL_KEY, is_unique=True)
    filled = fill_forward(
        merged.withColumns(raw_columns), ["country_code"], "year", fill_columns
    )
    return with_country_attributes(filled, countries).select(
        "country_code",
        "country_name",
        "year",
        *format_measures(_MEASURES).values(),
        *[F.col(name).cast("bigint") for name in _PROVENANCE.values()],
    )


def with_country_attributes(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name`, and set `regional_poverty_avg` from the benchmark column for the country's region."""
    country_attributes = countries.select(
        "country_code", "display_name", "benchmark_group"
    )
    when_clauses = " ".join(
        f"WHEN '{region}' THEN {BENCHMARK_COLUMNS[region]}" for region in REGIONS
    )
    enriched = df.join(country_attributes, "country_code", "left").select(
        "*", country_region()
    )
    return enriched.withColumns(
        {
            "country_name": F.coalesce("display_name", "country_code"),
            "regional_poverty_avg": F.expr(f"CASE region {when_clauses} END"),
        }
    )


def format_measures(measures: Container[str]) -> dict[str, Column]:
    """Map each requested measure to an expression that scales and rounds its source column."""
    return {
        name: formatter(column).alias(name)
        for name, (column, formatter) in _MEASURES.items()
        if name in measures
    }


def get_staging_column(measure: str) -> str:
    """Return the name of the staging column that a view measure is derived from."""
    return _MEASURES[measure][0]
