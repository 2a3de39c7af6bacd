"""Access to the master view's staging tables for downstream jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.food.panel import (
    DOWNLOAD_INPUTS,
    FOOD_INPUTS,
    FOOD_PANEL,
    FOOD_PANEL_SCHEMA,
    build_archive_panel,
    build_food_panel,
    food_download_load,
    food_panel_load,
)
from panelspark.plans.macro.panel import (
    MACRO_INPUTS,
    MACRO_PANEL,
    MACRO_PANEL_SCHEMA,
    build_macro_panel,
    macro_panel_load,
)
from panelspark.plans.macro.source import MacroSource
from panelspark.plans.poverty.load import (
    POVERTY_INPUTS,
    POVERTY_RECORDS,
    POVERTY_RECORDS_SCHEMA,
    build_poverty_records,
    poverty_records_load,
)
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing

STAGING_TABLES = {
    MACRO_PANEL: MACRO_PANEL_SCHEMA,
    FOOD_PANEL: FOOD_PANEL_SCHEMA,
    POVERTY_RECORDS: POVERTY_RECORDS_SCHEMA,
}
# The country list is copied into the warehouse so that the view does not depend on the landing directory.
TRACKED_COUNTRIES = "tracked_countries"
VIEW_TABLES = [*STAGING_TABLES, TRACKED_COUNTRIES]


class LoadSpec(NamedTuple):
    """A table's landing inputs (primary input first), the transformation that derives it, and its load job."""

    inputs: list[str]
    derive: Callable[[Landing], DataFrame]
    job: Callable[[SparkSession, str, str], DataFrame] | None = None


DOWNLOAD_LOAD = LoadSpec(DOWNLOAD_INPUTS, build_archive_panel, food_download_load)
_LOADS = {
    MACRO_PANEL: LoadSpec(
        MACRO_INPUTS,
        lambda landing: build_macro_panel(
            MacroSource.landed(landing.spark, landing.root)
        ),
        macro_panel_load,
    ),
    FOOD_PANEL: LoadSpec(
        FOOD_INPUTS,
        lambda landing: build_food_panel(*map(landing.read, FOOD_INPUTS)),
        food_panel_load,
    ),
    POVERTY_RECORDS: LoadSpec(
        POVERTY_INPUTS,
        lambda landing: build_poverty_records(landing.read_packed("poverty_responses")),
        poverty_records_load,
    ),
    TRACKED_COUNTRIES: LoadSpec(
        ["countries"], lambda landing: landing.read("countries")
    ),
}


class Staging:
    """Reads staging tables from the warehouse, deriving any missing table from its landing inputs.

    A stored table is reloaded first if its inputs have changed since the last load.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self.landing = Landing(spark, landing_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)

    def load_of(self, name: str) -> LoadSpec:
        """Return the table's load spec. The food panel falls back to the zip downloads if `food_rows` is missing."""
        return (
            DOWNLOAD_LOAD
            if name == FOOD_PANEL and not self.landing.exists("food_rows")
            else _LOADS[name]
        )

    def read(self, name: str) -> DataFrame:
        """Return the table, reloading it if stale. A missing table is derived without being written."""
        return (
            self.store(name)
            if self.warehouse.table(name).exists()
            else self.load_of(name).derive(self.landing)
        )

    def store(self, name: str) -> DataFrame:
        """Return the table, first writing it to the warehouse if it is missing or stale."""
        table = self.warehouse.table(name)
        stored_fingerprints = table.progress().get("inputs", {})
        if (stored_fingerprints or table.folders()) and not self._have_changed(
            stored_fingerprints
        ):
            return table.read()
        load = (
            DOWNLOAD_LOAD
            if list(stored_fingerprints) == DOWNLOAD_INPUTS
            else self.load_of(name)
        )
        if table.exists() and load.job:
            return load.job(self.landing.spark, self.landing.root, self.warehouse.root)
        fingerprints = self.landing.fingerprints(load.inputs)
        return self.warehouse.publish(name, load.derive(self.landing), fingerprints)

    def _have_changed(self, fingerprints: dict[str, str]) -> bool:
        return (
            all(map(self.landing.exists, fingerprints))
            and self.landing.fingerprints(fingerprints) != fingerprints
        )
