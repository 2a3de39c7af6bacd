"""Transform raw indicator records into the observations shared by all indicator jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import (
    FIRST_YEAR,
    PANEL_INDICATORS,
    PANEL_KEY,
    TIME_LABELS,
    YEARS,
)
from panelspark.functions.sql import is_in
from panelspark.operators.reshape import conflicting_labels, pivot_unique
from panelspark.sources.landing import Landing

# Identifies a cell, using the source's column names.
CELL_KEY = ["series", "economy", "time_label"]
# Identifies a country's time series for one indicator, with at most one observation per tracked year.
SERIES_KEY = ["country_code", "indicator"]

_CATALOG_ATTRIBUTES = ["min_valid", "max_valid", "higher_is_worse"]


@dataclass(frozen=True)
class MacroSource:
    """Indicator records, with the catalog and country list that define which records are tracked."""

    records: DataFrame
    catalog: DataFrame
    countries: DataFrame
    has_small_catalog: bool = False

    @classmethod
    def landed(cls, spark: SparkSession, landing_dir: str) -> "MacroSource":
        """Load the records, catalog and country list from the landing directory."""
        landing = Landing(spark, landing_dir)
        records, catalog, countries = map(
            landing.read, ["macro_records", "series_catalog", "countries"]
        )
        return cls(records, catalog, countries, landing.is_small("series_catalog"))

    def only(self, condition: Column | str) -> "MacroSource":
        """Return a copy with the catalog filtered by `condition`; excluded records are never shuffled."""
        return replace(self, catalog=self.catalog.filter(condition))

    def with_records(self, records: DataFrame) -> "MacroSource":
        """Return a copy with the given records and the same catalog and countries."""
        return replace(self, records=records)

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the catalog is small. `df` must have a fixed number of rows per indicator."""
        return F.broadcast(df) if self.has_small_catalog else df

    def long_records(self) -> DataFrame:
        """Return all economies' records for tracked indicators and years, with warehouse column names."""
        tracked_df = self.records.filter(is_in("time_label", TIME_LABELS)).join(
            self.as_lookup(self.catalog), "series"
        )
        renamed_df = tracked_df.withColumnsRenamed(
            {"economy": "country_code", "obs_value": "value"}
        )
        return renamed_df.withColumn(
            "year", F.expr("try_cast(substr(time_label, 3) AS int)")
        )

    def of_countries(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `country_code` is a tracked country."""
        return df.join(self.countries, "country_code", "left_semi")

    def wide_rows(self) -> DataFrame:
        """Pivot to one row per economy and tracked year that has records, with a column per panel indicator.

        Indicators with conflicting values are set to null and listed in `conflicts`.
        """
        columns = {name: name for name in PANEL_INDICATORS}
        conflicts = conflicting_labels("value", columns).alias("conflicts")
        return pivot_unique(
            self.long_records(), PANEL_KEY, "indicator", "value", columns, conflicts
        )

    def histories(self) -> DataFrame:
        """Return one row per economy and indicator, with catalog attributes and a `values` array by tracked year.

        Years with missing or conflicting values are null. Map-side aggregation reduces records to fixed-size
        rows before the shuffle, so neither a hot economy key nor heavy duplication causes task skew.
        """
        year_columns = {year: f"in_{year}" for year in YEARS}
        attribute_aggs = [F.max(name).alias(name) for name in _CATALOG_ATTRIBUTES]
        wide_df = pivot_unique(
            self.long_records().filter("value IS NOT NULL"),
            SERIES_KEY,
            "year",
            "value",
            year_columns,
            *attribute_aggs,
        )
        return wide_df.selectExpr(
            *SERIES_KEY,
            *_CATALOG_ATTRIBUTES,
            f"array({', '.join(year_columns.values())}) AS values",
        )

    def valid_histories(self) -> DataFrame:
        """Return the histories of tracked countries, with values outside the indicator's valid range set to null."""
        valid_values = F.expr(
            "transform(values, value -> IF(value >= min_valid AND value <= max_valid, value, NULL))"
        )
        return self.of_countries(self.histories()).withColumn("values", valid_values)

    def observations(self) -> DataFrame:
        """Return one row per tracked country, indicator and year with a non-null `value`, partitioned by series."""
        return explode_years(self.of_countries(self.histories())).filter(
            "value IS NOT NULL"
        )

    def valid_observations(self) -> DataFrame:
        """Return the observations within their indicator's valid range."""
        return self.observations().filter("value >= min_valid AND value <= max_valid")


def explode_years(histories: DataFrame) -> DataFrame:
    """Explode each history into one row per tracked `year`, with a nullable `value`."""
    exploded_df = histories.selectExpr(
        "*", "posexplode_outer(values) AS (year, value)"
    ).drop("values")
    return exploded_df.withColumn("year", F.col("year") + FIRST_YEAR)


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest `value` and its `year` for each series."""
    return observations.groupBy(SERIES_KEY).agg(
        F.max("year").alias("year"), F.max_by("value", "year").alias("value")
    )
