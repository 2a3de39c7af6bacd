"""Dashboard extracts derived from the master view."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.domain import PANEL_KEY
from panelspark.operators.fill import fill_forward
from panelspark.plans.conflict.events import current_events, event_totals
from panelspark.plans.dashboard.staging import Staging
from panelspark.plans.dashboard.view import (
    FORWARD_FILLED_MEASURES,
    build_view_from_staging,
)
from panelspark.plans.prices.national import compute_matched_changes
from panelspark.plans.prices.quotes import COUNTRY_SERIES_KEY, compute_median_prices


def dashboard_extract(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the view's trend measures in long format to `dashboard_extract`, as plain Parquet partitioned by year."""
    staging = Staging(spark, landing_dir, warehouse_dir)
    id_columns = ["country_code", "country_name", "year"]
    provenance_columns = ["poverty_data_year", "stunting_data_year"]
    unpivoted = build_view_from_staging(staging).unpivot(
        [*id_columns, *provenance_columns], FORWARD_FILLED_MEASURES, "metric", "value"
    )
    extract = unpivoted.filter("value IS NOT NULL").selectExpr(
        *id_columns,
        "metric",
        "value",
        """CASE metric WHEN 'poverty_ratio' THEN poverty_data_year
                       WHEN 'child_stunting_pct' THEN stunting_data_year END AS data_year""",
    )
    return staging.warehouse.export("dashboard_extract", extract, partition_by="year")


def dashboard_scorecard(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each country's latest headline metrics, including poverty headcount, benchmark gaps and data age."""
    view = build_view_from_staging(Staging(spark, landing_dir, warehouse_dir))
    filled = fill_forward(view, ["country_code"], "year", ["total_population_millions"])
    next_year = F.lead("year").over(Window.partitionBy("country_code").orderBy("year"))
    latest = filled.withColumn("next_year", next_year).filter("next_year IS NULL")
    return latest.selectExpr(
        "country_code",
        "country_name",
        "year",
        "poverty_ratio",
        "child_stunting_pct",
        "food_insecurity_pct",
        "poverty_ratio * total_population_millions AS poor_millions",
        "poverty_ratio - regional_poverty_avg AS region_gap",
        "poverty_ratio - world_poverty_avg AS world_gap",
        "int(year - poverty_data_year) AS poverty_age",
        "int(year - stunting_data_year) AS stunting_age",
    )


def master_view_with_prices(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the view `master_view_with_prices`: poverty and food insecurity joined to yearly prices and conflict.

    `price_ratio` compares only series priced in both years, so markets entering or leaving the sample do not affect it.
    """
    staging = Staging(spark, landing_dir, warehouse_dir)
    quotes = staging.landing.read("price_quotes").withColumn(
        "year", F.year("quoted_on")
    )
    price_changes = compute_matched_changes(
        compute_median_prices(quotes, COUNTRY_SERIES_KEY, "year"), "year"
    )
    events = current_events(staging.landing.read("conflict_events"), "fatalities")
    conflict_totals = events.groupBy(
        "country_code", F.year("event_date").alias("year")
    ).agg(*event_totals())

    view = (
        build_view_from_staging(staging)
        .join(price_changes, PANEL_KEY, "left")
        .join(conflict_totals, PANEL_KEY, "left")
        .selectExpr(
            *PANEL_KEY,
            "poverty_ratio",
            "food_insecurity_pct",
            "coalesce(matched_series, 0) AS matched_series",
            "exp(change) AS price_ratio",
            "coalesce(event_count, 0) AS event_count",
            "coalesce(fatalities, 0) AS fatalities",
        )
    )
    view.createOrReplaceTempView("master_view_with_prices")
    return view
