"""Data lineage for the master view's forward-filled measures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.domain import PANEL_KEY
from panelspark.functions.numbers import cast_to_double
from panelspark.functions.sql import literal
from panelspark.operators.reshape import pivot_first
from panelspark.plans.dashboard.view import (
    FORWARD_FILLED_MEASURES,
    format_measures,
    get_staging_column,
)
from panelspark.plans.food.panel import (
    FOOD_COLUMNS,
    filter_valid_lines,
    with_country_code,
)
from panelspark.plans.macro.panel import build_macro_panel
from panelspark.plans.macro.source import MacroSource
from panelspark.plans.poverty.load import METRICS
from panelspark.plans.poverty.surveys import with_survey_year
from panelspark.sources.landing import Landing
from panelspark.sources.responses import read_records

_RECORD_KEY = ["response_id", "record_index"]


def master_view_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each survey and food value in the view, with its source record or line and the years it covers.

    A value applies from `data_year` through `last_year`. Macro values are traced to a `series`, food values to a
    `line_no`, and poverty values to the first record, by `response_id` and `record_index`, that holds the maximum.
    """
    landing = Landing(spark, landing_dir)
    source = MacroSource.landed(spark, landing_dir)
    macro_with_food = build_macro_panel(source).join(
        _food_lineage(landing), PANEL_KEY, "left"
    )
    country_window = Window.partitionBy("country_code")
    panel = macro_with_food.join(
        _poverty_lineage(landing), PANEL_KEY, "left"
    ).withColumns(
        {
            "year_before": F.lag("year").over(country_window.orderBy("year")),
            "final_year": F.max("year").over(country_window),
        }
    )
    unpivot_expr = F.inline(
        F.array(
            *[
                _metric_with_lineage(metric, value)
                for metric, value in format_measures(FORWARD_FILLED_MEASURES).items()
            ]
        )
    )
    observations = panel.select(
        *PANEL_KEY, "year_before", "final_year", unpivot_expr
    ).filter("value IS NOT NULL")
    year_before_next_value = F.lead("year_before").over(
        Window.partitionBy("country_code", "metric").orderBy("year")
    )
    validity_ranges = observations.withColumn(
        "last_year", F.coalesce(year_before_next_value, "final_year")
    )
    series_codes = source.catalog.groupBy("indicator").agg(
        F.min("series").alias("series")
    )
    return validity_ranges.join(
        source.as_lookup(series_codes), "indicator", "left"
    ).selectExpr(
        "country_code",
        "metric",
        "year AS data_year",
        "last_year",
        "value",
        "source_table",
        "series",
        "line_no",
        *_RECORD_KEY,
    )


def _metric_with_lineage(metric: str, value: Column) -> Column:
    """Build a struct of the metric's value and lineage fields from a row of the joined panel."""
    column = get_staging_column(metric)
    if column in METRICS:
        source_table = "poverty_responses"
        lineage_fields = {name: f"{column}_origin.{name}" for name in _RECORD_KEY}
    elif column in FOOD_COLUMNS.values():
        source_table = "food_rows"
        lineage_fields = {"line_no": f"{column}_origin.line_no"}
    else:
        source_table = "macro_records"
        lineage_fields = {"indicator": literal(column)}
    null_defaults = dict.fromkeys(["indicator", "line_no", *_RECORD_KEY], "NULL")
    fields = {
        "metric": literal(metric),
        "source_table": literal(source_table),
        **null_defaults,
        **lineage_fields,
    }
    return F.struct(
        value.alias("value"),
        *[F.expr(field_sql).alias(name) for name, field_sql in fields.items()],
    )


def _food_lineage(landing: Landing) -> DataFrame:
    """Build the food panel with values cast to double and the source line of each value."""
    lines = filter_valid_lines(landing.read("food_rows")).withColumn(
        "line", F.struct("value_text", "line_no")
    )
    origin_columns = {item: f"{column}_origin" for item, column in FOOD_COLUMNS.items()}
    pivoted = pivot_first(
        lines, ["area", "year"], "item", "line", origin_columns, "line_no"
    )
    text_columns = {
        column: F.col(f"{column}_origin.value_text") for column in FOOD_COLUMNS.values()
    }
    return cast_to_double(
        with_country_code(pivoted, landing.read("countries")).withColumns(text_columns),
        list(text_columns),
    )


def _poverty_lineage(landing: Landing) -> DataFrame:
    """Return each metric's maximum per country and year, with the key of its source record."""
    records = with_survey_year(read_records(landing.read_packed("poverty_responses")))
    origin_exprs = [
        f"min(struct(-{name} AS negated, response_id, record_index)) FILTER (WHERE {name} IS NOT NULL) AS {name}_origin"
        for name in METRICS
    ]
    return records.groupBy(PANEL_KEY).agg(
        *map(F.expr, origin_exprs), *[F.max(name).alias(name) for name in METRICS]
    )
