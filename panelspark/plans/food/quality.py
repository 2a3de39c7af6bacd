"""Data quality checks for values that the food load drops, masks or cannot parse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.names import normalize_column_name_expr, is_valid_name
from panelspark.functions.numbers import to_number
from panelspark.functions.periods import end_year
from panelspark.operators.skew import Groups
from panelspark.operators.spelling import join_within_one_edit
from panelspark.plans.food.panel import filter_valid_lines
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing


def food_rejected_rows(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine lines without a valid area, item or period, so that they cannot fail the load."""
    rejection_rules = {
        "no_area": F.isnull("area"),
        "no_item": F.isnull("item"),
        "no_year": F.isnull("year_label"),
        "bad_year": end_year(F.col("year_label")).isNull(),
    }
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in rejection_rules.items()]
    ).alias("reason")
    flagged = (
        Landing(spark, landing_dir)
        .read("food_rows")
        .select("line_no", "area", "item", "year_label", reason)
    )
    rejected = flagged.filter("reason IS NOT NULL")
    return Warehouse(spark, warehouse_dir).quarantine(
        "food_quarantine", rejected, list(rejection_rules)
    )


def food_value_cast_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the numeric, missing, censored and unparseable values per item, and report the numeric range."""
    text = F.col("value_text")
    lines = (
        Landing(spark, landing_dir)
        .read("food_rows")
        .withColumn("number", to_number(text))
    )
    censored_bound = F.when(
        F.substring(text, 1, 1).isin("<", ">"), to_number(F.substr(text, F.lit(2)))
    )
    line_count = F.count("*")
    missing_count = F.count_if(text.isNull() | (F.trim(text) == ""))
    numeric_count = F.count("number")
    censored_count = F.count(censored_bound)
    return lines.groupBy("item").agg(
        line_count.alias("line_count"),
        missing_count.alias("missing_lines"),
        numeric_count.alias("number_lines"),
        censored_count.alias("censored_lines"),
        (line_count - missing_count - numeric_count - censored_count).alias(
            "other_lines"
        ),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def food_first_value_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return cells with conflicting values. `is_masked` flags a non-numeric first value with a later numeric one."""
    lines = (
        Landing(spark, landing_dir).read("food_rows").dropna(subset=["area", "item"])
    )
    series_groups = Groups.measure(lines, ["area", "item"])
    cells = series_groups.aggregate(
        filter_valid_lines(lines),
        ["year", "value_text"],
        _count_lines_per_text,
        _aggregate_texts_per_cell,
    )
    is_masked = to_number(F.col("first_text")).isNull() & F.isnotnull("first_number")
    return cells.filter("distinct_texts > 1").withColumn("is_masked", is_masked)


def food_unmapped_areas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return area names that match no tracked country, each with its closest fuzzy match.

    A country is suggested if its name is within an edit distance of 1, ignoring case and surrounding spaces.
    """
    landing = Landing(spark, landing_dir)
    countries = landing.read("countries").withColumnRenamed("area_name", "area")
    areas = (
        landing.read("food_rows")
        .filter("area IS NOT NULL")
        .groupBy("area")
        .agg(F.count("*").alias("line_count"))
    )
    normalized_area = F.lower(F.trim("area"))
    unmapped = areas.join(countries, "area", "left_anti").withColumn(
        "written", normalized_area
    )
    candidate_aggs = [F.min("code").alias("code"), F.sum("codes").alias("codes")]
    country_names = countries.select(
        normalized_area.alias("meant"),
        F.col("country_code").alias("code"),
        F.lit(1).alias("codes"),
    )
    candidates = country_names.groupBy("meant").agg(*candidate_aggs)

    matches = join_within_one_edit(
        unmapped.select("written").distinct(), candidates, "written", "meant"
    )
    per_distance = matches.groupBy("written", "distance").agg(*candidate_aggs)
    best_matches = per_distance.groupBy("written").agg(
        F.min(F.struct("distance", "code", "codes")).alias("best")
    )
    return unmapped.join(best_matches, "written", "left").selectExpr(
        "area",
        "line_count",
        "best.code AS suggested_code",
        "best.distance",
        "coalesce(best.codes, 0) AS candidates",
    )


def food_item_column_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each item label's normalized column name, how many labels share it, and whether it is valid."""
    lines = Landing(spark, landing_dir).read("food_rows").filter("item IS NOT NULL")
    items = lines.groupBy("item").agg(
        normalize_column_name_expr(F.col("item")).alias("column_name"),
        F.count("*").alias("line_count"),
    )
    return items.withColumns(
        {
            "same_name_items": F.count("*").over(Window.partitionBy("column_name")),
            "is_valid": is_valid_name(F.col("column_name")),
        }
    )


def _count_lines_per_text(lines: DataFrame) -> DataFrame:
    per_text = lines.groupBy("area", "item", "year", "value_text")
    return per_text.agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no"))


def _aggregate_texts_per_cell(texts: DataFrame) -> DataFrame:
    per_cell = texts.withColumn("number", to_number(F.col("value_text"))).groupBy(
        "area", "item", "year"
    )
    return per_cell.agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("distinct_texts"),
        F.min_by("value_text", "line_no").alias("first_text"),
        F.expr("min_by(number, line_no) FILTER (WHERE number IS NOT NULL)").alias(
            "first_number"
        ),
    )
