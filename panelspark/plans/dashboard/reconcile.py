"""Cross-source reconciliation checks for join coverage and value consistency."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import PANEL_KEY, UNDERNOURISHMENT_ITEM
from panelspark.functions.numbers import to_number
from panelspark.plans.dashboard.staging import STAGING_TABLES, Staging
from panelspark.plans.food.panel import get_first_values, with_country_code
from panelspark.plans.macro.source import MacroSource
from panelspark.plans.poverty.surveys import with_survey_year
from panelspark.sources.landing import Landing


def source_join_coverage(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which staging tables contain each country and year. The master view excludes rows marked `dropped`."""
    macro, food, poverty = map(
        Staging(spark, landing_dir, warehouse_dir).read, STAGING_TABLES
    )
    sources = {"macro": macro, "food": food, "poverty": with_survey_year(poverty)}
    tagged_keys = [
        df.select(*PANEL_KEY, F.lit(name).alias("source"))
        for name, df in sources.items()
    ]
    all_keys = reduce(DataFrame.union, tagged_keys)
    coverage = all_keys.groupBy(PANEL_KEY).agg(
        F.expr("bool_or(source = 'macro') AS in_macro"),
        F.expr("bool_or(source = 'food') AS in_food"),
        F.expr("count_if(source = 'poverty') AS poverty_rows"),
    )
    status_sql = "IF(in_macro, IF(in_food AND poverty_rows > 0, 'complete', 'partial'), 'dropped')"
    return coverage.withColumn("status", F.expr(status_sql))


def undernourishment_source_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare undernourishment in the macro and food sources, reporting the difference in percentage points."""
    source = MacroSource.landed(spark, landing_dir).only(
        "indicator = 'undernourishment_prev_pct'"
    )
    food_lines = (
        Landing(spark, landing_dir)
        .read("food_rows")
        .filter(F.col("item") == UNDERNOURISHMENT_ITEM)
    )
    joined = source.observations().join(
        with_country_code(get_first_values(food_lines), source.countries), PANEL_KEY
    )
    comparison = joined.select(
        *PANEL_KEY,
        F.col("value").alias("macro_value"),
        F.col("value_text").alias("food_text"),
        to_number(F.col("value_text")).alias("food_value"),
    )
    return comparison.withColumn(
        "difference", F.col("food_value") - F.col("macro_value")
    )
