"""Cross-country aggregates. Each task pre-aggregates its countries, so only partial aggregates are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import FIRST_YEAR, PANEL_KEY, country_region
from panelspark.functions.numbers import correlation, quantile_bands
from panelspark.plans.macro.source import MacroSource, explode_years

_MIN_COUNTRIES_FOR_CORRELATION = 3


def weighted_group_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute population-weighted means of the percent indicators by region and income group; null marks a subtotal.

    Weights use the same year's population, so a country is excluded in years where its population is missing.
    """
    source = MacroSource.landed(spark, landing_dir)
    country_groups = source.countries.select(
        "country_code",
        country_region(),
        F.expr("coalesce(income_group, 'unknown') AS income_group"),
    )
    population = source.only("indicator = 'total_population'").valid_histories()
    weights = population.selectExpr("country_code", "values AS people").join(
        country_groups, "country_code"
    )
    histories = (
        source.only("unit = 'percent'").histories().join(weights, "country_code")
    )
    weighted = (
        explode_years(histories)
        .withColumn("weight", F.col("people")[F.col("year") - FIRST_YEAR])
        .filter("weight > 0 AND value >= min_valid AND value <= max_valid")
    )
    base_keys = ["indicator", "year"]
    levels = [["region", "income_group"], ["region"], ["income_group"], []]
    # Pre-aggregate at the finest grain so the grouping sets do not expand every observation into four rows.
    preaggregated = weighted.groupBy(*base_keys, *levels[0]).agg(
        F.count("*").alias("countries"),
        F.sum("weight").alias("weight"),
        F.expr("sum(value * weight) AS total"),
    )
    return preaggregated.groupingSets(
        [[*base_keys, *level] for level in levels], *base_keys, *levels[0]
    ).agg(
        F.sum("countries").alias("country_count"),
        F.sum("weight").alias("population"),
        (F.sum("total") / F.sum("weight")).alias("weighted_mean"),
    )


def indicator_correlations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations per year, over the countries that report both indicators."""
    observations = MacroSource.landed(spark, landing_dir).valid_observations()
    # Each array has at most one entry per catalog indicator, and its pairs are generated within the partition.
    rows = observations.groupBy(PANEL_KEY).agg(
        F.expr("sort_array(collect_list(struct(indicator, value))) AS row")
    )
    pairs = rows.selectExpr(
        "year", "row", "posexplode(row) AS (position, a)"
    ).selectExpr("year", "a", "explode(slice(row, position + 2, size(row))) AS b")
    matrix = pairs.groupBy(
        "year",
        F.expr("a.indicator AS indicator_a"),
        F.expr("b.indicator AS indicator_b"),
    ).agg(
        F.count("*").alias("country_count"),
        correlation(F.col("a.value"), F.col("b.value")).alias("correlation"),
    )
    return matrix.filter(F.col("country_count") >= _MIN_COUNTRIES_FOR_CORRELATION)


def approx_indicator_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles across countries per indicator and year, for chart bands."""
    per_year = (
        MacroSource.landed(spark, landing_dir)
        .observations()
        .groupBy("indicator", "year")
    )
    return per_year.agg(F.count("*").alias("country_count"), *quantile_bands("value"))
