"""Benchmark comparisons and country rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.domain import REGIONS, WORLD, YEARS, country_region
from panelspark.operators.fill import fill_forward_backward
from panelspark.operators.ordering import top_per_group, with_rank
from panelspark.operators.reshape import pivot_unique
from panelspark.operators.skew import Groups
from panelspark.plans.macro.source import (
    SERIES_KEY,
    MacroSource,
    explode_years,
    get_latest_observations,
)

NEED_INDICATORS = ["poverty_ratio", "child_stunting_pct", "undernourishment_prev_pct"]


def indicator_benchmark_gap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each observation with its regional and world benchmarks, which are forward- and backward-filled."""
    source = MacroSource.landed(spark, landing_dir)
    benchmark_codes = [*REGIONS, WORLD]
    benchmark_rows = explode_years(
        source.histories().filter(F.col("country_code").isin(benchmark_codes))
    )
    filled = fill_forward_backward(benchmark_rows, SERIES_KEY, "year", ["value"])
    benchmarks = pivot_unique(
        filled,
        ["indicator", "year"],
        "country_code",
        "value",
        {code: code for code in benchmark_codes},
    )

    regions = source.countries.select("country_code", country_region())
    observations = explode_years(
        source.histories().join(regions, "country_code")
    ).filter("value IS NOT NULL")
    joined = observations.join(
        source.as_lookup(benchmarks), ["indicator", "year"], "left"
    )
    region_value = F.coalesce(
        *[F.when(F.col("region") == region, F.col(region)) for region in REGIONS]
    )
    return joined.select(
        *SERIES_KEY,
        "year",
        "region",
        "value",
        region_value.alias("region_value"),
        F.col(WORLD).alias("world_value")
    ).selectExpr(
        "*", "value - region_value AS region_gap", "value - world_value AS world_gap"
    )


def indicator_rankings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank countries per indicator and year, worst first, and include the previous year's rank.

    Ties share a rank. Indicators with a null `higher_is_worse` are excluded.
    """
    source = MacroSource.landed(spark, landing_dir).only("higher_is_worse IS NOT NULL")
    scored = source.valid_observations().selectExpr(
        *SERIES_KEY, "year", "value", "IF(higher_is_worse, -value, value) AS wellbeing"
    )
    rank_groups = Groups.measure(source.long_records(), ["indicator", "year"])
    previous_year_window = (
        Window.partitionBy(SERIES_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    return with_rank(scored, rank_groups, "wellbeing", "country_code").select(
        "indicator",
        "year",
        "country_code",
        "value",
        F.col("rank").alias("need_rank"),
        F.col("group_size").alias("ranked_countries"),
        F.max("rank").over(previous_year_window).alias("previous_rank"),
    )


def priority_countries(
    spark: SparkSession, landing_dir: str, *, per_region: int = 20
) -> DataFrame:
    """Return each region's highest-need countries, by their latest poverty, stunting and undernourishment.

    Per indicator, a country scores one point for each country with a lower value, so no indicator's scale dominates.
    """
    source = MacroSource.landed(spark, landing_dir).only(
        F.col("indicator").isin(NEED_INDICATORS)
    )
    indicator_count = F.count("*").over(Window.partitionBy("country_code"))
    latest = get_latest_observations(source.valid_observations()).withColumn(
        "reported", indicator_count
    )
    complete = latest.filter(F.col("reported") == len(NEED_INDICATORS))
    rank_groups = Groups.measure(
        source.long_records(), ["indicator"], row_cost=1 / len(YEARS)
    )
    ranked = with_rank(complete, rank_groups, "value", "country_code")
    scores = ranked.groupBy("country_code").agg(
        F.sum(F.col("rank") - 1).alias("need_points"),
        F.min("year").alias("oldest_data_year"),
    )
    with_region = scores.join(
        source.countries.select("country_code", country_region()), "country_code"
    )
    top_countries = top_per_group(
        with_region, ["region"], [F.desc("need_points"), "country_code"], per_region
    )
    return top_countries.select("region", "position", *scores.columns)
