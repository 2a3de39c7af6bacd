"""Gap detection, imputation and forward-fill backtesting for the indicator series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import FIRST_YEAR, LAST_YEAR, YEARS, explode_years
from panelspark.functions.sql import literal_array
from panelspark.operators.fill import carry_forward, find_gaps, interpolate
from panelspark.operators.skew import collect_bounded
from panelspark.plans.macro.source import SERIES_KEY, MacroSource

_MAX_INDICATORS = 100_000


def indicator_forward_fill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Forward-fill each series from its first observation, including each value's source year and age."""
    return _forward_fill(MacroSource.landed(spark, landing_dir))


def indicator_interpolation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Linearly interpolate the missing years between each series' first and last observations."""
    filled = interpolate(
        MacroSource.landed(spark, landing_dir).observations(),
        SERIES_KEY,
        "year",
        "value",
    )
    return filled.selectExpr(
        *SERIES_KEY,
        "year",
        "value",
        "before AS year_before",
        "after AS year_after",
        "before = after AS is_observed",
    )


def indicator_gap_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return runs of consecutive missing years per country and indicator, including series with no observations."""
    source = MacroSource.landed(spark, landing_dir)
    catalog_rows = collect_bounded(
        source.catalog.select("indicator"), _MAX_INDICATORS, "indicators"
    )
    indicators = literal_array(row.indicator for row in catalog_rows).cast(
        "array<string>"
    )
    expected_series = source.countries.select(
        "country_code", F.explode(indicators).alias("indicator")
    )
    gaps = find_gaps(
        source.observations(),
        expected_series,
        SERIES_KEY,
        "year",
        FIRST_YEAR,
        LAST_YEAR,
    )
    is_leading = F.col("first_year") == FIRST_YEAR
    is_trailing = F.col("last_year") == LAST_YEAR
    kind = (
        F.when(is_leading & is_trailing, "never")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    range_exprs = [
        "gap_start AS first_year",
        "gap_end AS last_year",
        "gap_end - gap_start + 1 AS gap_years",
    ]
    return gaps.selectExpr(*SERIES_KEY, *range_exprs).withColumn("kind", kind)


def indicator_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count countries with observed, forward-filled or missing values per indicator and year, and report staleness."""
    source = MacroSource.landed(spark, landing_dir)
    age = F.nullif("age_years", F.lit(0))
    counts = (
        _forward_fill(source)
        .groupBy("indicator", "year")
        .agg(
            F.count_if(age.isNull()).alias("observed"),
            F.count(age).alias("carried"),
            F.avg(age).alias("mean_age"),
            F.max(age).alias("max_age"),
        )
    )
    grid = source.catalog.select("indicator", explode_years()).join(
        counts, ["indicator", "year"], "left"
    )
    missing_count = (
        source.countries.select(F.count("*")).scalar()
        - F.col("observed")
        - F.col("carried")
    )
    return grid.fillna(0, ["observed", "carried"]).select(
        "indicator",
        "year",
        "observed",
        "carried",
        missing_count.alias("missing"),
        "mean_age",
        "max_age",
    )


def forward_fill_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measure forward-fill error against observed values, per indicator and age of the filled value."""
    histories = MacroSource.landed(spark, landing_dir).valid_histories()
    num_years = len(YEARS)
    # Compare each history with itself at every lag. The cost is constant per series and avoids a self-join.
    lagged = histories.withColumn(
        "age_years", F.explode(F.lit(list(range(1, num_years))))
    ).selectExpr(
        "*",
        f"posexplode_outer(slice(values, 1, {num_years} - age_years)) AS (position, carried)",
    )
    errors = lagged.withColumn(
        "error", F.expr("carried - values[position + age_years]")
    ).filter("error IS NOT NULL")
    return errors.groupBy("indicator", "age_years").agg(
        F.count("*").alias("pairs"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("error")).alias("max_abs_error"),
    )


def _forward_fill(source: MacroSource) -> DataFrame:
    filled = carry_forward(
        source.observations(), SERIES_KEY, "year", "data_year", through=LAST_YEAR
    )
    return filled.selectExpr(
        *SERIES_KEY, "year", "value", "data_year", "year - data_year AS age_years"
    )
