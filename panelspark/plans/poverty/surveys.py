"""Poverty records by country and year. Each record is assigned to the start year of its reference period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import FIRST_YEAR, PANEL_KEY, explode_years
from panelspark.functions.periods import start_year
from panelspark.operators.fill import fill_forward
from panelspark.operators.ordering import grouped_median
from panelspark.operators.skew import Groups
from panelspark.plans.poverty.load import METRICS
from panelspark.sinks.scratch import materialize
from panelspark.sources.landing import Landing
from panelspark.sources.responses import read_records


def poverty_year_collapse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the master view's metric maxima per country and year, flagging whether one record has all three.

    If none does, the view mixes metrics from different districts or releases.
    """
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in METRICS))
    yearly_maxima = (
        _load_survey_records(spark, landing_dir)
        .groupBy(PANEL_KEY)
        .agg(
            F.count("*").alias("records"),
            *[F.max(name).alias(name) for name in METRICS],
            # A record with all three maxima is also the lexicographic maximum.
            F.max(F.when(is_complete, F.struct(*METRICS))).alias("greatest"),
        )
    )
    return yearly_maxima.withColumn(
        "from_one_record", F.col("greatest").eqNullSafe(F.struct(*METRICS))
    ).drop("greatest")


def poverty_survey_asof(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each tracked country's latest national poverty survey as of each tracked year.

    Unlike the master view, this takes all metrics from one record and includes surveys before the first tracked year.
    """
    national_records = _load_survey_records(spark, landing_dir).filter(
        "admin_level = 0 AND mpi_score IS NOT NULL"
    )
    recency_key = F.struct("survey_year", "run_date", "response_id", "record_index")
    surveys = (
        national_records.withColumnRenamed("year", "survey_year")
        .groupBy(
            "country_code", F.greatest("survey_year", F.lit(FIRST_YEAR)).alias("year")
        )
        .agg(F.max_by(F.struct("survey_year", *METRICS), recency_key).alias("record"))
    )
    country_years = (
        Landing(spark, landing_dir)
        .read("countries")
        .select("country_code", explode_years())
    )
    filled_df = fill_forward(
        country_years.join(surveys, PANEL_KEY, "left"),
        ["country_code"],
        "year",
        ["record"],
    )
    return filled_df.select(*PANEL_KEY, "record.*")


def subnational_poverty_spread(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the min, median and max district headcount and the poorest district for each country and year."""
    grouped_records = _load_survey_records(spark, landing_dir).groupBy(
        *PANEL_KEY, "district_code"
    )
    headcounts = materialize(
        grouped_records.agg(F.max("poverty_headcount_pct").alias("headcount")).filter(
            "headcount IS NOT NULL"
        )
    )
    districts = headcounts.filter("district_code IS NOT NULL")
    district_stats = grouped_median(
        districts,
        Groups.measure(districts, PANEL_KEY),
        by=[],
        value="headcount",
        identity="district_code",
        least=F.min("headcount"),
        greatest=F.max("headcount"),
        poorest=F.min(F.struct(-F.col("headcount"), "district_code")),
    )
    return district_stats.join(
        headcounts.filter("district_code IS NULL"), PANEL_KEY, "left"
    ).selectExpr(
        *PANEL_KEY,
        "group_size AS districts",
        "headcount AS national_headcount",
        "least AS min_headcount",
        "median AS median_headcount",
        "greatest AS max_headcount",
        "poorest.district_code AS poorest_district",
    )


def with_survey_year(records: DataFrame) -> DataFrame:
    """Add the reference period's start `year` and drop records with a null country or year."""
    records_with_year = records.withColumn("year", start_year(F.col("report_year")))
    return records_with_year.filter("country_code IS NOT NULL AND year IS NOT NULL")


def _load_survey_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return with_survey_year(
        read_records(Landing(spark, landing_dir).read_packed("poverty_responses"))
    )
