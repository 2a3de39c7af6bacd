"""Data quality checks for poverty-index API responses and their records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.sql import evaluate_once
from panelspark.plans.poverty.load import METRICS, REQUEST_KEY
from panelspark.sinks.scratch import materialize
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from panelspark.sources.responses import (
    ANY_RECORD_SCHEMA,
    explode_records,
    is_retryable_failure,
    json_type,
    parse_responses,
    read_records,
    with_outcome,
)

# Source fields loaded into the staging table.
LOADED_FIELDS = [
    "location_code",
    "mpi",
    "headcount_ratio",
    "intensity_of_deprivation",
    "reference_period_start",
]

_INDEX_TOLERANCE = 0.005


def poverty_response_audit(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the outcome of each request in each run. Retryable failures are also written to `poverty_retries`.

    A request succeeds if any attempt returned records; otherwise it takes the outcome of its last attempt.
    """
    responses = Landing(spark, landing_dir).read_packed("poverty_responses")
    last_outcome = F.max_by("outcome", F.struct("fetched_at", "response_id"))
    requests = (
        with_outcome(parse_responses(responses, "struct<>"))
        .groupBy("run_date", *REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.sum("records").alias("records"),
            F.when(F.sum("records") > 0, "ok").otherwise(last_outcome).alias("outcome"),
        )
    )
    warehouse = Warehouse(spark, warehouse_dir)
    audit = warehouse.publish(
        "poverty_requests",
        requests.withColumn("needs_retry", is_retryable_failure(F.col("outcome"))),
    )
    warehouse.publish(
        "poverty_retries",
        audit.filter("needs_retry").select("run_date", *REQUEST_KEY, "outcome"),
    )
    return audit


def poverty_schema_drift(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the record fields and JSON types seen in each run, flagging new combinations as schema drift.

    A loaded field missing from a record gets the type "absent", so a rename shows up under both names.
    """
    responses = Landing(spark, landing_dir).read_packed("poverty_responses")
    records = explode_records(parse_responses(responses, ANY_RECORD_SCHEMA))
    field_names = F.explode_outer(
        F.array_union(F.map_keys("record"), F.lit(LOADED_FIELDS))
    )
    field_type = F.coalesce(
        json_type(F.expr("record[field_name]")), F.lit("absent")
    ).alias("json_type")
    grouped_fields = records.withColumn("field_name", field_names).groupBy(
        "run_date", "field_name", field_type
    )
    field_counts = materialize(grouped_fields.agg(F.count("*").alias("records")))

    first_seen = F.min("run_date").over(Window.partitionBy("field_name", "json_type"))
    first_run_date = field_counts.select(F.min("run_date")).scalar()
    report = field_counts.withColumn("first_seen", first_seen).select(
        *field_counts.columns,
        F.col("field_name").isin(LOADED_FIELDS).alias("is_loaded"),
        (F.expr("run_date = first_seen") & (F.col("run_date") > first_run_date)).alias(
            "is_new"
        ),
    )
    return Warehouse(spark, warehouse_dir).publish(
        "poverty_schema_drift", report, new=F.count_if("is_new")
    )


def poverty_index_consistency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return records with missing or out-of-range metrics, or an index that differs from headcount x intensity."""
    score, headcount, intensity = map(F.col, METRICS)
    expected_score = headcount * intensity / 10_000
    failure_reason = (
        F.when(score.isNull() | headcount.isNull() | intensity.isNull(), "missing")
        .when(
            ~(
                score.between(0, 1)
                & headcount.between(0, 100)
                & intensity.between(0, 100)
            ),
            "range",
        )
        .when(F.abs(score - expected_score) > _INDEX_TOLERANCE, "mismatch")
    )
    records = read_records(Landing(spark, landing_dir).read_packed("poverty_responses"))
    invalid_records = records.withColumn(
        "reason", evaluate_once(failure_reason)
    ).filter("reason IS NOT NULL")
    return invalid_records.select(
        "response_id",
        "record_index",
        "country_code",
        score,
        expected_score.alias("expected_score"),
        "reason",
    )
