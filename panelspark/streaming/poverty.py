"""Incrementally update the master view's poverty metrics as API responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import PANEL_KEY
from panelspark.operators.versions import MergeRule, aggregate_each
from panelspark.plans.poverty.load import METRICS
from panelspark.plans.poverty.surveys import with_survey_year
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from panelspark.sources.responses import (
    is_retryable_failure,
    parse_responses,
    flatten_records,
    with_outcome,
)
from panelspark.streaming.runner import cached, run_stream

_MAX_METRICS_MERGE_RULE = MergeRule(
    PANEL_KEY,
    totals=aggregate_each("max", *METRICS)
    | aggregate_each("sum", "records")
    | aggregate_each("max", "last_fetched_at"),
)


def stream_poverty_responses(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update `poverty_maxima` with the maximum of each metric per country and year.

    Failed and malformed responses are written to `poverty_failed_responses` and do not stop the stream.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    maxima = warehouse.table("poverty_maxima", _MAX_METRICS_MERGE_RULE)
    failures = warehouse.table("poverty_failed_responses")

    def write_batch(responses: DataFrame, batch_id: int) -> None:
        with cached(parse_responses(responses)) as parsed_df:
            failed_df = with_outcome(parsed_df).filter(
                is_retryable_failure(F.col("outcome"))
            )
            failures.append(failed_df.drop("document", "records"), batch_id=batch_id)
            records = with_survey_year(flatten_records(parsed_df))
            maxima.merge(
                records.selectExpr(
                    "*", "1 AS records", "fetched_at AS last_fetched_at"
                ),
                batch_id=batch_id,
            )

    run_stream(
        Landing(spark, landing_dir).stream_packed("poverty_responses"),
        maxima,
        write_batch,
    )
    return maxima.read()
