"""Three load strategies for staging poverty records, each of which preserves the table during an API outage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.sql import evaluate_once
from panelspark.operators.versions import MergeRule
from panelspark.sinks.tables import Table
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from panelspark.sources.literals import create_small_df
from panelspark.sources.responses import (
    OUTCOMES,
    parse_responses,
    read_records,
    extract_record_fields,
    flatten_records,
    with_outcome,
)

POVERTY_RECORDS = "poverty_records"
POVERTY_INPUTS = ["poverty_responses"]
POVERTY_RECORDS_SCHEMA = """
    country_code string, mpi_score double, poverty_headcount_pct double, deprivation_intensity double,
    report_year string"""
METRICS = ["mpi_score", "poverty_headcount_pct", "deprivation_intensity"]
STAGED_COLUMNS = ["country_code", *METRICS, "report_year"]
REQUEST_KEY = ["requested_code", "page_no"]

_RUN_REPORT_SCHEMA = "run_date date, responses bigint, records bigint, action string, table_rows bigint, table_run_date date"


def poverty_records_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table `poverty_records` with the records from all responses, unless there are none.

    Failed and malformed responses are skipped and counted in the table's report.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(POVERTY_RECORDS)
    input_fingerprints = landing.fingerprints(POVERTY_INPUTS)
    stage_responses(landing.read_packed("poverty_responses"), warehouse)
    table.record(inputs=input_fingerprints)
    return table.read()


def poverty_guarded_refresh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite `poverty_records` with each non-empty weekly run in order, and return a report of every run.

    Post-run statistics are read from the table and saved in its checkpoint. Previously applied runs are skipped,
    unless one has since received new responses or another job has overwritten the table.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(POVERTY_RECORDS)
    input_fingerprints = landing.fingerprints(POVERTY_INPUTS)
    table.create(POVERTY_RECORDS_SCHEMA)
    responses = landing.read_packed("poverty_responses")
    checkpointed_runs = table.progress().get("runs", [])
    applied_runs = []
    runs = [
        {"run_date": run.run_date.isoformat(), "responses": run.responses}
        for run in _list_runs(responses)
    ]
    # On replay the table already reflects later runs, so start from the initial statistics in the checkpoint.
    is_replay = (
        checkpointed_runs
        and runs
        and checkpointed_runs[0]["run_date"] == runs[0]["run_date"]
    )
    initial_stats = current_stats = (
        table.progress()["start"] if is_replay else _get_staging_stats(table)
    )
    for index, run in enumerate(runs):
        if (
            applied_runs == checkpointed_runs[:index]
            and index < len(checkpointed_runs)
            and run.items() <= checkpointed_runs[index].items()
        ):
            applied_runs.append(checkpointed_runs[index])
        else:
            run_responses = _filter_by_run_date(
                responses, date.fromisoformat(run["run_date"])
            )
            rows_written = stage_responses(
                run_responses,
                warehouse,
                run_date=run["run_date"],
                runs=applied_runs,
                start=initial_stats,
            )
            applied_runs.append(
                {
                    **run,
                    "records": rows_written,
                    "held": (
                        _get_staging_stats(table) if rows_written else current_stats
                    ),
                }
            )
            table.record(runs=applied_runs, start=initial_stats)
        current_stats = applied_runs[-1]["held"]
    table.record(inputs=input_fingerprints)
    return create_small_df(
        spark, map(_build_run_report, applied_runs), _RUN_REPORT_SCHEMA
    )


def poverty_records_upsert(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the weekly runs into `poverty_answers` by request key and return the current records.

    The table stores the latest non-empty response per request, so a country whose request failed keeps its
    previous records. The upsert is idempotent, and late-arriving runs never overwrite newer data.
    """
    responses = Landing(spark, landing_dir).read_packed("poverty_responses")
    table = Warehouse(spark, warehouse_dir).table(
        "poverty_answers", MergeRule(REQUEST_KEY, ["run_date", "response_id"])
    )
    checkpoint = table.progress()
    for run in _list_runs(responses):
        if checkpoint.get(run.run_date.isoformat()) != run.responses:
            table.merge(
                _parse_non_empty_responses(
                    _filter_by_run_date(responses, run.run_date)
                ),
                progress={run.run_date.isoformat(): run.responses},
            )
    if not table.exists():
        table.merge(_parse_non_empty_responses(responses))
    return table.read().select(*REQUEST_KEY, "run_date", F.inline("records"))


def build_poverty_records(responses: DataFrame) -> DataFrame:
    """Return the five staging columns of every record, without deduplicating."""
    return read_records(responses).select(STAGED_COLUMNS)


def stage_responses(
    responses: DataFrame, warehouse: Warehouse, **progress: object
) -> int:
    """Overwrite the staging table and its checkpoint if the responses have records; return the number written."""
    outcome_metrics = Observation()
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    parsed_df = with_outcome(parse_responses(responses)).observe(
        outcome_metrics, *outcome_counts
    )
    records = flatten_records(parsed_df).select(STAGED_COLUMNS)
    rows_written = warehouse.table(POVERTY_RECORDS).replace(
        records, keep_if_empty=True, progress=progress
    )
    action = "replaced" if rows_written else "kept"
    warehouse.report(
        POVERTY_RECORDS,
        action=action,
        rows_written=rows_written,
        responses=outcome_metrics.get,
    )
    return rows_written


def _get_staging_stats(table: Table) -> list:
    """Return the staging table's row count and the date of the run that wrote it."""
    return [table.stored_rows(), table.progress().get("run_date")]


def _build_run_report(run: dict) -> tuple:
    (row_count, staged_run_date), action = run["held"], (
        "replaced" if run["records"] else "kept"
    )
    run_date, table_run_date = (
        iso_date and date.fromisoformat(iso_date)
        for iso_date in (run["run_date"], staged_run_date)
    )
    return run_date, run["responses"], run["records"], action, row_count, table_run_date


def _list_runs(responses: DataFrame) -> list[Row]:
    """Collect the runs in date order with their `responses` counts. There is at most one run per calendar day."""
    return sorted(
        responses.groupBy("run_date").agg(F.count("*").alias("responses")).collect()
    )


def _filter_by_run_date(responses: DataFrame, run_date: date) -> DataFrame:
    return responses.filter(F.col("run_date") == run_date)


def _parse_non_empty_responses(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty response; its `records` array is never larger than the response body."""

    def to_staging_struct(record: Column) -> Column:
        fields = extract_record_fields(record)
        return F.struct(*[fields[name].alias(name) for name in STAGED_COLUMNS])

    records = F.transform(F.array_compact("document.data"), to_staging_struct)
    parsed_df = parse_responses(responses).withColumn("records", evaluate_once(records))
    return parsed_df.filter("array_size(records) > 0").select(
        *REQUEST_KEY, "run_date", "response_id", "records"
    )
