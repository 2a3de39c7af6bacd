"""Weekly refresh of the three staging tables, followed by the master view."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.profile import column_profile
from panelspark.plans.dashboard.staging import (
    DOWNLOAD_LOAD,
    STAGING_TABLES,
    TRACKED_COUNTRIES,
    LoadSpec,
    Staging,
)
from panelspark.plans.dashboard.view import MASTER_VIEW, open_warehouse
from panelspark.plans.food.panel import FOOD_PANEL
from panelspark.plans.macro.panel import MACRO_PANEL
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import materialize


def warehouse_refresh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the three staging tables and the master view, and return a row of counts for each.

    The loads run concurrently. If one fails, its error is raised after the others finish. The next call
    resumes that run, and reruns only the loads that did not finish or whose input has since changed.
    Every table stays readable throughout: empty before its first load, then with either its old or its new data.
    Food data is loaded from the landed `food_rows`, falling back to the zip downloads if that input is missing.
    """
    staging = Staging(spark, landing_dir, warehouse_dir)
    outcomes = _run_loads(staging)
    outcomes[MASTER_VIEW] = {
        "action": "replaced",
        "rows_read": outcomes[MACRO_PANEL]["rows_written"],
    }
    tables = open_warehouse(spark, staging.warehouse.root)
    return reduce(
        DataFrame.union,
        [
            _summarize_load(target, tables[target], outcome)
            for target, outcome in outcomes.items()
        ],
    )


def weekly_download_run(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the weekly refresh from the zip downloads and return the master view.

    Like `warehouse_refresh`, but loads food with `food_download_load`, so a bad download leaves existing data intact.
    Each load's outcome and counts are reported as `refresh/<table>`.
    """
    staging = Staging(spark, landing_dir, warehouse_dir)
    _run_loads(staging, **{FOOD_PANEL: DOWNLOAD_LOAD})
    return open_warehouse(spark, staging.warehouse.root)[MASTER_VIEW]


def warehouse_publish(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the weekly refresh and profile every column of the staging tables and the master view.

    Profiling uses a new session given only the warehouse path, so it reflects what a downstream reader sees.
    """
    staging = Staging(spark, landing_dir, warehouse_dir)
    reader_session = spark.newSession()
    _run_loads(staging)
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    open_warehouse(reader_session, staging.warehouse.root)
    targets = [*STAGING_TABLES, MASTER_VIEW]
    profiles = [
        column_profile(reader_session.table(name)).select(
            F.lit(name).alias("target"), "*"
        )
        for name in targets
    ]
    return materialize(reduce(DataFrame.union, profiles), spark)


def _run_loads(staging: Staging, **overrides: LoadSpec) -> dict[str, dict]:
    """Run or resume the loads, and return their outcomes keyed by target table."""
    warehouse = staging.warehouse
    for target, schema in STAGING_TABLES.items():
        warehouse.table(target).create(schema)
    last_run = warehouse.last_report("refresh/run")
    run_id = (
        last_run["run_id"] if last_run.get("state") == "started" else uuid.uuid4().hex
    )
    warehouse.report("refresh/run", run_id=run_id, state="started")

    loads = {target: staging.load_of(target) for target in STAGING_TABLES} | overrides
    tasks = [
        partial(_load_once, target, load, run_id, staging)
        for target, load in loads.items()
    ]
    *outcomes, _ = run_concurrently(
        warehouse.spark, *tasks, partial(staging.store, TRACKED_COUNTRIES)
    )
    warehouse.report("refresh/run", run_id=run_id, state="finished")
    return dict(zip(loads, outcomes, strict=True))


def _load_once(target: str, load: LoadSpec, run_id: str, staging: Staging) -> dict:
    """Load the target and record success or failure, unless this run has already loaded it from the same inputs."""
    landing = staging.landing
    warehouse = staging.warehouse
    report_key = f"refresh/{target}"
    try:
        run_metadata = {"run_id": run_id, "inputs": landing.fingerprints(load.inputs)}
        if not run_metadata.items() <= warehouse.last_report(report_key).items():
            job = partial(load.job, landing.spark, landing.root, warehouse.root)
            _, rows_read = run_concurrently(
                landing.spark, job, landing.read(load.inputs[0]).count
            )
            load_metrics = {
                "action": "replaced",
                **warehouse.last_report(target),
                "rows_read": rows_read,
            }
            warehouse.report(
                report_key,
                **run_metadata,
                **load_metrics,
                rows_stored=warehouse.table(target).stored_rows(),
            )
    except Exception as error:
        warehouse.report(report_key, run_id=run_id, action="failed", error=str(error))
        raise
    return warehouse.last_report(report_key)


def _summarize_load(target: str, df: DataFrame, outcome: dict) -> DataFrame:
    return df.select(
        F.lit(target).alias("target"),
        F.lit(outcome["action"]).alias("action"),
        F.lit(outcome["rows_read"]).cast("bigint").alias("rows_read"),
        F.count("*").alias("rows_stored"),
        F.count_distinct("country_code").alias("country_count"),
    )
