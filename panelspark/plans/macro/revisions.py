"""Revisions to indicator values. Precedence is determined by release order, never by arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.ordering import with_previous
from panelspark.operators.reshape import unique_value
from panelspark.operators.skew import Groups
from panelspark.operators.versions import MergeRule, get_latest_records
from panelspark.plans.macro.source import CELL_KEY
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.arrivals import iter_pending_batches
from panelspark.sources.landing import Landing

# A cell's current revision is the one that sorts last by these columns.
RELEASE_ORDER = ["published_at", "revision_id"]
# Null ordering columns for the initially loaded values, so that any revision overrides them.
FIRST_RELEASE = ["timestamp(NULL) AS published_at", "bigint(NULL) AS revision_id"]


def macro_revision_upsert(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    batches: int = 2
) -> DataFrame:
    """Upsert pending revisions into the long-format table `macro_values` and return its non-deleted rows.

    Deleted cells are kept as tombstones, so a late-arriving older release cannot restore them.
    Each batch is committed with a checkpoint of the arrival days it covered, from which the next run resumes.
    """
    landing = Landing(spark, landing_dir)
    table = Warehouse(spark, warehouse_dir).table(
        "macro_values", MergeRule(CELL_KEY, RELEASE_ORDER, live="NOT is_deleted")
    )
    if not table.exists():
        table.replace(_as_first_release(landing.read("macro_records")))
    revisions = landing.read("macro_revisions")
    for batch_filter, processed_days in iter_pending_batches(
        revisions, "landed_at", table.progress().get("days", {}), batches
    ):
        table.merge(
            revisions.filter(batch_filter).drop("landed_at"),
            progress={"days": processed_days},
        )
    return table.read().select(*CELL_KEY, "obs_value", "revision_id")


def macro_revision_history(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each cell's values, so that past dashboards can be reproduced.

    A release that repeats the current value adds no row. `valid_to` is exclusive, and null for the current row.
    """
    revisions = Landing(spark, landing_dir).read("macro_revisions").drop("landed_at")
    cell_groups = Groups.measure(revisions, CELL_KEY)
    releases = get_latest_records(
        revisions, [*CELL_KEY, "published_at"], ["revision_id"]
    )
    lagged_df = with_previous(
        releases, cell_groups, ["published_at"], ["is_deleted", "obs_value"]
    )
    changes = lagged_df.filter("""is_deleted != coalesce(previous.is_deleted, true)
           OR NOT (is_deleted OR obs_value <=> previous.obs_value)""")
    # In reverse chronological order, `previous` is the next change, which closes the validity interval.
    changes_with_age = changes.drop("previous").withColumn(
        "age", -F.unix_micros("published_at")
    )
    history = with_previous(
        changes_with_age, cell_groups, ["age"], ["published_at"]
    ).filter("NOT is_deleted")
    validity_exprs = ["published_at AS valid_from", "previous.published_at AS valid_to"]
    return Warehouse(spark, warehouse_dir).publish(
        "macro_history",
        history.selectExpr(*CELL_KEY, *validity_exprs, "obs_value", "revision_id"),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each cell."""
    return get_latest_records(revisions, CELL_KEY, RELEASE_ORDER)


def apply_revisions(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one record per non-deleted cell, with its latest revised value, or the original if never revised."""
    latest_revisions = get_latest_revisions(
        revisions.select(*CELL_KEY, *RELEASE_ORDER, "is_deleted", "obs_value")
    )
    combined_df = records.unionByName(
        latest_revisions.withColumnRenamed("obs_value", "revised"),
        allowMissingColumns=True,
    )
    cells = combined_df.groupBy(CELL_KEY).agg(
        unique_value("obs_value").alias("landed"),
        F.max("revised").alias("revised"),
        F.max("is_deleted").alias("gone"),
    )
    return cells.filter("gone IS NOT TRUE").selectExpr(
        *CELL_KEY, "IF(gone IS NULL, landed, revised) AS obs_value"
    )


def _as_first_release(records: DataFrame) -> DataFrame:
    """Convert raw records to baseline revisions that sort before all other revisions."""
    cells = records.groupBy(CELL_KEY).agg(unique_value("obs_value").alias("obs_value"))
    return cells.selectExpr("*", *FIRST_RELEASE, "false AS is_deleted")
