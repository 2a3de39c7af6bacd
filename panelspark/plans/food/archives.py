"""Profiling, comparison and ingestion of the food source's zip archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import is_integer, to_number
from panelspark.operators.ordering import top_per_group
from panelspark.operators.reshape import pivot_first
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import materialize
from panelspark.sinks.tables import Table
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.archives import (
    read_archive_headers,
    archive_lines,
    count_archive_values,
)
from panelspark.sources.arrivals import iter_pending_batches
from panelspark.sources.landing import Landing

# Expected header of the bulk file, as agreed with the data provider.
AGREED_HEADER = ["Area", "Item", "Element", "Year", "Unit", "Value", "Flag", "Note"]

ARCHIVE_LINES = "food_archive_lines"
ARCHIVE_LEDGER = "food_archive_ledger"


def food_archive_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each archive's status and member count, and the name and line count of its data file."""
    headers = read_archive_headers(
        _read_archive_contents(spark, landing_dir), count_lines=True
    )
    return headers.select(
        "archive_id", "status", "member_count", "member_name", "data_lines"
    )


def food_archive_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    batches: int = 2
) -> DataFrame:
    """Append the lines of new archives to `food_archive_lines`, and quarantine invalid archives."""
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    archives = landing.read_packed("food_archives")
    ledger = warehouse.table(ARCHIVE_LEDGER)
    for batch_filter, _ in iter_pending_batches(
        _filter_new_archives(landing.read("food_archives"), ledger),
        "fetched_at",
        {},
        batches,
    ):
        ingest_archives(archives.filter(batch_filter), warehouse)
    if not ledger.exists():
        ingest_archives(archives, warehouse)
    rejected = (
        ledger.read()
        .filter("status != 'ok'")
        .selectExpr("archive_id", "status AS reason")
    )
    warehouse.quarantine(
        "food_archive_quarantine", rejected, ["unreadable", "no_csv", "missing_columns"]
    )
    return (
        warehouse.table(ARCHIVE_LINES)
        .read()
        .filter("line_index > 0")
        .drop("file_name", "status")
    )


def ingest_archives(archives: DataFrame, warehouse: Warehouse) -> None:
    """Append the lines of archives not yet in the ledger, then record those archives and their status in it.

    New archives are identified by ID. Each is extracted once, and its line 0 becomes its ledger entry.
    """
    lines = warehouse.table(ARCHIVE_LINES)
    ledger = warehouse.table(ARCHIVE_LEDGER)

    def update_ledger() -> None:
        entries = (
            lines.read_last_write()
            .filter("line_index = 0")
            .select("archive_id", "file_name", "status")
        )
        ledger.append(entries, batch_id=lines.progress()["batch_id"])

    if lines.exists():
        # No-op unless a previous run stopped between writing the lines and updating the ledger.
        update_ledger()
    incoming = archives.groupBy("archive_id").agg(
        F.min("file_name").alias("file_name"), F.count("*").alias("offers")
    )
    new_archives = _filter_new_archives(incoming, ledger)
    extracted, ids_are_unique = run_concurrently(
        warehouse.spark,
        partial(archive_lines, archives, new_archives.drop("offers")),
        new_archives.filter("offers > 1").isEmpty,
    )
    deduplicated = (
        extracted
        if ids_are_unique
        else extracted.dropDuplicates(["archive_id", "line_index"])
    )
    lines.append(deduplicated, batch_id=lines.progress().get("batch_id", 0) + 1)
    update_ledger()


def food_schema_drift(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report archives whose header differs from the expected one, and flag breaking changes."""
    expected = F.lit(AGREED_HEADER)
    drifted = read_archive_headers(_read_archive_contents(spark, landing_dir)).filter(
        F.col("header") != expected
    )
    report = drifted.select(
        "archive_id",
        F.array_join(F.array_except("header", expected), "|").alias("added"),
        F.array_join(F.array_except(expected, "header"), "|").alias("missing"),
        (
            F.array_intersect("header", expected)
            != F.array_intersect(expected, "header")
        ).alias("is_reordered"),
        (F.col("status") != "ok").alias("is_breaking"),
    )
    return Warehouse(spark, warehouse_dir).publish(
        "food_schema_drift", report, breaking=F.count_if("is_breaking")
    )


def food_schema_inference(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Infer the type of each column in each archive from all of its values.

    A single non-numeric value widens a numeric column to string, which is why the loads use explicit schemas.
    """
    text = F.col("text")
    # Index into the type array below, which is ordered from narrowest to widest.
    type_index = (
        F.when(text == "", 0)
        .when(is_integer(text), 1)
        .when(to_number(text).isNotNull(), 2)
        .otherwise(3)
    )
    value_counts = count_archive_values(
        _read_archive_contents(spark, landing_dir)
    ).withColumn("width", type_index)
    return value_counts.groupBy("archive_id", "column_position", "column_name").agg(
        F.expr(
            "array('void', 'bigint', 'double', 'string')[max(width)] AS inferred_type"
        ),
        F.expr("sum(IF(width > 0, lines, 0)) AS filled"),
        F.expr("sum(IF(width = 3, lines, 0)) AS non_numeric"),
    )


def food_release_diff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the values added, removed or revised between each file's two latest valid archives."""
    cell_key = ["file_name", "area", "item", "year_label"]
    archives = Landing(spark, landing_dir).read_packed("food_archives")
    lines = archive_lines(
        archives, get_latest_usable_downloads(archive_statuses(archives), 2)
    ).dropna(subset=cell_key)
    cells = pivot_first(
        lines,
        cell_key,
        "position",
        "value_text",
        {1: "new_value", 2: "old_value"},
        "line_index",
    )
    change_kind = (
        F.when(F.isnull("old_value"), "added")
        .when(F.isnull("new_value"), "removed")
        .otherwise("revised")
    )
    return cells.filter("NOT old_value <=> new_value").select(
        *cell_key, change_kind.alias("change_kind"), "old_value", "new_value"
    )


def archive_statuses(archives: DataFrame) -> DataFrame:
    """Return each archive's status in the ledger's schema, reading only the headers."""
    headers = read_archive_headers(
        archives.select("archive_id", "file_name", "zip_bytes")
    )
    return materialize(headers.select("archive_id", "file_name", "status"))


def get_latest_usable_downloads(statuses: DataFrame, count: int) -> DataFrame:
    """Return the `count` latest valid archives per file, skipping files with fewer. `position` 1 is the latest."""
    latest = top_per_group(
        statuses.filter("status = 'ok'"), ["file_name"], [F.desc("archive_id")], count
    )
    selected = latest.withColumn(
        "found", F.expr("count(*) OVER (PARTITION BY file_name)")
    ).filter(F.col("found") == count)
    return selected.select("archive_id", "file_name", "position")


def _filter_new_archives(archives: DataFrame, ledger: Table) -> DataFrame:
    return (
        archives.join(ledger.read(), "archive_id", "left_anti")
        if ledger.exists()
        else archives
    )


def _read_archive_contents(spark: SparkSession, landing_dir: str) -> DataFrame:
    return (
        Landing(spark, landing_dir)
        .read_packed("food_archives")
        .select("archive_id", "zip_bytes")
    )
