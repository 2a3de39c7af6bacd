"""Country-by-year panels built from the food-security bulk file.

Each cell keeps its first value in file order, as a string. Casting is deferred so that a censored first value
such as "<2.5" is never replaced by a later number, which may be a bound or a district-level value.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelspark.domain import FOOD_ITEMS, PANEL_KEY
from panelspark.functions.names import normalize_column_name, distinct_column_names
from panelspark.functions.numbers import to_number
from panelspark.functions.periods import end_year
from panelspark.functions.sql import evaluate_once, literal, quoted
from panelspark.operators.reshape import pivot_first
from panelspark.plans.food.archives import (
    ARCHIVE_LEDGER,
    archive_statuses,
    food_archive_ingest,
    get_latest_usable_downloads,
)
from panelspark.sinks.scratch import scratch_scope
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.archives import archive_lines
from panelspark.sources.landing import Landing

FOOD_PANEL = "food_panel"
FOOD_COLUMNS = {item: normalize_column_name(item) for item in FOOD_ITEMS}
FOOD_PANEL_SCHEMA = ", ".join(
    [
        "country_code string, year int",
        *[f"{name} string" for name in FOOD_COLUMNS.values()],
    ]
)
FOOD_INPUTS = ["food_rows", "countries"]
DOWNLOAD_INPUTS = ["food_archives", "countries"]

ALL_ITEMS = "food_all_items"


def food_panel_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table `food_panel` with the three tracked items per country and year, as strings."""
    landing = Landing(spark, landing_dir)
    fingerprints = landing.fingerprints(FOOD_INPUTS)
    panel = build_food_panel(landing.read("food_rows"), landing.read("countries"))
    return Warehouse(spark, warehouse_dir).publish(FOOD_PANEL, panel, fingerprints)


def food_archive_panel(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table `food_panel` directly from the zip archives, without storing their lines.

    Uses each file's latest valid archive. Where files overlap, the earliest download takes precedence.
    If no archive is valid, the table is left unchanged and reported as `kept`.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprints = landing.fingerprints(DOWNLOAD_INPUTS)
    with scratch_scope(spark):
        statuses = archive_statuses(landing.read_packed("food_archives"))
        no_valid_archives = statuses.filter("status = 'ok'").isEmpty()
        return _overwrite_or_keep_existing(
            None if no_valid_archives else build_archive_panel(landing, statuses),
            fingerprints,
            warehouse,
        )


def food_download_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest new zip archives, and build `food_panel` from the stored lines of each file's latest valid archive.

    Previously ingested archives remain eligible after removal from the landing directory. If there is no new valid
    archive, the table is left unchanged and reported as `kept`.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprints = landing.fingerprints(DOWNLOAD_INPUTS)
    lines = food_archive_ingest(spark, landing_dir, warehouse.root)
    ledger = warehouse.table(ARCHIVE_LEDGER)
    valid_count = ledger.read().filter("status = 'ok'").count()
    panel = None
    if valid_count > ledger.progress().get("staged", 0):
        latest_lines = lines.join(
            get_latest_usable_downloads(ledger.read(), 1), "archive_id", "left_semi"
        )
        panel = _build_panel_from_archives(latest_lines, landing)
    published = _overwrite_or_keep_existing(panel, fingerprints, warehouse)
    ledger.record(staged=valid_count)
    return published


def food_all_items_panel(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    columns_per_table: int = 10_000,
) -> DataFrame:
    """Write the wide table `food_all_items`, with one column per item, and return its cells in long format.

    Labels that normalize to the same name get a suffix, so each column keeps its original label as a comment.
    Warehouses limit the number of columns per table, so extra items overflow into `food_all_items_2`, and so on.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    first_values = with_country_code(
        get_first_values(landing.read("food_rows")), landing.read("countries")
    )
    cells = remaining = warehouse.publish(
        "food_cells", first_values.withColumn("value", to_number(F.col("value_text")))
    )
    for table_name in chain(
        [ALL_ITEMS], (f"{ALL_ITEMS}_{suffix}" for suffix in count(2))
    ):
        items = [
            item
            for (item,) in remaining.select("item")
            .distinct()
            .sort("item")
            .take(columns_per_table)
        ]
        # Overflow tables left by an earlier run with more items are overwritten with no rows.
        if not (
            items or table_name == ALL_ITEMS or warehouse.table(table_name).exists()
        ):
            return cells
        item_filter = F.col("item") <= items[-1] if items else F.lit(True)
        warehouse.publish(
            table_name, _pivot_items(remaining.filter(item_filter), items)
        )
        remaining = remaining.filter(~item_filter)


def build_archive_panel(
    landing: Landing, statuses: DataFrame | None = None
) -> DataFrame:
    """Build the panel from each landed file's latest valid archive, reusing precomputed `statuses` if given."""
    archives = landing.read_packed("food_archives")
    latest = get_latest_usable_downloads(
        archive_statuses(archives) if statuses is None else statuses, 1
    )
    return _build_panel_from_archives(
        archive_lines(archives, latest.select("archive_id")), landing
    )


def build_food_panel(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Pivot the tracked items to one row per tracked country and year with data, keeping the first value by `line_no`."""
    wide = pivot_first(
        filter_valid_lines(lines),
        ["area", "year"],
        "item",
        "value_text",
        FOOD_COLUMNS,
        "line_no",
    )
    return with_country_code(wide, countries)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse `year` and keep lines with a non-null area, item, value and year. A year range maps to its end year."""
    with_year = lines.withColumn("year", evaluate_once(end_year(F.col("year_label"))))
    return with_year.filter(
        "area IS NOT NULL AND item IS NOT NULL AND value_text IS NOT NULL AND year IS NOT NULL"
    )


def get_first_values(lines: DataFrame) -> DataFrame:
    """Return the first non-null `value_text` and its `line_no` for each area, year and item."""
    grouped = filter_valid_lines(lines).groupBy("area", "year", "item")
    return grouped.agg(
        F.min("line_no").alias("line_no"),
        F.min_by("value_text", "line_no").alias("value_text"),
    )


def with_country_code(cells: DataFrame, countries: DataFrame) -> DataFrame:
    """Replace `area` with its `country_code`, and drop untracked areas.

    Apply this after aggregating lines to cells, so that an area with many lines does not become a hot join key.
    """
    code_lookup = countries.selectExpr("area_name AS area", "country_code")
    return cells.join(code_lookup, "area").select(
        "country_code", *cells.drop("area").columns
    )


def _build_panel_from_archives(lines: DataFrame, landing: Landing) -> DataFrame:
    with_sort_key = lines.withColumn("line_no", F.struct("archive_id", "line_index"))
    return build_food_panel(with_sort_key, landing.read("countries"))


def _overwrite_or_keep_existing(
    panel: DataFrame | None, fingerprints: dict[str, str], warehouse: Warehouse
) -> DataFrame:
    table = warehouse.table(FOOD_PANEL)
    if panel is None:
        table.create(FOOD_PANEL_SCHEMA)
        table.record(inputs=fingerprints)
        warehouse.report(FOOD_PANEL, action="kept", rows_written=0)
    else:
        warehouse.report(
            FOOD_PANEL,
            action="replaced",
            rows_written=table.replace(panel, progress={"inputs": fingerprints}),
        )
    return table.read()


def _pivot_items(cells: DataFrame, items: list[str]) -> DataFrame:
    column_names = distinct_column_names(items, reserved=PANEL_KEY)
    # Build one map per row instead of one aggregate per item, so the cost does not grow with the number of items.
    item_maps = cells.groupBy(PANEL_KEY).agg(
        F.expr("map_from_entries(collect_list(struct(item, value_text))) AS texts")
    )
    wide = item_maps.selectExpr(
        *PANEL_KEY,
        *[
            f"texts[{literal(item)}] AS {quoted(column_names[item])}"
            for item in column_names
        ],
    )
    item_fields = [
        StructField(name, StringType(), metadata={"comment": item})
        for item, name in column_names.items()
    ]
    return wide.to(StructType([*cells.select(PANEL_KEY).schema, *item_fields]))
