"""Ingest downloaded files from their source formats into the landing folder.

Each function appends to one landing input. Generated IDs continue from the existing maximum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.periods import utc_date
from panelspark.operators.ordering import with_rank
from panelspark.operators.skew import Groups
from panelspark.sinks.scratch import materialize
from panelspark.sources.archives import REQUIRED_COLUMNS
from panelspark.sources.landing import Landing

_OPTIONAL_FOOD_COLUMNS = {
    "Element": "element_name",
    "Unit": "unit",
    "Flag": "flag",
    "Note": "note",
}
# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def land_macro_json(landing: Landing, path: str) -> None:
    """Append JSON Lines (`series`, `economy`, `time`, `value`) to `macro_records`, failing on malformed lines."""
    reader = landing.spark.read.schema(
        "series string, economy string, time string, value double"
    )
    records = reader.json(path, mode="FAILFAST").toDF(
        "series", "economy", "time_label", "obs_value"
    )
    # Keep records with incomplete keys by filling in empty strings; the panel load quarantines them later.
    landing.add("macro_records", records.fillna(""))


def land_food_csv(
    landing: Landing, path: str, *, has_quoted_line_breaks: bool = True
) -> None:
    """Append Latin-1 CSV files with a common header to `food_rows`, read as strings and numbered in file order.

    Spark can split a large file across tasks only if no field contains a line break.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "encoding": "ISO-8859-1",
        "escape": '"',
    }
    raw_df = landing.spark.read.csv(path, multiLine=has_quoted_line_breaks, **options)
    optional_columns = {
        name: alias
        for name, alias in _OPTIONAL_FOOD_COLUMNS.items()
        if name in raw_df.columns
    }
    indexed_df = materialize(
        raw_df.select(
            *[
                F.col(name).alias(alias)
                for name, alias in (REQUIRED_COLUMNS | optional_columns).items()
            ],
            F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
                "block"
            ),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("in_task"),
        )
    )
    blocks = _with_row_number(
        indexed_df.select("block").distinct(), F.col("block"), after=-1
    )
    stride = (indexed_df.select(F.max("in_task")).first()[0] or 0) + 1
    line_no = (
        _get_max_id(landing, "food_rows")
        + 1
        + F.col("number") * stride
        + F.col("in_task")
    )
    landing.add(
        "food_rows", indexed_df.join(blocks, "block").withColumn("line_no", line_no)
    )


def land_food_zips(landing: Landing, path: str) -> None:
    """Append zip files to `food_archives` without extracting them."""
    files = _read_whole_files(landing, path, "food_archives")
    landing.add(
        "food_archives",
        files.withColumnsRenamed({"number": "archive_id", "content": "zip_bytes"}),
    )


def land_poverty_json(landing: Landing, path: str) -> None:
    """Append one run's API responses, each saved as `<country code>.json`, to `poverty_responses`.

    The run date comes from the earliest file. Malformed files are also ingested and appear in the response audit.
    """
    files = _read_whole_files(landing, path, "poverty_responses")
    responses = files.select(
        F.col("number").alias("response_id"),
        files.select(utc_date(F.min("fetched_at"))).scalar().alias("run_date"),
        F.substring_index("file_name", ".", 1).alias("requested_code"),
        F.lit(1).alias("page_no"),
        "fetched_at",
        F.lit(200).alias("status_code"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
    landing.add("poverty_responses", responses)


def _read_whole_files(landing: Landing, path: str, name: str) -> DataFrame:
    """Return one row per file, with a sequential `number` ordered by modification time."""
    files = landing.spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "path", "_metadata.file_name", "modificationTime AS fetched_at", "content"
    )
    file_ids = _with_row_number(
        files.select("path", "fetched_at"),
        F.struct("fetched_at", "path"),
        _get_max_id(landing, name),
    )
    return files.join(file_ids.select("path", "number"), "path")


def _with_row_number(df: DataFrame, unique_sort_key: Column, after: int) -> DataFrame:
    """Add a sequential `number`. Small inputs are numbered in one task; large ones are split across tasks."""
    keyed_df = df.withColumns({"everything": F.lit(0), "order": unique_sort_key})
    ranked_df = with_rank(
        keyed_df, Groups.measure(keyed_df, ["everything"]), "order", "order"
    )
    return ranked_df.select(*df.columns, (F.col("rank") + after).alias("number"))


def _get_max_id(landing: Landing, name: str) -> int:
    if not landing.exists(name):
        return 0
    df = landing.read(name)
    return df.select(F.max(df.columns[0])).first()[0] or 0
