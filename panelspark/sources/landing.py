"""The landing folder: one Parquet file or folder per raw input, always read with an explicit schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.filesystem import get_filesystem_and_path
from panelspark.session import overridden

SCHEMAS = {
    "countries": """
        country_code string, area_name string, display_name string, benchmark_group string,
        income_group string""",
    "series_catalog": """
        series string, indicator string, unit string, min_valid double, max_valid double,
        higher_is_worse boolean""",
    "macro_records": "series string, economy string, time_label string, obs_value double",
    "macro_revisions": """
        revision_id bigint, series string, economy string, time_label string, obs_value double,
        is_deleted boolean, published_at timestamp, landed_at timestamp""",
    "food_rows": """
        line_no bigint, area string, item string, element_name string, year_label string, unit string,
        value_text string, flag string, note string""",
    "food_archives": "archive_id bigint, file_name string, fetched_at timestamp, zip_bytes binary",
    "poverty_responses": """
        response_id bigint, run_date date, requested_code string, page_no int, fetched_at timestamp,
        status_code int, body string""",
    "markets": "market_id bigint, country_code string, market_name string, latitude double, longitude double",
    "price_quotes": """
        quote_id bigint, country_code string, market_id bigint, commodity string, quoted_on date,
        price double, reported_at timestamp""",
    "conflict_events": """
        event_id bigint, updated_at timestamp, country_code string, event_date date, event_type string,
        latitude double, longitude double, fatalities int, notes string""",
}

# Session config key for the maximum number of files per micro-batch.
FILES_PER_BATCH = "spark.panelspark.stream.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = "10000"

_MAX_BROADCAST_BYTES = 256 << 10
# Spark reads at least this much per task, because a Parquet row group cannot be split.
_ROW_GROUP_BYTES = 128 << 20
# A read batch never spans row groups. By default Parquet first checks a row group's size after 100 rows, which
# would let both grow arbitrarily large when each row holds an entire download.
_ROW_GROUP_SIZE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}
# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on date filters.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Landing:
    """Reader and writer for the raw inputs stored at `<root>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether the named input exists."""
        fs, path = get_filesystem_and_path(self.spark, self.path(name))
        return fs.exists(path)

    def add(self, name: str, df: DataFrame) -> None:
        """Append rows to the input, filling missing schema columns with null."""
        with overridden(self.spark, _TIMESTAMP_MICROS_CONF):
            writer = df.to(StructType.fromDDL(SCHEMAS[name])).write.options(
                **_ROW_GROUP_SIZE_OPTIONS
            )
            writer.parquet(self.path(name), mode="append")

    def read(self, name: str) -> DataFrame:
        """Read all rows of the input."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_packed(self, name: str) -> DataFrame:
        """Read an input whose rows hold entire documents and whose first column is unique.

        Parsing costs far more than the stored size suggests, so an input too small to keep all cores busy
        is repartitioned first. Large inputs keep their scan partitioning to avoid a shuffle.
        """
        return self._over_all_cores(name, self.read(name))

    def stream(self, name: str, at_once: bool = False) -> DataFrame:
        """Read the input as a file stream, limiting the files per micro-batch unless `at_once` is set."""
        fs, path = get_filesystem_and_path(self.spark, self.path(name))
        # A file stream requires a directory or glob, so match a single file with a one-alternative glob.
        source = (
            f"{self.root}/{{{name}}}.parquet"
            if fs.getFileStatus(path).isFile()
            else self.path(name)
        )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if not at_once:
            reader = reader.option(
                "maxFilesPerTrigger",
                self.spark.conf.get(FILES_PER_BATCH, _DEFAULT_FILES_PER_BATCH),
            )
        # By default Spark skips files that are a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d").parquet(source)

    def stream_packed(self, name: str) -> DataFrame:
        """Read the input as a stream, with the same repartitioning as `read_packed`."""
        return self._over_all_cores(name, self.stream(name))

    def is_small(self, name: str) -> bool:
        """Return whether the input's files are small enough for a broadcast join."""
        return self._stored_bytes(name) <= _MAX_BROADCAST_BYTES

    def fingerprints(self, names: Iterable[str]) -> dict[str, str]:
        """Return a fingerprint for each input that changes when files are added or replaced."""
        return {name: self._fingerprint(name) for name in names}

    def _fingerprint(self, name: str) -> str:
        fs, path = get_filesystem_and_path(self.spark, self.path(name))
        summary = fs.getContentSummary(path)
        modified_at = fs.getFileStatus(path).getModificationTime()
        return f"{self.path(name)}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def _over_all_cores(self, name: str, df: DataFrame) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        has_enough_splits = self._stored_bytes(name) >= parallelism * _ROW_GROUP_BYTES
        return df if has_enough_splits else df.repartition(parallelism, df.columns[0])

    def _stored_bytes(self, name: str) -> int:
        fs, path = get_filesystem_and_path(self.spark, self.path(name))
        return fs.getContentSummary(path).getLength()
