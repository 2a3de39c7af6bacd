"""Parquet-backed warehouse tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the write fails. Instead, each write goes to a new
directory under `<table>/data` and becomes visible once a commit in `<table>/commits` references it. The same commit
records the writer's progress, so a restart neither loses nor duplicates a batch. No files are ever deleted.
"""

import logging
import uuid
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.filesystem import get_filesystem_and_path
from panelspark.operators.versions import MergeRule
from panelspark.sinks.journal import Journal

log = logging.getLogger(__name__)

# When a table would exceed this many parts, the newest ones are compacted into one.
MAX_PARTS = 16


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


class Part(NamedTuple):
    """The data directory produced by a single write."""

    name: str
    rows: int


class Table:
    """A table that supports overwrite, append and merge.

    Merges use merge-on-read: only the batch is written, so the cost does not grow with the table. The `rule` is
    stored with the table and combines each key's rows at read time. With `partition_by`, every write is
    partitioned by that column, which enables partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MergeRule | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._commits = Journal(spark, f"{path}/commits")
        self._rule = rule
        self._partition_by = partition_by

    @property
    def rule(self) -> MergeRule | None:
        """The merge rule passed to the constructor, falling back to the one in the latest commit."""
        stored_rule = None if self._rule else self._commits.latest()[1].get("rule")
        return MergeRule(**stored_rule) if stored_rule else self._rule

    @property
    def partition_by(self) -> str | None:
        """The partition column passed to the constructor, falling back to the one in the latest commit."""
        return self._partition_by or self._commits.latest()[1].get("partition_by")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits.latest()[1])

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata from the latest commit."""
        return self._commits.latest()[1].get("progress", {})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed, assuming monotonically increasing batch IDs."""
        return self.progress().get("batch_id", batch_id - 1) >= batch_id

    def stored_rows(self) -> int:
        """Return the row count of the current snapshot before merging."""
        return sum(part.rows for part in _get_commit_parts(self._commits.latest()[1]))

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current snapshot, oldest first."""
        return [
            self._folder(part.name)
            for part in _get_commit_parts(self._commits.latest()[1])
        ]

    def superseded_folders(self) -> list[str]:
        """Return directories outside the current snapshot, which retention may delete while no job is running."""
        fs, pattern = get_filesystem_and_path(self.spark, self._folder("*"))
        existing_dirs = {
            self._folder(status.getPath().getName())
            for status in fs.globStatus(pattern) or []
        }
        return sorted(existing_dirs - set(self.folders()))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df = self._combined(*self._in_force())
        rule = self.rule
        return df.filter(rule.live) if rule else df

    def read_last_write(self) -> DataFrame:
        """Read only the rows from the latest write."""
        schema, parts = self._in_force()
        return self._scan(schema, parts[-1:])

    def create(self, schema: str) -> None:
        """Create an empty table with the given DDL schema if it does not exist."""
        if not self.exists():
            self._commit(1, StructType.fromDDL(schema), [], {})

    def record(self, **progress: Any) -> None:
        """Update the progress metadata without changing the data."""
        version, last_commit = self._commits.latest()
        if (updated_progress := {**last_commit["progress"], **progress}) != last_commit[
            "progress"
        ]:
            self._commits.publish(
                version + 1, {**last_commit, "progress": updated_progress}
            )

    def replace(
        self,
        df: DataFrame,
        *,
        keep_if_empty: bool = False,
        progress: dict[str, Any] | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written.

        With `keep_if_empty`, an existing table is left unchanged if `df` is empty.
        """
        version, last_commit = self._commits.latest()
        part = self._write(df)
        if keep_if_empty and last_commit and not part.rows:
            log.warning(
                "%s: no rows to write, so the earlier content is kept", self.path
            )
        else:
            self._commit(version + 1, df.schema, [part], progress or {})
        return part.rows

    def append(
        self,
        df: DataFrame,
        *,
        batch_id: int | None = None,
        progress: dict[str, Any] | None = None,
    ) -> int:
        """Append `df` and return the number of rows written. An already committed `batch_id` is skipped.

        For a table with a merge rule, this is equivalent to `merge` for input known to have unique keys.
        """
        version, last_commit = self._commits.latest()
        progress = {**last_commit.get("progress", {}), **(progress or {})}
        if batch_id is not None:
            if self.has_batch(batch_id):
                return 0
            progress["batch_id"] = batch_id
        schema = (
            StructType.fromJson(last_commit["schema"]) if last_commit else df.schema
        )
        if {field.simpleString() for field in schema} != {
            field.simpleString() for field in df.schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        part = self._write(df)
        self._commit(
            version + 1,
            schema,
            [*self._compact(schema, _get_commit_parts(last_commit)), part],
            progress,
        )
        return part.rows

    def merge(
        self,
        df: DataFrame,
        *,
        batch_id: int | None = None,
        progress: dict[str, Any] | None = None,
    ) -> int:
        """Merge a batch using the table's rule and return the number of affected keys."""
        return self.append(self.rule.combine(df), batch_id=batch_id, progress=progress)

    def _in_force(self) -> tuple[StructType, list[Part]]:
        _, last_commit = self._commits.latest()
        if not last_commit:
            raise MissingTableError(f"{self.path} has not been written yet")
        return StructType.fromJson(last_commit["schema"]), _get_commit_parts(
            last_commit
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _scan(self, schema: StructType, parts: list[Part]) -> DataFrame:
        reader = self.spark.read.schema(schema)
        part_dirs = [self._folder(part.name) for part in parts]
        if not (part_dirs and self.partition_by):
            return reader.parquet(*part_dirs)
        # Spark's partition discovery handles one root directory at a time and puts the partition column last.
        return reduce(
            DataFrame.union,
            [reader.parquet(part_dir).select(schema.names) for part_dir in part_dirs],
        )

    def _combined(self, schema: StructType, parts: list[Part]) -> DataFrame:
        if len(parts) < 2 or not (rule := self.rule):
            return self._scan(schema, parts)
        base_part, delta_parts = parts[0], parts[1:]
        if base_part.rows <= 10 * sum(part.rows for part in delta_parts):
            return rule.combine(self._scan(schema, parts)).select(schema.names)
        return rule.patch(
            self._scan(schema, [base_part]), self._scan(schema, delta_parts)
        )

    def _write(self, df: DataFrame) -> Part:
        name = uuid.uuid4().hex
        observation = Observation()
        partition_by = self.partition_by
        rebalanced = df.hint("rebalance", partition_by) if partition_by else df
        observed = rebalanced.observe(observation, F.count("*").alias("rows"))
        observed.write.parquet(self._folder(name), partitionBy=partition_by)
        return Part(name, observation.get["rows"])

    def _commit(
        self,
        version: int,
        schema: StructType,
        parts: list[Part],
        progress: dict[str, Any],
    ) -> None:
        entry = {
            "parts": [part._asdict() for part in parts],
            "progress": progress,
            "schema": schema.jsonValue(),
        }
        rule = self.rule
        self._commits.publish(
            version,
            {**entry, "rule": rule and vars(rule), "partition_by": self.partition_by},
        )

    def _compact(self, schema: StructType, parts: list[Part]) -> list[Part]:
        """Compact the newest parts at `MAX_PARTS`. An older part is rewritten only once later ones total its size."""
        if len(parts) < MAX_PARTS:
            return parts
        start = len(parts) - 2
        while start and parts[start - 1].rows <= sum(
            part.rows for part in parts[start:]
        ):
            start -= 1
        return [*parts[:start], self._write(self._combined(schema, parts[start:]))]


def _get_commit_parts(commit: dict[str, Any]) -> list[Part]:
    return [Part(**part) for part in commit.get("parts", [])]
