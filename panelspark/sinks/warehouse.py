"""The warehouse: a directory of tables and the metrics reported by the jobs that wrote them."""

import logging
import uuid
from collections.abc import Sequence
from itertools import chain
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelspark.filesystem import get_filesystem_and_path
from panelspark.operators.versions import MergeRule
from panelspark.sinks.journal import Journal
from panelspark.sinks.scratch import new_scratch_path
from panelspark.sinks.tables import Table

log = logging.getLogger(__name__)


class Warehouse:
    """A collection of tables under `root`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the path of the named table, report or streaming checkpoint."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, rule: MergeRule | None = None, partition_by: str | None = None
    ) -> Table:
        """Return the named table, which may not exist yet. Only writers need to pass `rule` and `partition_by`."""
        return Table(self.spark, self.path(name), rule, partition_by)

    def publish(
        self,
        name: str,
        df: DataFrame,
        inputs: dict[str, str] | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored data.

        The row count and any aggregates in `metrics` are collected during the write and reported.
        The fingerprints in `inputs` are committed with the data so that stale tables can be detected later.
        """
        table = self.table(name)
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *[metric.alias(label) for label, metric in metrics.items()]
            )
        rows_written = table.replace(df, progress=inputs and {"inputs": inputs})
        self.report(
            name, rows_written=rows_written, **(observation.get if metrics else {})
        )
        return table.read()

    def export(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the named directory with `df` as plain Parquet, for tools that cannot read the commit log.

        The data is staged under `exports/<name>`, then swapped with the previous export, which is retained there.
        """
        fs, target_path = get_filesystem_and_path(self.spark, self.path(name))
        staging_dir = self.path(f"exports/{name}/{uuid.uuid4().hex}")
        rebalanced = df.hint("rebalance", partition_by) if partition_by else df
        rebalanced.write.parquet(staging_dir, partitionBy=partition_by)
        _, staging_path = get_filesystem_and_path(self.spark, staging_dir)
        is_target_free = not fs.exists(target_path) or fs.rename(
            target_path, staging_path.suffix("-superseded")
        )
        if not (is_target_free and fs.rename(staging_path, target_path)):
            raise OSError(
                f"{staging_dir} could not take the place of {self.path(name)}"
            )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def superseded_folders(self) -> list[str]:
        """Return the superseded or uncommitted directories of all tables and exports.

        A retention policy may delete them while no job is running and no reader is using an older snapshot.
        """
        tables = [
            self.table(path.getParent().getName())
            for path in self._matching("*/commits")
        ]
        exports = [
            f"exports/{path.getParent().getName()}/{path.getName()}"
            for path in self._matching("exports/*/*")
        ]
        return sorted(
            chain(
                map(self.path, exports),
                *[table.superseded_folders() for table in tables],
            )
        )

    def quarantine(self, name: str, df: DataFrame, reasons: Sequence[str]) -> DataFrame:
        """Publish rejected rows and report the row count for each `reason`."""
        return self.publish(
            name,
            df,
            **{reason: F.count_if(F.col("reason") == reason) for reason in reasons},
        )

    def report(self, subject: str, **metrics: Any) -> None:
        """Log the metrics of a table or job and append them to its history under `reports`."""
        self._journal(f"reports/{subject}").add(metrics)
        log.info("%s: %s", subject, metrics)

    def last_report(self, subject: str) -> dict[str, Any]:
        """Return the latest reported metrics, or an empty dict if there are none."""
        return self._journal(f"reports/{subject}").latest()[1]

    def save_model(self, name: str, parameters: dict[str, Any]) -> None:
        """Save a model's parameters as a new version under `models`."""
        self._journal(f"models/{name}").add(parameters)

    def load_model(self, name: str) -> dict[str, Any]:
        """Load the parameters of the model's latest version."""
        version, parameters = self._journal(f"models/{name}").latest()
        if not version:
            raise LookupError(f"No model {name} has been saved in {self.root}")
        return parameters

    def _matching(self, pattern: str) -> list[JavaObject]:
        fs, path = get_filesystem_and_path(self.spark, self.path(pattern))
        return [status.getPath() for status in fs.globStatus(path) or []]

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, self.path(name))
