"""Shared scratch storage for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelspark.filesystem import get_filesystem_and_path
from panelspark.session import overridden

# Paths written by `materialize` within the innermost active `scratch_scope`.
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)

# Without this, a finished query's shuffle files remain on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelspark-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Eagerly compute the DataFrame and truncate its lineage, so all downstream uses see the same rows.

    The data is written as Parquet, which enables column pruning and gives joins accurate size statistics.
    If `target_session` is given, downstream steps run in that session.
    """
    return _materialize_to_parquet(df, target_session or df.sparkSession, _scope.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up shuffle files after each query in the scope, and delete materialized data on exit.

    Yields a `materialize` function for DataFrames that must outlive the scope.
    """
    parent_paths, scope_paths = _scope.get(), []
    token = _scope.set(scope_paths)
    try:
        with overridden(spark, _SHUFFLE_CLEANUP_CONF):
            yield lambda df: _materialize_to_parquet(df, spark, parent_paths)
    finally:
        _scope.reset(token)
        for path in scope_paths:
            fs, hadoop_path = get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def _materialize_to_parquet(
    df: DataFrame, target_session: SparkSession, scope_paths: list[str] | None
) -> DataFrame:
    path = new_scratch_path(target_session, "rows")
    df.write.parquet(path, compression="zstd")
    if scope_paths is not None:
        scope_paths.append(path)
    return target_session.read.schema(df.schema).parquet(path)
