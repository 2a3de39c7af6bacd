"""Spark session creation, temporary configuration overrides and concurrent actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so jobs can also run on an externally created session.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Per session and config key: the active overrides, newest first, followed by the original value.
_conf_override_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("panelspark").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may exit in any order."""
    with _conf_override_lock:
        for key, value in settings.items():
            _conf_override_stacks.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).insert(0, value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            for key, value in settings.items():
                stack = _conf_override_stacks[spark, key]
                stack.remove(value)
                if len(stack) == 1:
                    del _conf_override_stacks[spark, key]
                if stack[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, stack[0])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results.

    Exceptions are raised only after all actions have finished, so one failure never interrupts another action.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, _inherit_job_group(spark, action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _inherit_job_group(
    spark: SparkSession, action: Callable[[], Any]
) -> Callable[[], Any]:
    decorator = inheritable_thread_target(spark)
    # With pinned thread mode disabled there is nothing to inherit, and PySpark returns the session itself.
    return decorator(action) if callable(decorator) else action
