"""Fault injection that fails a job after a table's data files are written but before they are committed."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from panelspark.sinks.tables import Table


@contextmanager
def stopped_at(table_name: str, after_commits: int = 0):
    """Allow `after_commits` data file commits to `table_name`, fail any further ones, and assert that the block raises."""
    original_commit = Table._commit
    commit_attempts = []

    def commit_or_fail(table, version, schema, parts, progress):
        if parts and table.path.endswith(f"/{table_name}"):
            commit_attempts.append(table)
            if len(commit_attempts) > after_commits:
                raise OSError("stopped by the test")
        original_commit(table, version, schema, parts, progress)

    with patch.object(Table, "_commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
