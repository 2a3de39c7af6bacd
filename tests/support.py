"""Test helpers for building small landing directories and comparing results."""

import io
import math
import uuid
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.crosscheck import build_sql_query
from panelspark.operators.skew import HOT_GROUP_ROWS
from panelspark.sources.landing import SCHEMAS

# Simulate large inputs: set the skew threshold to 12 rows and disable partition coalescing and auto-broadcast joins.
SMALL_TASK_CONF = {
    HOT_GROUP_ROWS: "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_timestamp(days: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def append_to_landing(landing_dir, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a landing table as one Parquet file. Missing trailing values are written as null."""
    columns = dict(column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    table_dir = Path(landing_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=False)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_landing(landing_dir, **tables: list[tuple]) -> str:
    """Write the tables to a landing directory and return its path. Omitted tables are written with no rows."""
    for table_name in SCHEMAS:
        append_to_landing(landing_dir, table_name, tables.get(table_name, []))
    return str(landing_dir)


def read_landed(landing_dir, table_name: str) -> list[tuple]:
    return to_sorted_rows(pq.read_table(f"{landing_dir}/{table_name}.parquet"))


def make_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def run_sql(landing_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the landing tables and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(landing_dir) / f"{table_name}.parquet"
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def run_statement(landing_dir, query_name: str) -> pa.Table:
    return run_sql(landing_dir, build_sql_query(query_name))


def to_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list in a deterministic order."""
    if not isinstance(result, list):
        result = list(
            zip(
                *[
                    _cast_to_utc(column).to_pylist()
                    for column in _as_arrow(result).columns
                ],
                strict=True,
            )
        )
    return sorted(result, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and small float differences."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(result, landing_dir, query_name: str) -> None:
    actual = _as_arrow(result)
    expected = run_statement(landing_dir, query_name)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} is not {_columns(expected)}"
    assert_same_rows(actual, expected)


def _as_arrow(result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _columns(table: pa.Table) -> list[tuple]:
    return [(name, _cast_to_utc(table[name]).type) for name in table.column_names]


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(_ARROW_TYPES["timestamp"])
        if pa.types.is_timestamp(column.type)
        else column
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
