"""Pivots from long format to wide panels.

Each pivot is a single conditional aggregation. This needs one shuffle where `groupBy().pivot()` needs two,
combines hot keys map-side, and produces a fixed schema that does not depend on the data.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import literal_array, is_in, literal, quoted


class RepeatedKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def pivot_unique(
    df: DataFrame,
    keys: list[str],
    label_col: str,
    value_col: str,
    columns: Mapping[Any, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per key, taking the single distinct non-null value for each cell.

    Duplicates count once and conflicting values yield null. `columns` maps labels to column names. A key
    is retained even if all of its cells are null. `extra_aggs` are computed over all rows of the key.
    """

    def build_unique_agg(filter_clause: str) -> str:
        min_sql, max_sql = (
            f"{func}({quoted(value_col)}) {filter_clause}" for func in ("min", "max")
        )
        return f"IF({min_sql} = {max_sql}, {min_sql}, NULL)"

    return _pivot(df, keys, label_col, columns, build_unique_agg, *extra_aggs)


def pivot_first(
    df: DataFrame,
    keys: list[str],
    label_col: str,
    value_col: str,
    columns: Mapping[Any, str],
    order: str,
) -> DataFrame:
    """Pivot to one row per key, taking the first non-null value by `order` for each cell.

    `columns` maps labels to column names. Keys with no value for any of those labels are dropped.
    """
    filtered = df.filter(F.isnotnull(value_col)).filter(is_in(label_col, columns))
    first_value = f"min_by({quoted(value_col)}, {quoted(order)})"
    return _pivot(
        filtered,
        keys,
        label_col,
        columns,
        lambda filter_clause: f"{first_value} {filter_clause}",
    )


def conflicting_labels(value_col: str, labels: Iterable[Any]) -> Column:
    """Build an extra aggregate for `pivot_unique` that lists the labels with conflicting values, comma-separated.

    `labels` must match the pivot's labels. It reuses the pivot's own aggregates, so it adds no per-row cost.
    """
    agg_args = {
        name: f"({quoted(value_col)}) FILTER (WHERE _slot = {slot})"
        for slot, name in enumerate(labels, start=1)
    }
    conflicts_sql = ", ".join(
        f"IF(min{args} < max{args}, {literal(name)}, NULL)"
        for name, args in agg_args.items()
    )
    return F.expr(f"concat_ws(',', {conflicts_sql})")


def unique_value(value: Column | str) -> Column:
    """Aggregate to the group's single distinct non-null value, or null if it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def require_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise `RepeatedKeyError` on duplicate keys. Call this before a pivot to make it strict."""
    duplicate = df.groupBy(keys).count().filter(F.col("count") > 1).first()
    if duplicate:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in keys)
        raise RepeatedKeyError(f"{duplicate['count']} rows have {key}")


def _pivot(
    df: DataFrame,
    keys: list[str],
    label_col: str,
    columns: Mapping[Any, str],
    build_agg: Callable[[str], str],
    *extra_aggs: Column,
) -> DataFrame:
    # Look up the label's index once per row, so each output column only needs an integer comparison.
    indexed = df.withColumn(
        "_slot", F.array_position(literal_array(columns), F.col(label_col))
    )
    pivot_aggs = [
        F.expr(f"{build_agg(f'FILTER (WHERE _slot = {slot})')} AS {quoted(name)}")
        for slot, name in enumerate(columns.values(), start=1)
    ]
    return indexed.groupBy(keys).agg(*pivot_aggs, *extra_aggs)
