"""Helpers for building SQL expressions with safe quoting and escaping.

Every `Column` operation is a call into the JVM. For long lists and wide tables, parsing a single expression
builds the same plan many times faster.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a string or finite number as a SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def literal_array(values: Iterable[str | int | float]) -> Column:
    """Build an array column from literal values."""
    return F.expr(f"array({', '.join(map(literal, values))})")


def is_in(column: str, values: Iterable[str | int | float]) -> Column:
    """Build an IN predicate for the column. `values` must not be empty."""
    return F.expr(f"{quoted(column)} IN ({', '.join(map(literal, values))})")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that a downstream filter does not re-evaluate it.

    Predicate pushdown inlines a regular column's expression at each use in the filter, but never inlines a generator.
    """
    return F.explode_outer(F.array(expr))
