"""Merge versioned records by key and diff table snapshots."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import literal, quoted

# Approximate number of range predicates used to push a batch's IDs down to the scan.
_ID_RANGES = 32


@dataclass(frozen=True)
class MergeRule:
    """An associative, commutative rule for merging rows that share a non-null key.

    `totals` maps columns to SQL aggregates, such as their sum. If `order` is set, all other columns come from the
    row that sorts last by it, with nulls first. A merged row that fails the `live` predicate is a tombstone: it is
    hidden from readers, but retained so that an older version cannot replace it.
    """

    keys: list[str]
    order: list[str] = field(default_factory=list)
    totals: dict[str, str] = field(default_factory=dict)
    live: str = "true"

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge to one row per key. Map-side aggregation keeps hot keys cheap."""
        aggregates = [
            F.expr(f"{agg} AS {quoted(name)}") for name, agg in self.totals.items()
        ]
        if not self.order:
            return df.groupBy(self.keys).agg(*aggregates)
        value_columns = [
            name
            for name in df.columns
            if name not in [*self.keys, *self.order, *self.totals]
        ]
        merged = df.groupBy(self.keys).agg(
            F.max(F.struct(*self.order, *value_columns)).alias("winner"), *aggregates
        )
        return merged.select(*self.keys, "winner.*", *self.totals).select(df.columns)

    def patch(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert a small set of changes into an already merged `target`, running `combine` only on affected keys."""
        matched, unmatched = (
            target.join(changes, self.keys, how) for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self.combine(matched.unionByName(changes))).select(
            target.columns
        )


def get_latest_records(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the full row with the greatest `order` for each key. Duplicates do not affect the result."""
    return MergeRule(keys, order).combine(df)


def filter_by_batch_ids(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` occurs in the batch.

    A few range predicates covering the batch's IDs are pushed down, so the scan can skip unrelated data.
    """
    bounds = [F.min(key), F.max(key)]
    min_id, max_id = batch.agg(*bounds).first()
    if min_id is None:
        return df.limit(0)
    bucket = F.expr(f"{quoted(key)} DIV {(max_id - min_id) // _ID_RANGES + 1}")
    ranges = [
        f"{quoted(key)} BETWEEN {low} AND {high}"
        for _, low, high in batch.groupBy(bucket).agg(*bounds).collect()
    ]
    return df.filter(" OR ".join(ranges)).join(batch, key, "left_semi")


def aggregate_each(agg_func: str, *columns: str) -> dict[str, str]:
    """Build a `totals` mapping that applies the same aggregate function to each column."""
    return {name: f"{agg_func}({quoted(name)})" for name in columns}


def diff_by_key(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per changed key between two tables with unique keys, using null-safe comparison.

    `old` and `new` hold the non-key columns, and are null on the side where the key is missing. `change_kind` is
    insert, delete or update. For updates, `changed_columns` lists the columns that differ.
    """
    value_columns = [name for name in before.columns if name not in keys]
    struct_sql = f"struct({', '.join(map(quoted, value_columns))})"
    old = before.select(*keys, F.expr(f"{struct_sql} AS old"))
    new = after.select(*keys, F.expr(f"{struct_sql} AS new"))
    diff_exprs = [
        f"IF(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {literal(name)})"
        for name in sorted(value_columns)
    ]
    joined = old.join(new, keys, "full")
    return joined.filter("NOT old <=> new").selectExpr(
        "*",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind",
        f"IF(old IS NULL OR new IS NULL, NULL, array_compact(array({', '.join(diff_exprs)}))) AS changed_columns",
    )
