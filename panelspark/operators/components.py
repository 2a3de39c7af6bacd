"""Connected components of a graph represented as an edge list."""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.skew import Groups
from panelspark.sinks.scratch import materialize

# Pickle the UDF below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, scope_col: str, depth: int = 0) -> DataFrame:
    """Label every `node` that has an edge with its `component`, identified by a representative node.

    Edges connect the bigint columns `source` and `target`, and each node must belong to one value of `scope_col`.
    A scope whose edges fit in one task is solved with union-find. A skewed scope is contracted with joins until it
    fits: each node maps to the neighbour, itself included, with the lowest hash. Each round removes a constant
    fraction of the nodes, so even a very long chain needs few rounds (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    materialized_df = materialize(edges.select(scope_col, "source", "target"))
    return Groups.measure(materialized_df, [scope_col], can_spill=False).route(
        materialized_df,
        lambda regular_df: regular_df.groupBy(scope_col).applyInArrow(
            _union_find, "node bigint, component bigint"
        ),
        lambda skewed_df: _contract(skewed_df, scope_col, depth),
    )


def _contract(edges: DataFrame, scope_col: str, depth: int) -> DataFrame:
    endpoints = "explode(array(source, target))"
    neighbours_df = edges.selectExpr("*", f"{endpoints} AS node").selectExpr(
        "node", f"{endpoints} AS neighbour"
    )
    neighbour_hash = F.xxhash64("neighbour", F.lit(depth))
    leaders_df = materialize(
        neighbours_df.groupBy("node").agg(
            F.min_by("neighbour", neighbour_hash).alias("leader")
        )
    )
    joined_df = edges
    for endpoint in ("source", "target"):
        joined_df = Groups.measure(edges, [endpoint]).join(
            joined_df, leaders_df.toDF(endpoint, f"{endpoint}_leader")
        )
    contracted_df = joined_df.filter("source_leader != target_leader").selectExpr(
        scope_col,
        "least(source_leader, target_leader) AS source",
        "greatest(source_leader, target_leader) AS target",
    )
    components_df = connected_components(
        contracted_df.distinct(), scope_col, depth + 1
    ).toDF("leader", "component")
    labelled_df = Groups.measure(leaders_df, ["leader"]).join(
        leaders_df, components_df, "left"
    )
    return materialize(
        labelled_df.select("node", F.coalesce("component", "leader").alias("component"))
    )


def _union_find(edges: pa.Table) -> pa.Table:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        parent[find_root(source)] = find_root(target)
    nodes = list(parent)
    return pa.table({"node": nodes, "component": [find_root(node) for node in nodes]})
