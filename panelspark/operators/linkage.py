"""Exact single-linkage clustering of points in space and time.

Pairwise comparison is quadratic in dense regions. Instead, space is divided into cells small enough that all points
with the same cell and time are guaranteed to be linked; these form a node. Two nodes are linked if any pair of their
points is, which can almost always be decided from their bounding boxes. Otherwise, small boxes are compared point by
point, and dense boxes are subdivided until they are resolved or small enough.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.components import connected_components
from panelspark.operators.grid import length, join_within_distance
from panelspark.operators.skew import Groups
from panelspark.sinks.scratch import materialize

# Two boxes are compared point by point if that takes no more than this many comparisons.
_MAX_DIRECT_COMPARISONS = 1024

_BOX_KEY = ["node", "cell"]


def link_clusters(
    points: DataFrame,
    id_col: str,
    scope_col: str,
    axes: list[str],
    radius: float,
    time_col: str,
    max_gap: int,
) -> DataFrame:
    """Add a `cluster` id shared by all transitively linked points.

    Two points are linked if they have the same `scope_col`, lie within `radius` of each other and differ by at
    most `max_gap` in the integer `time_col`. `id_col` must be a unique bigint, and `cluster` is the id of one
    of the cluster's points. `points` is scanned several times, so it should be materialized.
    """
    cell_width = 0.999999 * radius / math.sqrt(len(axes))
    point_cells_df = points.withColumn("cell", _grid_cell(axes, cell_width))
    node_key = [scope_col, time_col, "cell"]
    nodes = materialize(
        point_cells_df.groupBy(node_key).agg(
            F.min(id_col).alias("node"), _bounding_box(id_col, axes)
        )
    )
    node_skew = Groups.measure(point_cells_df, node_key)
    members_df = materialize(node_skew.join(point_cells_df, nodes.drop("box")))

    edge_cols = [scope_col, "source", "target"]
    edge_dfs = []
    pairs = _neighbouring_nodes(nodes, scope_col, axes, radius, time_col, max_gap)
    box_points_df = members_df
    while True:
        classified_df = materialize(
            _classify_box_pairs(pairs, axes, radius).select(
                *edge_cols, "source_cell", "target_cell", "verdict"
            )
        )
        linked_df = classified_df.filter("verdict = 'linked'").select(edge_cols)
        box_skew = node_skew.within(box_points_df, _BOX_KEY)
        # After subdivision, a node pair has several box pairs, and one linked pair resolves all of them.
        unresolved_df = (
            classified_df.join(linked_df, edge_cols, "left_anti")
            if edge_dfs
            else classified_df
        )
        small_df = unresolved_df.filter("verdict = 'small'")
        dense_df = unresolved_df.filter("verdict = 'crowded'")
        point_pairs_df = _join_both_ends(
            small_df,
            _points_in_box_pairs(small_df, box_points_df, box_skew).select(
                *_BOX_KEY, *axes
            ),
        )
        edge_dfs += [
            linked_df,
            point_pairs_df.filter(_distance("source_{0} - target_{0}", axes) <= radius)
            .select(edge_cols)
            .distinct(),
        ]
        if dense_df.isEmpty():
            break
        cell_width /= 2
        pairs, box_points_df = _subdivide_boxes(
            dense_df,
            _points_in_box_pairs(dense_df, box_points_df, box_skew),
            id_col,
            axes,
            cell_width,
        )

    components_df = connected_components(
        reduce(DataFrame.unionByName, edge_dfs), scope_col
    )
    labelled_df = node_skew.within(members_df, ["node"]).join(
        members_df, components_df, "left"
    )
    return labelled_df.select(
        *points.columns, F.coalesce("component", "node").alias("cluster")
    )


def _grid_cell(axes: list[str], cell_width: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / cell_width).alias(axis) for axis in axes])


def _bounding_box(id_col: str, axes: list[str]) -> Column:
    """Build an aggregate expression for the point count, the bounds on each axis and a representative point."""
    fields = [
        f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}, min_by({axis}, {id_col}) AS {axis}"
        for axis in axes
    ]
    return F.expr(f"struct(count(*) AS size, {', '.join(fields)}) AS box")


def _distance(delta_template: str, axes: list[str]) -> Column:
    return length(delta_template.format(axis) for axis in axes)


def _neighbouring_nodes(
    nodes: DataFrame,
    scope_col: str,
    axes: list[str],
    radius: float,
    time_col: str,
    max_gap: int,
) -> DataFrame:
    """Return each candidate node pair once. The grid bounds the number of neighbours per node."""

    def build_join_side(side: str, period: Column) -> DataFrame:
        corner = [F.col(f"box.low_{axis}").alias(axis) for axis in axes]
        renames = {
            "node": side,
            time_col: f"{side}_time",
            "cell": f"{side}_cell",
            "box": f"{side}_box",
        }
        return nodes.select("*", *corner, period.alias("period")).withColumnsRenamed(
            renames
        )

    period_length = 3 * max(max_gap, 1)
    node_period = F.floor(F.col(time_col) / period_length)
    last_period = F.floor((F.col(time_col) + max_gap) / period_length)
    sources_df = build_join_side(
        "source", F.explode(F.sequence(node_period, last_period))
    )
    # A cell's diagonal is the radius, so the corners of linked boxes are at most two radii apart.
    candidates_df = join_within_distance(
        sources_df,
        build_join_side("target", node_period),
        [scope_col, "period"],
        axes,
        2 * radius,
    )
    time_gap = F.col("target_time") - F.col("source_time")
    is_ordered = time_gap.between(1, max_gap) | (
        (time_gap == 0) & (F.col("source") < F.col("target"))
    )
    return candidates_df.filter(is_ordered).drop(
        "period", "distance", "source_time", "target_time"
    )


def _classify_box_pairs(pairs: DataFrame, axes: list[str], radius: float) -> DataFrame:
    """Filter to box pairs within `radius` and add a `verdict` column of 'linked', 'small' or 'crowded'."""
    gap_template = "greatest(source_box.low_{0} - target_box.high_{0}, target_box.low_{0} - source_box.high_{0}, 0)"
    is_linked = _distance("source_box.{0} - target_box.{0}", axes) <= radius
    is_small = (
        F.expr("double(source_box.size) * target_box.size") <= _MAX_DIRECT_COMPARISONS
    )
    classification = (
        F.when(is_linked, "linked").when(is_small, "small").otherwise("crowded")
    )
    return pairs.filter(_distance(gap_template, axes) <= radius).withColumn(
        "verdict", classification
    )


def _points_in_box_pairs(
    pairs: DataFrame, points: DataFrame, box_skew: Groups
) -> DataFrame:
    """Return the points that lie in either box of any pair."""
    box_keys_df = pairs.selectExpr(
        "stack(2, source, source_cell, target, target_cell) AS (node, cell)"
    )
    return box_skew.join(points, box_keys_df.distinct(), "left_semi")


def _subdivide_boxes(
    pairs: DataFrame, points: DataFrame, id_col: str, axes: list[str], cell_width: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the boxes on a finer grid of `cell_width` and return the new box pairs and their points."""
    points = materialize(points.withColumn("half", _grid_cell(axes, cell_width)))
    subdivided_df = _join_both_ends(
        pairs, points.groupBy(*_BOX_KEY, "half").agg(_bounding_box(id_col, axes))
    )
    cell_cols = {f"{side}_cell": F.col(f"{side}_half") for side in ("source", "target")}
    return subdivided_df.withColumns(cell_cols), points.drop("cell").withColumnRenamed(
        "half", "cell"
    )


def _join_both_ends(pairs: DataFrame, box_data_df: DataFrame) -> DataFrame:
    """Join `box_data_df` to the source and target of each pair, prefixing its columns with the side's name."""
    for side in ("source", "target"):
        prefixed_df = box_data_df.toDF(
            *[
                side if name == "node" else f"{side}_{name}"
                for name in box_data_df.columns
            ]
        )
        pairs = pairs.join(prefixed_df, [side, f"{side}_cell"])
    return pairs
