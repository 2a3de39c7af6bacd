"""Exact k-nearest-neighbour search for low-dimensional points.

Sorting along a Z-order curve gives each point a set of nearby candidates, and therefore an upper bound on the
distance to its true neighbours. That radius is then searched with a grid join whose cell size roughly matches it.
Dense regions use a fine grid and sparse regions a coarse one, which keeps the number of comparisons low.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.grid import (
    cell_columns,
    with_grid_cell,
    explode_to_nearby_cells,
    length,
)
from panelspark.operators.ordering import top_per_group
from panelspark.operators.skew import Groups
from panelspark.sinks.scratch import materialize

# The finest grid halves the points' extent this many times, which also bounds the number of grid levels.
_MAX_GRID_LEVEL = 30


def nearest_neighbours(
    points: DataFrame, id_col: str, axes: list[str], k: int
) -> DataFrame:
    """Return each point's `k` nearest neighbours by Euclidean `distance`, or all other points if there are fewer.

    Each row holds a `neighbour` and its `position`, ranked by distance and then ID. Requires two to five
    non-null axes. `points` is scanned several times, so it should be materialized.
    """
    # Ties between co-located points are broken by ID, so only the first k + 1 per location can be neighbours.
    candidates = materialize(
        top_per_group(points.select(id_col, *axes), axes, [id_col], k + 1)
    )
    low, high = candidates.agg(F.min(F.least(*axes)), F.max(F.greatest(*axes))).first()
    low, high = low or 0.0, high or 0.0
    extent = max(high - low, abs(low), abs(high)) or 1.0

    locations = materialize(_with_search_radius(candidates, axes, k + 1, low, extent))
    nearest = top_per_group(
        _find_candidates_in_radius(locations, candidates, id_col, axes),
        axes,
        ["distance", "neighbour"],
        k + 1,
    )
    per_location = nearest.groupBy(axes).agg(
        F.expr("sort_array(collect_list(struct(distance, neighbour))) AS near")
    )
    neighbours = F.slice(
        F.filter("near", lambda candidate: candidate["neighbour"] != F.col(id_col)),
        1,
        k,
    )
    joined = Groups.measure(points, axes).join(points, per_location)
    exploded = joined.select(id_col, F.posexplode(neighbours).alias("index", "near"))
    return exploded.select(
        id_col, F.expr("index + 1 AS position"), "near.neighbour", "near.distance"
    )


def _morton_code(axes: list[str], low: float, extent: float, word: int) -> Column:
    """Interleave the coordinate bits into one word of a Morton code: 1 for the high bits, 2 for the next ones."""
    num_bins = 2 ** (60 // len(axes))
    bins = [
        f"floor(({axis} - {low!r}D) / {2 * extent!r}D * {num_bins**word}) % {num_bins}"
        for axis in axes
    ]
    # Parsing binary digits in a larger base inserts zeros between the bits, leaving room to interleave.
    spread_bits = [
        f"bigint(conv(bin({bin_index}), {2 ** len(axes)}, 10))" for bin_index in bins
    ]
    return F.expr(
        " + ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(spread_bits)
        )
    )


def _with_search_radius(
    candidates: DataFrame, axes: list[str], k: int, low: float, extent: float
) -> DataFrame:
    """Return each location with a search radius (`reach`) covering at least `k` points, and its grid `level`."""
    z_order = {
        f"curve_{word}": _morton_code(axes, low, extent, word) for word in (1, 2)
    }
    # Any segment of the curve gives a valid upper bound, so partition boundaries do not affect correctness.
    segments = (
        candidates.withColumns(z_order)
        .repartitionByRange(*z_order)
        .withColumn("stretch", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("stretch")
        .orderBy(*z_order, *axes)
        .rowsBetween(-3 * k, 3 * k)
    )
    nearby = segments.withColumn(
        "seen", F.collect_list(F.struct(*axes)).over(window)
    ).filter("position = 1")

    def distance_to(other: Column) -> Column:
        return F.sqrt(sum((other[axis] - F.col(axis)) ** 2 for axis in axes))

    bound = F.try_element_at(
        F.sort_array(F.transform("seen", distance_to)), F.lit(k)
    ) * (1 + 1e-12)
    radius = F.greatest(
        F.coalesce(bound, F.lit(len(axes) * extent)),
        F.lit(math.ldexp(extent, -_MAX_GRID_LEVEL)),
    )
    return nearby.select(*axes, radius.alias("reach")).withColumn(
        "level", F.ceil(F.log2("reach")).cast("int")
    )


def _find_candidates_in_radius(
    locations: DataFrame, candidates: DataFrame, id_col: str, axes: list[str]
) -> DataFrame:
    levels = locations.agg(F.collect_set("level")).first()[0]
    cell_size = F.pow(2.0, "level")
    per_level = candidates.select(
        F.col(id_col).alias("neighbour"),
        *axes,
        F.explode(F.lit(levels).cast("array<int>")).alias("level"),
    )
    indexed = with_grid_cell(per_level, axes, cell_size).withColumnsRenamed(
        {axis: f"far_{axis}" for axis in axes}
    )
    queries = explode_to_nearby_cells(locations, axes, cell_size, F.col("reach"))
    join_keys = ["level", *cell_columns(axes)]
    # Both sides have been exploded to many times their stored size, so neither must be broadcast. The join is
    # also skewed: on the coarse grids used by isolated points, a few cells hold almost all rows.
    pairs = Groups.measure(indexed, join_keys).salted_join(
        indexed, queries.hint("merge")
    )
    with_distance = pairs.withColumn(
        "distance", length(f"{axis} - far_{axis}" for axis in axes)
    )
    return with_distance.filter("distance <= reach").select(
        *axes, "neighbour", "distance"
    )
