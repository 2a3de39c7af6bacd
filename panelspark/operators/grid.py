"""Distance joins implemented as equi-joins on grid cells."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.skew import Groups

# Wider cells mean fewer copies of each probe but more points in each cell.
_CELL_WIDTH_IN_RADII = 3
# Cells with many points tend to have many probes too, and each point is compared with all of them.
_PROBES_PER_CROWDED_POINT = 10


def length(components: Iterable[str]) -> Column:
    """Return the Euclidean norm of a vector whose components are SQL expressions."""
    return F.expr(
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


def cell_columns(axes: list[str]) -> list[str]:
    """Return the grid cell column name for each axis."""
    return [f"cell_{axis}" for axis in axes]


def with_grid_cell(
    points: DataFrame, axes: list[str], cell_width: Column | float
) -> DataFrame:
    """Add columns identifying the grid cell that contains each point."""
    return points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / cell_width) for axis in axes}
    )


def explode_to_nearby_cells(
    points: DataFrame,
    axes: list[str],
    cell_width: Column | float,
    search_radius: Column | float,
) -> DataFrame:
    """Replicate each point to every cell that could contain a point within `search_radius` of it."""
    # Add a small tolerance so rounding errors do not exclude a cell right at the edge of the radius.
    search_radius = search_radius + cell_width * 1e-6
    points = points.withColumn("_left", F.lit(search_radius * search_radius))
    for axis in axes:
        coord = F.col(axis)
        cell = F.col(f"cell_{axis}")
        axis_radius = F.sqrt("_left")
        cells = F.sequence(
            F.floor((coord - axis_radius) / cell_width),
            F.floor((coord + axis_radius) / cell_width),
        )
        cell_distance = F.greatest(
            cell * cell_width - coord, coord - (cell + 1) * cell_width, F.lit(0.0)
        )
        # Distance along this axis reduces the radius for the remaining axes, which prunes the corner cells.
        points = points.withColumn(f"cell_{axis}", F.explode(cells))
        points = points.withColumn(
            "_left",
            F.greatest(F.col("_left") - cell_distance * cell_distance, F.lit(0.0)),
        )
    return points.drop("_left")


def crowded_cells(
    points: DataFrame,
    keys: list[str],
    axes: list[str],
    radius: float,
    row_cost: float = _PROBES_PER_CROWDED_POINT,
) -> Groups:
    """Find the skewed cells where `join_within_distance` would have too many points for one task."""
    point_cells_df = with_grid_cell(points, axes, _CELL_WIDTH_IN_RADII * radius)
    return Groups.measure(
        point_cells_df, [*keys, *cell_columns(axes)], row_cost=row_cost
    )


def much_probed_cells(
    probes: DataFrame, keys: list[str], axes: list[str], radius: float
) -> Groups:
    """Find the skewed cells where `join_within_distance` would have too many probes for one task."""
    probe_cells_df = explode_to_nearby_cells(
        probes, axes, _CELL_WIDTH_IN_RADII * radius, radius
    )
    return Groups.measure(
        probe_cells_df, [*keys, *cell_columns(axes)], row_cost=_PROBES_PER_CROWDED_POINT
    )


def join_within_distance(
    probes: DataFrame,
    points: DataFrame,
    keys: list[str],
    axes: list[str],
    radius: float,
    point_skew: Groups | None = None,
    probe_skew: Groups | None = None,
) -> DataFrame:
    """Join each probe to the points that share its keys and lie within `radius`, and add `distance`.

    The axis columns are dropped, and other non-key column names must not collide. Probes are replicated a few times,
    so they should be the smaller side. Points in the `point_skew` cells and probes in the `probe_skew` cells are
    salted across all tasks.
    """
    cell_width = _CELL_WIDTH_IN_RADII * radius
    cell_cols = cell_columns(axes)
    axis_aliases = {axis: f"far_{axis}" for axis in axes}
    join_keys = [*keys, *cell_cols]
    point_cells_df = with_grid_cell(points, axes, cell_width).withColumnsRenamed(
        axis_aliases
    )
    probe_cells_df = explode_to_nearby_cells(probes, axes, cell_width, radius)
    joined_df = (point_skew or Groups(join_keys)).salted_join(
        point_cells_df, probe_cells_df, probe_skew
    )
    distances_df = joined_df.withColumn(
        "distance", length(f"{axis} - {alias}" for axis, alias in axis_aliases.items())
    )
    return distances_df.filter(F.col("distance") <= radius).drop(
        *cell_cols, *axes, *axis_aliases.values()
    )
