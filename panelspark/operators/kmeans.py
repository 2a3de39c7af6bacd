"""Deterministic k-means that is independent of row order and partitioning.

MLlib seeds its centres per partition, so a different file layout can produce different clusters. This version uses
deterministic initialization and exact sums. Each iteration is one aggregation that returns one row per cluster.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import literal, quoted

log = logging.getLogger(__name__)

Centre = tuple[float, ...]

_QUANTILE_STEPS = 100_000


def nearest_centre(features: list[str], centres: list[Centre]) -> Column:
    """Return the 1-based index of each row's nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(features, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_kmeans(
    points: DataFrame,
    features: list[str],
    n_clusters: int,
    init_feature: str,
    tolerance: float,
) -> tuple[Column, dict[int, Centre]]:
    """Fit k-means and return the cluster assignment as a column, along with the mean of each cluster.

    Starts from quantile groups of `init_feature` and iterates until the fraction of points that would be reassigned
    is at most `tolerance`. The sum of squared distances never increases, which guarantees convergence.
    `points` is scanned on every iteration, so it should be materialized.
    """
    assignment = _assign_quantile_groups(points, init_feature, n_clusters)
    means, _ = _compute_cluster_stats(points, features, assignment, assignment)
    for iteration in count() if means else ():
        new_assignment = nearest_centre(
            features,
            _reseed_empty_clusters(points, features, list(means.values()), n_clusters),
        )
        new_means, reassigned_fraction = _compute_cluster_stats(
            points, features, new_assignment, assignment
        )
        if (
            iteration
            and reassigned_fraction <= tolerance
            and len(new_means) <= len(means)
        ):
            log.info("k-means settled after %d passes", iteration)
            break
        assignment, means = new_assignment, new_means
    return assignment, means


def _assign_quantile_groups(points: DataFrame, feature: str, n_groups: int) -> Column:
    """Return the 1-based index of each row's quantile group."""
    # With a fixed number of bins, exact quantiles use bounded memory and do not depend on row order.
    low, high = points.agg(F.min(feature), F.max(feature)).first()
    bin_idx = (
        F.floor((F.col(feature) - low) / (high - low) * _QUANTILE_STEPS)
        if low != high
        else F.lit(0)
    )
    quantiles = (
        points.agg(
            F.percentile(
                bin_idx, [group / n_groups for group in range(1, n_groups + 1)]
            )
        ).first()[0]
        or []
    )
    return sum(((bin_idx > quantile).cast("int") for quantile in quantiles), F.lit(1))


def _squared_distances(features: list[str], centres: list[Centre]) -> Column:
    centre_coords = [zip(features, centre, strict=True) for centre in centres]
    sums = [
        " + ".join(
            f"pow({quoted(name)} - {literal(coord)}, 2)" for name, coord in coords
        )
        for coords in centre_coords
    ]
    return F.expr(f"array({', '.join(sums)})")


def _compute_cluster_stats(
    points: DataFrame, features: list[str], assignment: Column, prev_assignment: Column
) -> tuple[dict[int, Centre], float]:
    """Return the mean of each cluster and the fraction of points reassigned since `prev_assignment`."""
    sums = F.array(*[F.sum(F.col(name).cast("decimal(28, 9)")) for name in features])
    totals_df = points.groupBy(assignment.alias("cluster")).agg(
        F.count("*").alias("size"),
        F.count_if(assignment != prev_assignment).alias("moved"),
        sums.alias("sums"),
    )
    rows = sorted(totals_df.collect())
    means = {
        row.cluster: tuple(float(total / row.size) for total in row.sums)
        for row in rows
    }
    return means, sum(row.moved for row in rows) / max(1, sum(row.size for row in rows))


def _reseed_empty_clusters(
    points: DataFrame, features: list[str], centres: list[Centre], n_clusters: int
) -> list[Centre]:
    """Reseed empty clusters with the points farthest from their nearest centre."""
    while len(centres) < n_clusters:
        min_sq_distance = F.array_min(_squared_distances(features, centres))
        sq_distance, *farthest_point = points.agg(
            F.max(F.struct(min_sq_distance, *features))
        ).first()[0]
        if sq_distance < 1e-15:
            break
        centres = [*centres, tuple(farthest_point)]
    return centres
