"""Country similarity and segmentation based on rural and basic-service indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.kmeans import fit_kmeans
from panelspark.operators.neighbours import nearest_neighbours
from panelspark.operators.reshape import pivot_unique
from panelspark.plans.macro.source import MacroSource, get_latest_observations
from panelspark.sinks.scratch import materialize

_WATER = "basic_water_access_pct"
# All four are percentages, so distances between profiles need no scaling.
PROFILE = [
    "agri_employment_pct",
    _WATER,
    "basic_sanitation_access_pct",
    "rural_population_pct",
]

# Convergence tolerance: stop once at most this fraction of countries is closer to another cluster's centroid.
_UNSETTLED_SHARE = 0.005


def peer_countries(
    spark: SparkSession, landing_dir: str, *, peers: int = 5
) -> DataFrame:
    """Rank each country's nearest neighbours by profile, as more comparable benchmarks than a regional average."""
    neighbours = nearest_neighbours(
        _load_latest_profiles(spark, landing_dir), "country_code", PROFILE, peers
    )
    return neighbours.withColumnRenamed("neighbour", "peer_code")


def country_segments(
    spark: SparkSession, landing_dir: str, *, segments: int = 4
) -> DataFrame:
    """Return each country's profile with its k-means `segment`, numbered by ascending water access.

    Clustering is deterministic: it starts from equal-sized groups by water access and only improves on them.
    """
    profiles = _load_latest_profiles(spark, landing_dir)
    assignment, centroids = fit_kmeans(
        profiles, PROFILE, segments, _WATER, _UNSETTLED_SHARE
    )
    sorted_clusters = sorted(
        centroids,
        key=lambda cluster: (
            centroids[cluster][PROFILE.index(_WATER)],
            centroids[cluster],
        ),
    )
    return profiles.withColumn(
        "segment",
        F.array_position(F.lit(sorted_clusters).cast("array<int>"), assignment).cast(
            "int"
        ),
    )


def build_profiles(
    observations: DataFrame, keys: list[str], *extra_indicators: str
) -> DataFrame:
    """Pivot the profile indicators and `extra_indicators` into columns, dropping keys with an incomplete profile."""
    columns = {name: name for name in [*PROFILE, *extra_indicators]}
    return pivot_unique(observations, keys, "indicator", "value", columns).dropna(
        subset=PROFILE
    )


def _load_latest_profiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load each country's latest valid value for every profile indicator."""
    source = MacroSource.landed(spark, landing_dir).only(
        F.col("indicator").isin(PROFILE)
    )
    return materialize(
        build_profiles(
            get_latest_observations(source.valid_observations()), ["country_code"]
        )
    )
