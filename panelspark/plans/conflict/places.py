"""Spatial conflict analysis by great-circle distance within a country. Events without coordinates have no neighbours."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.geo import (
    AXES,
    chord_km,
    great_circle_km,
    filter_geolocated,
    with_cartesian_coordinates,
)
from panelspark.functions.periods import month_index, month_start
from panelspark.operators.grid import (
    crowded_cells,
    much_probed_cells,
    join_within_distance,
)
from panelspark.operators.linkage import link_clusters
from panelspark.operators.skew import Groups
from panelspark.plans.conflict.events import current_events, event_totals
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import materialize
from panelspark.sources.landing import Landing

EXPOSURE_KM = 25.0


def market_conflict_exposure(
    spark: SparkSession, landing_dir: str, *, radius_km: float = EXPOSURE_KM
) -> DataFrame:
    """Return the count, fatalities and minimum distance of events within `radius_km`, per market and month."""
    landing = Landing(spark, landing_dir)
    exposure = market_exposure(
        landing.read("markets"), landing.read("conflict_events"), radius_km
    )
    return exposure.select("market_id", F.inline("months")).select(
        "market_id",
        month_start("month").alias("month_start"),
        "event_count",
        "fatalities",
        "nearest_km",
    )


def conflict_clusters(
    spark: SparkSession, landing_dir: str, *, radius_km: float = 10.0, days: int = 3
) -> DataFrame:
    """Cluster events into connected components, linking any two within both `radius_km` and `days` of each other.

    Returns one row per event with its cluster's id (the smallest event id), size and date range.
    """
    events = current_events(
        Landing(spark, landing_dir).read("conflict_events"), "latitude", "longitude"
    )
    points = materialize(
        with_cartesian_coordinates(events)
        .withColumn("day", F.unix_date("event_date"))
        .drop("updated_at")
    )
    geolocated = points.filter("x IS NOT NULL")
    unlocated = points.filter("x IS NULL").withColumn("cluster", F.col("event_id"))
    clustered = link_clusters(
        geolocated, "event_id", "country_code", AXES, chord_km(radius_km), "day", days
    )
    members = materialize(
        clustered.unionByName(unlocated).select("event_id", "event_date", "cluster")
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.min("event_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return (
        Groups.measure(members, ["cluster"])
        .join(members, cluster_stats)
        .drop("cluster", "event_date")
    )


def market_exposure(
    markets: DataFrame, event_versions: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per market with nearby events, holding its monthly totals in a sorted `months` array.

    Events are pre-aggregated by location and month, and market locations deduplicated, to avoid recomputing distances.
    """
    location_key = ["country_code", *AXES]
    chord_radius = chord_km(radius_km)
    market_locations = filter_geolocated(markets).select("market_id", *location_key)
    events = filter_geolocated(
        current_events(event_versions, "latitude", "longitude", "fatalities")
    )
    location_totals = events.groupBy(
        *location_key, month_index("event_date").alias("month")
    ).agg(*event_totals())

    skewed_cells = run_concurrently(
        markets.sparkSession,
        partial(
            crowded_cells,
            filter_geolocated(event_versions),
            ["country_code"],
            AXES,
            chord_radius,
        ),
        partial(
            much_probed_cells, market_locations, ["country_code"], AXES, chord_radius
        ),
    )
    probes = (
        market_locations.select(location_key)
        .distinct()
        .withColumn("site", F.struct(*AXES))
    )
    nearby_events = join_within_distance(
        probes, location_totals, ["country_code"], AXES, chord_radius, *skewed_cells
    )
    exposure = nearby_events.groupBy(
        "country_code", *[F.col("site")[axis].alias(axis) for axis in AXES], "month"
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("fatalities").alias("fatalities"),
        great_circle_km(F.min("distance")).alias("nearest_km"),
    )
    months = F.sort_array(
        F.collect_list(F.struct("month", "event_count", "fatalities", "nearest_km"))
    )
    return (
        Groups.measure(market_locations, location_key)
        .join(
            market_locations, exposure.groupBy(location_key).agg(months.alias("months"))
        )
        .drop(*location_key)
    )
