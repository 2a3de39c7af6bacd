"""Geospatial helpers based on Earth-centred Cartesian coordinates.

Chord length increases monotonically with great-circle distance, so proximity can be computed from
x, y and z coordinates with no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ["x", "y", "z"]


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Replace latitude and longitude with x, y and z in km. All three are null if either input is null."""
    latitude = F.when(F.col("longitude").isNotNull(), F.radians("latitude"))
    longitude = F.radians("longitude")
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    coordinates = {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }
    return df.withColumns(coordinates).drop("latitude", "longitude")


def filter_geolocated(df: DataFrame) -> DataFrame:
    """Keep rows with non-null latitude and longitude, and convert them to Cartesian coordinates."""
    return with_cartesian_coordinates(
        df.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    )


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def great_circle_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance. Inverse of `chord_km`."""
    return 2 * EARTH_RADIUS_KM * F.asin(chord / (2 * EARTH_RADIUS_KM))
