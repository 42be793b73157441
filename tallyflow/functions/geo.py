"""Geospatial functions for points represented as `struct<lat, lon>` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000


def place(lat: str, lon: str) -> Column:
    """Build a point struct; null if either coordinate is null, NaN or out of range."""
    is_valid = col(lat).between(-90, 90) & col(lon).between(-180, 180)
    return when(is_valid, struct(col(lat).alias("lat"), col(lon).alias("lon")))


def distance_m(start: Column, end: Column) -> Column:
    """Compute the great-circle (haversine) distance, rounded to the nearest metre."""

    def haversine(axis: str) -> Column:
        return sin(radians(end[axis] - start[axis]) / 2) ** 2

    cos_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    # Floating-point error can push the value just above 1 for antipodal points, so clamp it.
    half_chord = sqrt(
        least(haversine("lat") + cos_product * haversine("lon"), lit(1.0))
    )
    metres = floor(2 * EARTH_RADIUS_M * asin(half_chord) + 0.5)
    return when(start.isNotNull() & end.isNotNull(), metres)


def to_cartesian(point: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, continuous at the antimeridian and poles."""
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_M * sin(lat)
