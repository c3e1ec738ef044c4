"""Planar and spherical geometry in degrees, with x = longitude and y = latitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    sin_y = F.sin(F.radians(lat2 - lat1) / 2)
    sin_x = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_y, 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(sin_x, 2)
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Cartesian coordinates on the unit sphere."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def has_fix(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and not the (0, 0) reported without a GPS fix."""
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def is_on_earth(latitude: Column, longitude: Column) -> Column:
    """Check whether a position has a GPS fix and both coordinates are in range."""
    return (
        has_fix(latitude, longitude)
        & latitude.between(-90, 90)
        & longitude.between(-180, 180)
    )


def grid_cell(coordinate: Column, cells_per_unit: float) -> Column:
    """Return the grid column or row index for a coordinate."""
    return F.floor(coordinate * float(cells_per_unit))


def is_clockwise(ring: Column) -> Column:
    """Check whether a closed ring of [x, y] vertices winds clockwise."""
    origin_y = F.get(ring, 0)[1]
    area_terms = F.zip_with(
        ring,
        F.slice(ring, 2, F.size(ring)),
        lambda a, b: F.zeroifnull(
            (b[0] - a[0]) * ((a[1] - origin_y) + (b[1] - origin_y))
        ),
    )
    return F.aggregate(area_terms, F.lit(0.0), lambda acc, term: acc + term) > 0
