"""Spatial join of points to the sites within a given great-circle distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geometry import (
    EARTH_RADIUS_KM,
    great_circle_km,
    grid_cell,
    unit_vector,
)
from kerbflow.operators.lookup import LookupTable

_CUBE_KEYS = ["_cube_x", "_cube_y", "_cube_z"]


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_metres: float
) -> DataFrame:
    """Return one row for each point-site pair at most ``radius_metres`` apart.

    Both inputs have ``latitude`` and ``longitude`` columns; the result keeps the point's. Each site
    is replicated to the 3D grid cells that its search radius overlaps, and each point is compared
    only with the sites in its own cell. The poles and the antimeridian need no special handling.
    """
    # A chord is shorter than its arc; the extra millimetres absorb floating-point error.
    radius = radius_metres / 1000 / EARTH_RADIUS_KM + 1e-9
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    axes = dict(zip(_CUBE_KEYS, unit_vector(latitude, longitude)))

    site_cells = sites
    for name, axis in axes.items():
        cell_range = F.sequence(
            grid_cell(axis - radius, 1 / radius), grid_cell(axis + radius, 1 / radius)
        )
        site_cells = site_cells.withColumn(name, F.explode(cell_range))
    site_cells = site_cells.withColumnsRenamed(
        {"latitude": "_latitude", "longitude": "_longitude"}
    )

    point_cells = points.withColumns(
        {name: grid_cell(axis, 1 / radius) for name, axis in axes.items()}
    )
    distance_km = great_circle_km(
        latitude, longitude, F.col("_latitude"), F.col("_longitude")
    )
    return (
        LookupTable(site_cells, _CUBE_KEYS)
        .join(point_cells, "inner")
        .filter(distance_km * 1000 <= radius_metres)
        .drop(*_CUBE_KEYS, "_latitude", "_longitude")
    )
