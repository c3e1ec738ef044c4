"""Spatial analysis of taxi messages: boroughs, coverage gaps, nearby stations and hotspots."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import rules
from kerbflow.functions.geometry import grid_cell, is_clockwise
from kerbflow.operators.graphs import connected_components
from kerbflow.operators.polygons import PolygonIndex
from kerbflow.operators.proximity import join_within_distance
from kerbflow.sinks.tables import FullRefreshTable
from kerbflow.sources import boundaries
from kerbflow.sources.rides import filter_reports_by_ride_status, valid_reports
from kerbflow.sources.warehouse import bike_stations, ride_messages, table_path
from kerbflow.workspace import materialize_with_metrics, new_scratch_path

GAP_CELLS_PER_DEGREE = 128
HOTSPOT_CELLS_PER_DEGREE = 512

RING_COLUMNS = """
    layer string, feature_no bigint, polygon_no int, ring_no int, name string, positions int,
    clockwise boolean, min_longitude double, min_latitude double, max_longitude double,
    max_latitude double, coordinates array<array<double>>
"""

_POSITION_COLUMNS = ["latitude", "longitude"]


def rings(features: DataFrame, layer: str) -> DataFrame:
    """Return one row per polygon ring, in source order, with winding, bounds and coordinates."""
    ring = F.col("coordinates")
    longitudes = F.transform(ring, lambda position: position[0])
    latitudes = F.transform(ring, lambda position: position[1])
    return (
        features.select("*", F.posexplode("polygons").alias("polygon_no", "polygon"))
        .select("*", F.posexplode("polygon").alias("ring_no", "coordinates"))
        .drop("polygons", "polygon")
        .withColumns(
            {
                "layer": F.lit(layer),
                "positions": F.size(ring),
                "clockwise": is_clockwise(ring),
                "min_longitude": F.array_min(longitudes),
                "min_latitude": F.array_min(latitudes),
                "max_longitude": F.array_max(longitudes),
                "max_latitude": F.array_max(latitudes),
            }
        )
    )


def _filter_outside_boroughs(reports: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    located = boroughs.locate(reports, "borough", number="feature_no")
    return located.filter(F.col("feature_no").isNull()).select(*reports.columns)


def _with_grid_cell(reports: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``; both are null if either coordinate is null."""
    x, y = F.col("longitude"), F.col("latitude")
    return reports.withColumns(
        {
            "cell_x": F.when(y.isNotNull(), grid_cell(x, cells_per_degree)),
            "cell_y": F.when(x.isNotNull(), grid_cell(y, cells_per_degree)),
        }
    )


def aggregate_unlocated_revenue(
    reports: DataFrame, boroughs: PolygonIndex
) -> DataFrame:
    """Aggregate message counts and revenue by grid cell for reports that match no borough."""
    cells = _with_grid_cell(
        _filter_outside_boroughs(reports, boroughs), GAP_CELLS_PER_DEGREE
    )
    return cells.groupBy("cell_x", "cell_y").agg(rules.message_count(), rules.revenue())


def snap_to_boroughs(
    reports: DataFrame, boroughs: PolygonIndex, within_degrees: float
) -> DataFrame:
    """Snap positions outside all boroughs to the nearest one, up to ``within_degrees`` away."""
    positions = reports.select("message_id", *_POSITION_COLUMNS).dropna()
    unmatched = _filter_outside_boroughs(positions, boroughs)
    return boroughs.snap(unmatched, "borough", within_degrees, "feature_no").drop(
        *_POSITION_COLUMNS
    )


def count_pickups_by_station(
    messages: DataFrame, stations: DataFrame, metres: float
) -> DataFrame:
    """Count the distinct rides picked up within ``metres`` of each station."""
    pickups = filter_reports_by_ride_status(messages, ["pickup"], "ride_id").select(
        "ride_id", *_POSITION_COLUMNS
    )
    counts = (
        join_within_distance(
            pickups.dropna(), stations.select("station_id", *_POSITION_COLUMNS), metres
        )
        .groupBy("station_id")
        .agg(F.count_distinct("ride_id").alias("pickups"))
    )
    station_names = stations.select("station_id", "station_name")
    return station_names.join(counts, "station_id", "left").fillna({"pickups": 0})


def find_hotspots(messages: DataFrame, least_share: Fraction) -> DataFrame:
    """Find grid cells with at least ``least_share`` of all pickups and group adjacent ones.

    The number of qualifying cells is bounded by ``1 / least_share``, regardless of input size.
    """
    pickups = filter_reports_by_ride_status(messages, ["pickup"]).dropna(
        subset=_POSITION_COLUMNS
    )
    cells, metrics = materialize_with_metrics(
        _with_grid_cell(pickups, HOTSPOT_CELLS_PER_DEGREE)
        .groupBy("cell_x", "cell_y")
        .agg(F.count_distinct("message_id").alias("pickups")),
        pickups=F.zeroifnull(F.sum("pickups")),
    )
    dense_cells = cells.filter(
        F.col("pickups") >= math.ceil(metrics["pickups"] * least_share)
    )
    dense_cells = dense_cells.withColumn("node", F.struct("cell_x", "cell_y"))

    def offset_cell(dx: int, dy: int) -> Column:
        return F.struct(
            F.try_add("cell_x", F.lit(dx)).alias("cell_x"),
            F.try_add("cell_y", F.lit(dy)).alias("cell_y"),
        )

    neighbours = F.array(
        *(offset_cell(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
    )
    edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(neighbours).alias("target")
    ).join(dense_cells.select(F.col("node").alias("target")), "target", "left_semi")
    return dense_cells.join(connected_components(edges), "node").select(
        "cell_x",
        "cell_y",
        "pickups",
        F.col("component.cell_x").alias("hotspot_x"),
        F.col("component.cell_y").alias("hotspot_y"),
        F.sum("pickups").over(Window.partitionBy("component")).alias("hotspot_pickups"),
    )


def run_boundary_load(
    spark: SparkSession, borough_file: str, district_file: str, table: str
) -> DataFrame:
    """Load the borough and district GeoJSON files into the ring table as a full refresh."""
    boroughs = boundaries.read_boundaries(spark, borough_file, boundaries.BOROUGH_NAME)
    districts = boundaries.read_boundaries(
        spark, district_file, boundaries.DISTRICT_NAME
    )
    ring_table = FullRefreshTable(table, RING_COLUMNS)
    ring_table.write(
        rings(boroughs, "borough").unionByName(rings(districts, "district"))
    )
    return ring_table.read(spark)


def load_boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all borough and district boundary rings with their winding order and bounding box."""
    files = table_path(data_dir, "borough_shapes"), table_path(
        data_dir, "district_shapes"
    )
    return run_boundary_load(spark, *files, new_scratch_path(spark, "rings")).drop(
        "coordinates"
    )


def locate_ride_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid taxi message with the borough that contains its position."""
    points = valid_reports(ride_messages(spark, data_dir)).select(
        "message_id", "ts", *_POSITION_COLUMNS
    )
    return boundaries.borough_index(spark, data_dir).locate(
        points, "borough", number="feature_no"
    )


def unknown_location_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue not attributed to any borough, grouped by grid cell."""
    reports = valid_reports(ride_messages(spark, data_dir))
    return aggregate_unlocated_revenue(
        reports, boundaries.borough_index(spark, data_dir)
    )


def snap_unknown_to_borough(
    spark: SparkSession, data_dir: str, within_degrees: float = 1 / 256
) -> DataFrame:
    """Snap positions just outside all boroughs (e.g. on bridges and piers) to the nearest one."""
    reports = valid_reports(ride_messages(spark, data_dir))
    return snap_to_boroughs(
        reports, boundaries.borough_index(spark, data_dir), within_degrees
    )


def pickups_near_stations(
    spark: SparkSession, data_dir: str, metres: float = 250.0
) -> DataFrame:
    """Count taxi pickups within walking distance of each bike station."""
    stations = bike_stations(spark, data_dir)
    return count_pickups_by_station(ride_messages(spark, data_dir), stations, metres)


def pickup_hotspots(
    spark: SparkSession, data_dir: str, least_share: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return grid cells with high pickup density, clustered into hotspots of arbitrary shape."""
    return find_hotspots(ride_messages(spark, data_dir), least_share)
