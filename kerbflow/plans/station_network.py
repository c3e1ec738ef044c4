"""Graph analytics on stations. Trips are first aggregated to one edge per station pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.operators.communities import find_communities
from kerbflow.operators.graphs import page_rank, shortest_paths, with_self_loops
from kerbflow.operators.medians import compute_medians
from kerbflow.sources.warehouse import bike_trips
from kerbflow.workspace import materialize

# PageRank damping factor (probability of following an edge) and relative error of the scores.
DAMPING = 0.85
SCORE_TOLERANCE = 1e-4


def _filter_trips_with_station_ids(trips: DataFrame) -> DataFrame:
    renames = {"start_station_id": "source", "end_station_id": "target"}
    return trips.withColumnsRenamed(renames).dropna(subset=list(renames.values()))


def _build_trip_edges(trips: DataFrame) -> DataFrame:
    pairs = _filter_trips_with_station_ids(trips).groupBy("source", "target")
    return materialize(pairs.agg(F.count("*").alias("weight")))


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each station's arrival count and trip-weighted PageRank score."""
    edges = _build_trip_edges(trips)
    arrivals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    return (
        page_rank(edges, DAMPING, SCORE_TOLERANCE)
        .join(arrivals, "node", "left")
        .selectExpr("node AS station_id", "zeroifnull(arrivals) AS arrivals", "score")
    )


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest travel times from the busiest station, using median durations as weights."""
    valid_trips = _filter_trips_with_station_ids(trips).filter(
        (F.col("tripduration") > 0) & (F.col("source") != F.col("target"))
    )
    medians = materialize(
        compute_medians(valid_trips, ["source", "target"], "tripduration")
    )
    departures = medians.groupBy("source").agg(F.sum("count").alias("trips"))
    busiest = departures.orderBy(F.desc("trips"), "source").first()
    origin = F.lit(busiest.source if busiest else None).cast("bigint")
    edges = medians.select("source", "target", F.col("lower_median").alias("weight"))
    paths = shortest_paths(edges, origin)
    return paths.select("node", origin, "distance").toDF(
        "station_id", "source_id", "seconds"
    )


def detect_service_areas(trips: DataFrame) -> DataFrame:
    """Assign each station to a service area (graph community), labelled by its lowest station id.

    ``departures`` counts the station's trips to a known station and ``departures_within`` those
    that end in the same area. ``area_stations`` is the area's station count, and ``area_retention``
    is the fraction of the area's departures that end within it.
    """
    edges = _build_trip_edges(trips)
    areas = find_communities(edges)
    internal_weight = F.when(
        F.col("area") == F.col("end_area"), F.col("weight")
    ).otherwise(0)
    area_window = Window.partitionBy("area")
    return (
        with_self_loops(edges)
        .join(areas.toDF("source", "area"), "source")
        .join(areas.toDF("target", "end_area"), "target")
        .groupBy(F.col("source").alias("station_id"), "area")
        .agg(
            F.sum("weight").alias("departures"),
            F.sum(internal_weight).alias("departures_within"),
        )
        .withColumn("area_stations", F.count("*").over(area_window))
        .withColumn(
            "area_retention",
            F.try_divide(
                F.sum("departures_within").over(area_window),
                F.sum("departures").over(area_window),
            ),
        )
    )


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank over the trip graph to show where bikes accumulate."""
    return compute_station_pagerank(bike_trips(spark, data_dir))


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest typical travel time from the busiest station to every other station."""
    return compute_shortest_travel_times(bike_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas that most trips stay within, to plan bike rebalancing."""
    return detect_service_areas(bike_trips(spark, data_dir))
