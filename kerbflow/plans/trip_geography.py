"""Bike trips by borough. Lookups use each trip's own coordinates because stations can move."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import rules
from kerbflow.functions import times
from kerbflow.operators.polygons import PolygonIndex
from kerbflow.operators.ranking import top_per_group
from kerbflow.sources.boundaries import borough_index
from kerbflow.sources.rides import filter_reports_by_ride_status
from kerbflow.sources.warehouse import bike_trips, ride_messages


def _locate(
    trips: DataFrame, boroughs: PolygonIndex, output_col: str, endpoint: str = "start"
) -> DataFrame:
    return boroughs.locate(
        trips,
        output_col,
        f"{endpoint}_station_longitude",
        f"{endpoint}_station_latitude",
    )


def aggregate_daily_departures(trips: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    """Compute trip count, peak-hour trip count and mean duration per day and origin borough."""
    peak_trips = F.count_if(times.is_peak_hour(F.hour("starttime"))).alias("peak_trips")
    return (
        _locate(trips, boroughs, "borough")
        .groupBy(F.to_date("starttime").alias("trip_date"), "borough")
        .agg(rules.trip_count(), peak_trips, rules.average_duration())
    )


def build_origin_destination_matrix(
    trips: DataFrame, boroughs: PolygonIndex
) -> DataFrame:
    """Aggregate trips per borough pair, with each pair's share of the origin's departures."""
    with_boroughs = _locate(
        _locate(trips, boroughs, "start_borough"), boroughs, "end_borough", "end"
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("start_borough"))
    return (
        with_boroughs.groupBy("start_borough", "end_borough")
        .agg(rules.trip_count(), rules.average_duration())
        .select(
            "start_borough",
            "end_borough",
            "trips",
            share.alias("share"),
            "average_duration",
        )
    )


def rank_peak_stations(trips: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    """Rank each borough's busiest start stations for the morning and evening peaks."""
    peak_trips = rules.with_station(trips).filter(
        times.is_peak_hour(F.hour("starttime"))
    )
    counts = (
        _locate(peak_trips, boroughs, "borough")
        .groupBy(
            "borough", times.peak_period(F.hour("starttime")).alias("period"), "station"
        )
        .agg(rules.trip_count())
    )
    ranked = top_per_group(
        counts, ["borough", "period"], rules.station_ranking_order(), rules.TOP_STATIONS
    )
    return ranked.select("borough", "period", "rank", "station", "trips")


def compare_modes(
    messages: DataFrame, trips: DataFrame, boroughs: PolygonIndex
) -> DataFrame:
    """Count taxi pickups and bike starts per borough and hour of day, with each hour's share."""
    pickups = filter_reports_by_ride_status(messages, ["pickup"], "ride_id").dropna(
        subset=["ride_id"]
    )
    taxi_counts = (
        boroughs.locate(pickups, "borough")
        .groupBy("borough", F.hour("ts").alias("hour"))
        .agg(F.count_distinct("ride_id").alias("taxi_pickups"))
    )
    bike_counts = (
        _locate(trips, boroughs, "borough")
        .groupBy("borough", F.hour("starttime").alias("hour"))
        .agg(F.count("*").alias("bike_starts"))
    )

    def borough_share(count_col: str) -> Column:
        return F.try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("borough"))
        )

    return (
        taxi_counts.join(bike_counts, ["borough", "hour"], "full")
        .fillna(0, ["taxi_pickups", "bike_starts"])
        .withColumns(
            {
                "taxi_share": borough_share("taxi_pickups"),
                "bike_share": borough_share("bike_starts"),
            }
        )
    )


def _load_trips_and_boroughs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PolygonIndex]:
    return rules.timed_trips(bike_trips(spark, data_dir)), borough_index(
        spark, data_dir
    )


def borough_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike trips per day and origin borough."""
    return aggregate_daily_departures(*_load_trips_and_boroughs(spark, data_dir))


def borough_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix of bike trips between boroughs."""
    return build_origin_destination_matrix(*_load_trips_and_boroughs(spark, data_dir))


def peak_top_stations_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's ten busiest start stations for the morning and evening peaks."""
    return rank_peak_stations(*_load_trips_and_boroughs(spark, data_dir))


def taxi_and_bike_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of taxi pickups and bike starts in each borough."""
    return compare_modes(
        ride_messages(spark, data_dir), *_load_trips_and_boroughs(spark, data_dir)
    )
