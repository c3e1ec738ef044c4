"""Fleet reports: station flows, bike relocations, dock utilization and station outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import rules
from kerbflow.functions import times
from kerbflow.operators.lookup import LookupTable
from kerbflow.operators.sequences import (
    running_sum,
    aggregate_daily_levels,
    with_previous,
)
from kerbflow.sources.warehouse import bike_stations, bike_trips
from kerbflow.workspace import materialize


def dock_events(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival events, dropping any with a null station or time."""

    def build_event(station_col: str, time_col: str, is_departure: bool) -> Column:
        return F.struct(
            F.col(station_col).alias("station_id"),
            F.col(time_col).alias("instant"),
            F.lit(is_departure).alias("is_departure"),
        )

    events = F.array(
        build_event("start_station_id", "starttime", True),
        build_event("end_station_id", "stoptime", False),
    )
    return trips.select(F.inline(events)).dropna()


def compute_daily_flows(trips: DataFrame) -> DataFrame:
    """Compute each station's daily departures and arrivals, and the bikes it needs at midnight."""
    net_outflows = (
        dock_events(trips)
        .groupBy("station_id", "instant")
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
        )
        .withColumn("change", F.col("departures") - F.col("arrivals"))
    )
    return aggregate_daily_levels(
        net_outflows, ["station_id"], ["departures", "arrivals"]
    ).select(
        "station_id",
        F.col("day").alias("flow_date"),
        "departures",
        "arrivals",
        (-F.col("change")).alias("net"),
        F.greatest("rise", F.lit(0)).alias("bikes_needed"),
    )


def find_relocations(trips: DataFrame, trips_per_task: int = 100_000) -> DataFrame:
    """Find trips that start at a different station from where the bike's previous trip ended.

    A single shuffle partitions trips by bike. Only skewed bikes, those with more than
    ``trips_per_task`` trips, have their trips deduplicated first and then sorted in hourly buckets.
    """
    columns = ["starttime", "start_station_id", "end_station_id"]
    order = [F.asc_nulls_last(name) for name in columns]
    lag_value = F.struct("starttime", "end_station_id")
    valid_trips = trips.dropna(subset=["bikeid", "starttime"]).select(
        "bikeid", *columns
    )
    counts = valid_trips.groupBy("bikeid").count()
    skewed_bikes = LookupTable(
        counts.filter(F.col("count") > trips_per_task).drop("count"), ["bikeid"]
    )

    def with_previous_unbucketed(df: DataFrame) -> DataFrame:
        previous = F.lag(lag_value).over(Window.partitionBy("bikeid").orderBy(*order))
        return df.repartition("bikeid").distinct().withColumn("previous", previous)

    lagged_trips = with_previous_unbucketed(valid_trips)
    if skewed_bikes.size_bytes:
        hour_bucket = times.window_start(F.col("starttime"), times.HOUR)
        skewed_trips = skewed_bikes.join(valid_trips, "left_semi").distinct()
        lagged_skewed_trips = with_previous(
            skewed_trips, ["bikeid"], order, hour_bucket, lag_value
        )
        lagged_trips = with_previous_unbucketed(
            skewed_bikes.join(valid_trips, "left_anti")
        ).unionByName(lagged_skewed_trips)
    return lagged_trips.filter(
        F.col("previous.end_station_id") != F.col("start_station_id")
    ).select(
        "bikeid",
        F.col("previous.starttime").alias("previous_start"),
        F.col("starttime").alias("next_start"),
        F.col("previous.end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
    )


def compute_dock_utilization(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute departures per dock, keeping unused listed stations and unlisted ones with trips."""
    usage = (
        trips.filter(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.count("*").alias("departures"),
            F.count_distinct(F.to_date("starttime")).alias("active_days"),
        )
    )
    departures = F.col("departures")
    capacity = F.col("capacity")
    return (
        stations.select(
            "station_id", F.lit(True).alias("listed"), "station_name", "capacity"
        )
        .join(usage, "station_id", "full")
        .fillna({"listed": False, "departures": 0, "active_days": 0})
        .withColumn("departures_per_dock", F.when(capacity > 0, departures / capacity))
    )


def find_outages(trips: DataFrame, least_lost_trips: float) -> DataFrame:
    """Find date ranges in which a station had no departures while the system had some.

    ``lost_trips`` is the station's baseline share of the system's trips on those days. The share is
    computed over its whole lifetime, including inactive days, so that a low-volume station is not
    flagged as closed. Only gaps between two of its active days, and with at least
    ``least_lost_trips`` lost trips, are reported.
    """
    station_daily = materialize(
        trips.dropna(subset=["start_station_id", "starttime"])
        .groupBy(
            F.col("start_station_id").alias("station_id"),
            F.to_date("starttime").alias("day"),
        )
        .agg(rules.trip_count())
    )
    system_daily = (
        station_daily.groupBy("day")
        .agg(F.sum("trips").alias("system_trips"))
        .withColumn("system_so_far", running_sum("system_trips", [], "day"))
    )
    station_window = Window.partitionBy("station_id")
    running_total = F.col("system_so_far")
    ordered_window = station_window.orderBy("day")
    preceding_total = running_total - F.col("system_trips")
    gap_system_trips = preceding_total - F.lag(running_total).over(ordered_window)
    lifetime_system_trips = F.max(running_total).over(station_window) - F.min(
        preceding_total
    ).over(station_window)
    baseline_share = F.sum("trips").over(station_window) / lifetime_system_trips
    return (
        station_daily.join(system_daily, "day")
        .select(
            "station_id",
            (F.lag("day").over(ordered_window) + 1).alias("first_day"),
            (F.col("day") - 1).alias("last_day"),
            (gap_system_trips * baseline_share).alias("lost_trips"),
        )
        .filter((F.col("lost_trips") > 0) & (F.col("lost_trips") >= least_lost_trips))
    )


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's daily departures, arrivals and bikes needed to avoid running empty."""
    return compute_daily_flows(bike_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bikes that were moved to another station between consecutive trips."""
    return find_relocations(bike_trips(spark, data_dir))


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departures per dock for each station."""
    trips = rules.timed_trips(bike_trips(spark, data_dir))
    return compute_dock_utilization(trips, bike_stations(spark, data_dir))


def station_outages(
    spark: SparkSession, data_dir: str, least_lost_trips: float = 15.0
) -> DataFrame:
    """Report inferred station outages and the estimated number of trips lost to each."""
    return find_outages(bike_trips(spark, data_dir), least_lost_trips)
