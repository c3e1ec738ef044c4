"""Counts and rankings of start stations and routes over the full trip history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import rules, schemas
from kerbflow.functions import messages, times
from kerbflow.operators.lookup import LookupTable
from kerbflow.operators.ranking import top_per_group, with_rank
from kerbflow.sinks.topics import publish
from kerbflow.sources.warehouse import bike_trips, read_table, table_path
from kerbflow.workspace import materialize, materialize_with_metrics, new_scratch_path

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most 1/2000 of the station's trip count.
QUANTILE_ACCURACY = 2000


def count_trips_by_window(trips: DataFrame) -> DataFrame:
    """Count trips per two-hour window and start station."""
    valid_trips = rules.with_station(trips).filter(F.col("starttime").isNotNull())
    return (
        rules.with_window(valid_trips, "starttime", rules.STATION_WINDOW)
        .groupBy("window_start", "station", "window_end")
        .agg(rules.trip_count())
    )


def compute_station_shares(trips: DataFrame) -> DataFrame:
    """Compute each start station's trip count and its share of all trips that have a station."""
    counts = rules.with_station(trips).groupBy("station").agg(rules.trip_count())
    counts, totals = materialize_with_metrics(counts, trips=F.sum("trips"))
    return counts.withColumn(
        "share", F.col("trips") / F.lit(totals["trips"]).cast("bigint")
    )


def with_station_rank(trips: DataFrame) -> DataFrame:
    """Add ``station_trips`` and ``station_rank``; stations with equal counts share a rank.

    Ranks are computed over the distinct counts, so for n trips the unpartitioned window has fewer
    than sqrt(2n) rows.
    """
    counts = materialize(
        rules.with_station(trips)
        .groupBy("start_station_name")
        .agg(F.count("*").alias("station_trips"))
    )
    preceding = Window.orderBy(F.desc("station_trips")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (
        (F.zeroifnull(F.sum("count").over(preceding)) + 1)
        .cast("int")
        .alias("station_rank")
    )
    ranks = counts.groupBy("station_trips").count().select("station_trips", rank)
    station_lookup = LookupTable(
        counts.join(ranks, "station_trips"), ["start_station_name"]
    )
    return station_lookup.join(trips).select(
        *trips.columns, "station_trips", "station_rank"
    )


def build_peak_window_messages(trips: DataFrame) -> DataFrame:
    """Count peak-hour trips per two-hour window and build a message listing its top stations."""
    counts = count_trips_by_window(
        trips.filter(times.is_peak_hour(F.hour("starttime")))
    )
    return (
        with_rank(counts, ["window_start"], rules.station_ranking_order())
        .withColumn(
            "all_trips", F.sum("trips").over(Window.partitionBy("window_start"))
        )
        .filter(F.col("rank") <= rules.TOP_STATIONS)
        .groupBy("window_start")
        .agg(
            F.max("all_trips").alias("trips"),
            F.sum("trips").alias("top_trips"),
            messages.join_station_names(messages.collect_ranked_stations()).alias(
                "message"
            ),
        )
    )


def rank_monthly_routes(trips: DataFrame, count: int) -> DataFrame:
    """Return each month's top ``count`` routes (start and end station names) by trip count."""
    routes = (
        trips.dropna(subset=["start_station_name", "end_station_name"])
        .groupBy(
            F.trunc(F.to_date("starttime"), "month").alias("month_start"),
            F.col("start_station_name").alias("start_station"),
            F.col("end_station_name").alias("end_station"),
        )
        .agg(rules.trip_count(), rules.average_duration())
    )
    order = [F.desc("trips"), F.asc("start_station"), F.asc("end_station")]
    return top_per_group(routes, ["month_start"], order, count).select(
        "month_start",
        "rank",
        "start_station",
        "end_station",
        "trips",
        "average_duration",
    )


def compute_weekly_rank_changes(trips: DataFrame) -> DataFrame:
    """Return each week's top stations with their count and rank in the previous calendar week."""
    week = F.col("week_start")
    counts = (
        rules.with_station(trips)
        .groupBy(F.trunc(F.to_date("starttime"), "week").alias("week_start"), "station")
        .agg(rules.trip_count())
    )
    station_window = Window.partitionBy("station").orderBy(week)
    last_seen = F.lag(F.struct(week, "trips", "rank")).over(station_window)
    previous_week = F.when(
        F.col("last_seen.week_start") == week - 7, F.col("last_seen")
    )
    return (
        with_rank(counts, ["week_start"], rules.station_ranking_order())
        .withColumn("last_seen", last_seen)
        .filter(F.col("rank") <= rules.TOP_STATIONS)
        .select(
            week,
            "rank",
            "station",
            "trips",
            F.zeroifnull(previous_week["trips"]).alias("previous_trips"),
            previous_week["rank"].alias("previous_rank"),
        )
    )


def compute_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate trip duration quantiles per station using bounded-size, mergeable sketches."""
    estimates = F.percentile_approx(
        "tripduration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        rules.with_station(trips.filter(F.col("tripduration") > 0))
        .groupBy("station")
        .agg(rules.trip_count(), estimates.alias("estimates"))
        .select("station", "trips", *quantile_cols)
    )


def find_name_conflicts(trips: DataFrame) -> DataFrame:
    """Find (station id, name) pairs where the id has multiple names or the name multiple ids."""
    return (
        rules.with_station(trips.dropna(subset=["start_station_id"]))
        .groupBy(F.col("start_station_id").alias("station_id"), "station")
        .agg(
            rules.trip_count(),
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
        )
        .withColumn("names_of_id", F.count("*").over(Window.partitionBy("station_id")))
        .withColumn("ids_of_name", F.count("*").over(Window.partitionBy("station")))
        .filter((F.col("names_of_id") > 1) | (F.col("ids_of_name") > 1))
    )


def run_peak_window_messages(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Publish the top ten stations by peak-hour trips for each two-hour window."""
    windows = materialize(
        build_peak_window_messages(read_table(spark, source, schemas.BIKE_TRIPS))
    )
    publish(windows, destination)
    return windows


def station_counts_2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per start station and two-hour window."""
    return count_trips_by_window(bike_trips(spark, data_dir))


def station_counts_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start station's count and share of trips with a non-null duration."""
    return compute_station_shares(
        bike_trips(spark, data_dir).filter(F.col("tripduration").isNotNull())
    )


def label_trips_with_station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a non-null duration, enriched with their start station's count and rank."""
    trips = bike_trips(spark, data_dir).filter(F.col("tripduration").isNotNull())
    projected = trips.select(
        "starttime", "tripduration", "bikeid", "start_station_name"
    )
    return with_station_rank(projected)


def peak_top_stations_message_2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak-hour trip counts and top-stations message for each two-hour window."""
    source = table_path(data_dir, "bike_trips")
    return run_peak_window_messages(spark, source, new_scratch_path(spark, "topic"))


def top_routes_per_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each month's top routes by trip count."""
    return rank_monthly_routes(rules.timed_trips(bike_trips(spark, data_dir)), count)


def station_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten busiest stations with their previous week's rank and trip count."""
    return compute_weekly_rank_changes(rules.timed_trips(bike_trips(spark, data_dir)))


def station_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile trip duration per start station."""
    return compute_duration_quantiles(bike_trips(spark, data_dir))


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renames, misspellings and shared names that split or merge stations in the rankings."""
    return find_name_conflicts(bike_trips(spark, data_dir))
