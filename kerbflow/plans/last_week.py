"""Daily jobs on the time-shifted last week of bike trips."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import rules, schemas
from kerbflow.functions import messages, times
from kerbflow.functions.sketches import distinct_estimate
from kerbflow.operators.ranking import in_order, top_overall
from kerbflow.sinks.topics import publish
from kerbflow.sources.warehouse import bike_trips, read_table, table_path
from kerbflow.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def count_daily_trips(trips: DataFrame) -> DataFrame:
    """Count trips per day and serialize each count as a JSON ``message``."""
    return (
        trips.groupBy(F.to_date("starttime").alias("trip_date"))
        .agg(rules.trip_count())
        .withColumn("trip_date", times.day_text(F.col("trip_date")))
        .withColumn(
            "message", messages.day_metric_json(F.col("trip_date"), F.col("trips"))
        )
    )


def estimate_daily_distinct_starts(trips: DataFrame) -> DataFrame:
    """Estimate distinct start times per day, both as a count and as a percentage of its trips."""
    return (
        trips.groupBy(F.to_date("starttime").alias("trip_date"))
        .agg(
            rules.trip_count(), distinct_estimate(F.col("starttime")).alias("estimate")
        )
        .withColumn("trip_date", times.day_text(F.col("trip_date")))
        .withColumn("accuracy", F.col("estimate") / F.col("trips") * 100)
        .withColumn(
            "message", messages.day_metric_json(F.col("trip_date"), F.col("accuracy"))
        )
    )


def get_busiest_stations(trips: DataFrame, n: int = rules.TOP_STATIONS) -> DataFrame:
    """Return the top ``n`` stations by departures, as ``rank``, ``station`` and ``trips``."""
    counts = rules.with_station(trips).groupBy("station").agg(rules.trip_count())
    return top_overall(counts, rules.station_ranking_order(), n)


def build_trip_messages(trips: DataFrame) -> DataFrame:
    """Select the published trip columns and serialize them as a JSON ``message``."""
    columns = schemas.TRIP_MESSAGE.names
    return trips.select(
        *columns, messages.to_json_object(trips, *columns).alias("message")
    )


def get_weekly_top_stations(trips: DataFrame) -> DataFrame:
    """Return the busiest station of the time-shifted last week for every ``as_of`` date.

    Trips are pre-aggregated per day, and only those counts are exploded to their ``as_of`` dates.
    A week's start is exclusive, so a trip at midnight falls in six windows and any other in seven.
    """
    start, day = F.col("starttime"), F.col("day")
    daily_counts = (
        rules.with_station(trips)
        .groupBy(
            times.shift_years(F.to_date(start), rules.CITY_SHIFT_YEARS).alias("day"),
            F.when(start == times.start_of_day(start), 6).otherwise(7).alias("weeks"),
            "station",
        )
        .agg(rules.trip_count())
    )
    top_station = F.min(
        F.struct((-F.col("trips")).alias("fewest_last"), "station", "trips")
    )
    return (
        daily_counts.withColumn(
            "as_of", F.explode(F.sequence(day + 1, day + F.col("weeks")))
        )
        .groupBy("as_of", "station")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("as_of")
        .agg(F.sum("trips").alias("week_trips"), top_station.alias("best"))
        .select("as_of", "week_trips", "best.station", "best.trips")
    )


def _read_week(spark: SparkSession, source: str, as_of: datetime | None) -> DataFrame:
    return rules.last_week(read_table(spark, source, schemas.BIKE_TRIPS), as_of)


def run_daily_trip_counts(
    spark: SparkSession, source: str, destination: str, as_of: datetime | None = None
) -> DataFrame:
    """Publish one message for each day of the last week, with its trip count."""
    daily_counts = materialize(
        count_daily_trips(rules.timed_trips(_read_week(spark, source, as_of)))
    )
    publish(daily_counts, destination)
    return daily_counts


def run_daily_estimate_accuracy(
    spark: SparkSession, source: str, destination: str, as_of: datetime | None = None
) -> DataFrame:
    """Publish the last week's daily estimates of distinct start times as a percentage of trips."""
    daily_estimates = materialize(
        estimate_daily_distinct_starts(
            rules.timed_trips(_read_week(spark, source, as_of))
        )
    )
    publish(daily_estimates, destination)
    return daily_estimates


def run_peak_hour_busiest_stations(
    spark: SparkSession, source: str, destination: str, as_of: datetime | None = None
) -> DataFrame:
    """Publish the names of the last week's ten busiest stations at peak hours, as one message."""
    trips = rules.timed_trips(_read_week(spark, source, as_of))
    ranking = materialize(
        get_busiest_stations(trips.filter(times.is_peak_hour(F.hour("starttime"))))
        .agg(messages.collect_ranked_stations().alias("stations"))
        .filter(F.size("stations") > 0)
        .withColumn("message", messages.join_station_names(F.col("stations")))
    )
    publish(ranking, destination)
    return ranking.select(F.inline("stations"), "message")


def run_most_popular_station(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Log and return the last week's busiest station, or null with 0 trips if the week is empty."""
    trips = rules.timed_trips(_read_week(spark, source, as_of))
    top_station = materialize(
        get_busiest_stations(trips, 1).agg(
            F.max("station").alias("station"),
            F.zeroifnull(F.max("trips")).alias("trips"),
        )
    )
    log.info("Most popular start station: %s (%d trips)", *top_station.first())
    return top_station


def run_first_recent_trips(
    spark: SparkSession,
    source: str,
    destination: str,
    as_of: datetime | None = None,
    count: int = 100,
) -> DataFrame:
    """Publish the first trips of the last week, and return them with their ten-minute window."""
    columns = schemas.TRIP_MESSAGE.names
    order = [
        times.shift_years(F.col("starttime"), rules.CITY_SHIFT_YEARS),
        F.col("starttime"),
        *(F.asc_nulls_last(name) for name in columns if name != "starttime"),
    ]
    trips = _read_week(spark, source, as_of).select(*columns)
    first_trips = materialize(top_overall(trips, order, count, place="row_no"))
    publish(build_trip_messages(first_trips), destination)
    return rules.with_window(first_trips, "starttime", rules.DURATION_WINDOW).drop(
        "window_end"
    )


def run_trip_replay(
    spark: SparkSession, source: str, destination: str, as_of: datetime | None = None
) -> DataFrame:
    """Publish every trip of the last week as a JSON message, ordered by shifted start time."""
    trips = rules.timed_trips(_read_week(spark, source, as_of)).select(
        *schemas.TRIP_MESSAGE.names
    )
    shifted_start = times.shift_years(F.col("starttime"), rules.CITY_SHIFT_YEARS)
    publish(
        build_trip_messages(in_order(trips, shifted_start)), destination, in_order=True
    )
    return build_trip_messages(trips)


def run_recent_town_trips(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last week of town trips, sorted, with start times shifted forward by a year."""
    start = F.col("start_time")
    years = rules.TOWN_SHIFT_YEARS
    recent_trips = (
        read_table(spark, source, schemas.TOWN_TRIPS)
        .filter(times.in_shifted_week(start, as_of or times.today(), years))
        .select(
            "trip_id",
            "subscriber_type",
            "bikeid",
            times.shift_years(start, years).alias("timestamp"),
            "start_station_id",
            "start_station_name",
        )
    )
    return in_order(recent_trips, "timestamp")


def _get_source_and_topic_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "bike_trips"), new_scratch_path(spark, "topic")


def publish_daily_trip_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Publish the last week's daily trip counts and return them with their messages."""
    return run_daily_trip_counts(
        spark, *_get_source_and_topic_paths(spark, data_dir), as_of
    )


def publish_daily_estimate_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Publish and return the last week's daily distinct start time estimates relative to trips."""
    return run_daily_estimate_accuracy(
        spark, *_get_source_and_topic_paths(spark, data_dir), as_of
    )


def publish_peak_hour_busiest_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Publish the last week's ten busiest peak-hour stations and return them with the message."""
    return run_peak_hour_busiest_stations(
        spark, *_get_source_and_topic_paths(spark, data_dir), as_of
    )


def most_popular_station(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Report the station with the most departures in the last week."""
    return run_most_popular_station(spark, table_path(data_dir, "bike_trips"), as_of)


def publish_first_100_recent_trips(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Publish the last week's first 100 trips and return each with its ten-minute window."""
    return run_first_recent_trips(
        spark, *_get_source_and_topic_paths(spark, data_dir), as_of
    )


def replay_recent_trips(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Replay the last week's trips and return each with its published JSON message."""
    return run_trip_replay(spark, *_get_source_and_topic_paths(spark, data_dir), as_of)


def recent_town_trips(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Report the town system's last week of trips, ordered by shifted start time."""
    return run_recent_town_trips(spark, table_path(data_dir, "town_trips"), as_of)


def backfill_popular_station_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the station that the daily job would have reported on every historical date."""
    return get_weekly_top_stations(rules.timed_trips(bike_trips(spark, data_dir)))
