"""Jobs that read trips from JSON exports rather than from the warehouse."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import rules
from kerbflow.functions import messages, times
from kerbflow.functions.sketches import distinct_estimate
from kerbflow.operators.ranking import top_per_group
from kerbflow.operators.strict_json import ARRAY_SETTINGS, decode_object
from kerbflow.schemas import START_TEXT
from kerbflow.session import scoped_settings
from kerbflow.sinks.topics import publish
from kerbflow.sources import exports
from kerbflow.sources.status import filter_valid_rows, sum_counts_by_status
from kerbflow.sources.warehouse import table_path
from kerbflow.workspace import materialize, materialize_with_metrics, new_scratch_path

log = logging.getLogger(__name__)


def build_ranking_messages(ranked: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one JSON ``message`` per window with its ranked stations and any ``extra_cols``."""
    group_cols = ["window_start", "window_end", *extra_cols]
    windows = ranked.groupBy(*group_cols).agg(
        messages.collect_ranked_stations().alias("stations")
    )
    return windows.withColumn(
        "message", messages.to_json_object(windows, *group_cols, "stations")
    )


def extract_start_time_fields(lines: DataFrame) -> DataFrame:
    """Parse each line's start time, classify its format and derive epoch and calendar fields."""
    raw_start = F.col("starttime")
    start = F.col("start")
    decoded = decode_object(lines, "line", START_TEXT)
    parsed = decoded.selectExpr("*", f"{times.iso_time_sql('starttime')} AS start")
    time_format = (
        F.when(start.isNull(), "invalid")
        .when(raw_start.contains("."), "fraction")
        .otherwise("strict")
    )
    return parsed.select(
        "line_id",
        time_format.alias("form"),
        start.alias("starttime"),
        times.epoch_seconds(start).cast("double").alias("epoch_seconds"),
        times.day_text(start).alias("trip_date"),
        F.month(start).alias("month"),
        F.hour(start).alias("hour"),
        times.is_peak_hour(F.hour(start)).alias("is_peak"),
    )


def _log_and_drop_rejects(
    counts: DataFrame, source: str, *error_statuses: str
) -> DataFrame:
    """Log the reject counts of an aggregate grouped by ``status`` and return its valid rows.

    Rejected records are included in the job's aggregation to avoid parsing the input twice.
    """
    with scoped_settings(counts.sparkSession, ARRAY_SETTINGS):
        counts, reject_counts = materialize_with_metrics(
            counts, **sum_counts_by_status("trips", *error_statuses)
        )
    log.info("Rejected from %s: %s", source, reject_counts)
    return filter_valid_rows(counts)


def run_busiest_stations(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Publish the ten busiest stations per two-hour window from line-delimited trip files."""
    lines = exports.decode_trip_lines(
        exports.read_trip_lines(spark, source), "start_station_name"
    )
    counts = (
        rules.with_window(lines, "starttime", rules.STATION_WINDOW)
        .groupBy("status", "window_start", "window_end", "start_station_name")
        .agg(rules.trip_count())
    )
    station_counts = rules.with_station(
        _log_and_drop_rejects(counts, source, *exports.LINE_ERROR_STATUSES)
    )
    window_cols = ["window_start", "window_end"]
    ranked = top_per_group(
        station_counts, window_cols, rules.station_ranking_order(), rules.TOP_STATIONS
    )
    ranking_messages = materialize(build_ranking_messages(ranked))
    publish(ranking_messages, destination)
    return ranking_messages.select(*window_cols, F.inline("stations"))


def run_average_duration(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Publish the average duration per ten-minute window from line-delimited trip files."""
    lines = exports.decode_trip_lines(
        exports.read_trip_lines(spark, source), "tripduration"
    )
    averages = (
        rules.with_window(lines, "starttime", rules.DURATION_WINDOW)
        .groupBy("status", "window_start", F.month("window_start").alias("month"))
        .agg(rules.trip_count(), rules.average_duration())
    )
    message = messages.to_json_object(
        averages, "window_start", "month", "average_duration"
    )
    valid_averages = _log_and_drop_rejects(
        averages, source, *exports.LINE_ERROR_STATUSES
    )
    windows = valid_averages.withColumn("message", message)
    publish(windows, destination)
    return windows


def _count_document_trips(
    spark: SparkSession, source: str, period: Column
) -> DataFrame:
    start_times = exports.extract_document_start_times(
        exports.read_trip_files(spark, source)
    )
    return start_times.groupBy("status", period).agg(rules.trip_count())


def run_document_trips_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Count trips per day in JSON array documents."""
    day = times.day_text(F.col("starttime")).alias("trip_date")
    counts = _count_document_trips(spark, source, day)
    return _log_and_drop_rejects(counts, source, *exports.DOCUMENT_ERROR_STATUSES)


def run_document_trips_per_hour(spark: SparkSession, source: str) -> DataFrame:
    """Count trips per date and hour in JSON array documents."""
    hour = times.hour_text(F.col("starttime")).alias("trip_hour")
    counts = _count_document_trips(spark, source, hour)
    return _log_and_drop_rejects(counts, source, *exports.DOCUMENT_ERROR_STATUSES)


def run_document_estimate_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily estimates of distinct start times in JSON documents with exact counts."""
    start = F.col("starttime")
    estimate = F.col("estimate")
    daily_counts = (
        _count_document_trips(spark, source, start)
        .groupBy("status", times.day_text(start).alias("trip_date"))
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("distinct_starts"),
            distinct_estimate(start).alias("estimate"),
        )
    )
    return _log_and_drop_rejects(
        daily_counts, source, *exports.DOCUMENT_ERROR_STATUSES
    ).withColumns(
        {
            "accuracy_vs_rows": estimate / F.col("trips") * 100,
            "accuracy_vs_distinct": estimate / F.col("distinct_starts") * 100,
        }
    )


def publish_busiest_stations_2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ten busiest stations per two-hour window in ``trip_lines``."""
    source = table_path(data_dir, "trip_lines")
    return run_busiest_stations(spark, source, new_scratch_path(spark, "topic"))


def publish_average_duration_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ten-minute average durations from ``trip_lines`` and return them with messages."""
    source = table_path(data_dir, "trip_lines")
    return run_average_duration(spark, source, new_scratch_path(spark, "topic"))


def json_array_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day in the ``trip_files`` documents."""
    return run_document_trips_per_day(spark, table_path(data_dir, "trip_files"))


def json_array_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per date and hour in the ``trip_files`` documents."""
    return run_document_trips_per_hour(spark, table_path(data_dir, "trip_files"))


def json_array_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily estimates with exact trip and distinct start time counts in ``trip_files``."""
    return run_document_estimate_accuracy(spark, table_path(data_dir, "trip_files"))


def parse_trip_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported line's start time into a timestamp, epoch seconds and calendar fields."""
    return extract_start_time_fields(
        exports.read_trip_lines(spark, table_path(data_dir, "trip_lines"))
    )
