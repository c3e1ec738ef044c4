"""Streaming bike trip jobs: final daily counts and ten-minute averages of replayed messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow import filesystem, kafka, rules, schemas
from kerbflow.functions import messages, times
from kerbflow.plans.last_week import run_trip_replay
from kerbflow.sinks.tables import Table
from kerbflow.sinks.topics import publish, read_published
from kerbflow.sources.exports import stream_trip_lines, valid_trip_lines
from kerbflow.sources.warehouse import bike_trips, is_table, stream_table, table_path
from kerbflow.streaming import runtime
from kerbflow.streaming.replay import Replay
from kerbflow.streaming.runtime import StreamOptions
from kerbflow.workspace import new_scratch_path

_COUNTED_COLUMNS = ("tripduration", "starttime")

# The watermark starts at the Unix epoch, so earlier events would be dropped as late. To avoid this,
# event time for the daily windows is shifted forward by the days between year 0 and 1970.
_CLOCK_OFFSET_SECONDS = 719_528 * times.DAY


def average_duration_table(path: str) -> Table:
    """Return the output table definition for :func:`start_average_duration`."""
    columns = "window_start timestamp_ntz, trips bigint, average_duration double"
    return Table(path, columns, ("window_start",), "window_start")


def _stream_trips(
    spark: SparkSession, source: str, options: StreamOptions
) -> DataFrame:
    """Stream trips from a table or Parquet directory, falling back to JSON messages."""
    if not kafka.parse_address(source):
        if is_table(source) or is_table(
            filesystem.first_data_entry(spark, source) or ""
        ):
            schema = schemas.select_fields(schemas.BIKE_TRIPS, *_COUNTED_COLUMNS)
            return stream_table(spark, source, schema, options)
    return valid_trip_lines(stream_trip_lines(spark, source, options), "tripduration")


def start_daily_trip_counts(
    spark: SparkSession, source: str, destination: str, options: StreamOptions
) -> StreamingQuery:
    """Publish each day's trip count once, after a trip from a later day closes its window.

    The source is a trips table, or a topic or directory of replayed JSON messages. Trips must arrive
    in start time order: late trips for a closed day are dropped with a warning.
    """
    event_time = F.timestamp_seconds(
        times.epoch_seconds(F.col("starttime")) + _CLOCK_OFFSET_SECONDS
    )
    daily_counts = (
        rules.timed_trips(_stream_trips(spark, source, options))
        .withColumn("event_time", event_time)
        .withWatermark("event_time", "0 seconds")
        .groupBy(
            F.window("event_time", "24 hours"), F.to_date("starttime").alias("day")
        )
        .agg(rules.trip_count())
        .withColumn("trip_date", times.day_text(F.col("day")))
        .select(
            messages.day_metric_json(F.col("trip_date"), F.col("trips")).alias(
                "message"
            )
        )
    )
    query = runtime.start(
        daily_counts,
        lambda batch: publish(batch.rows, destination, batch.commit),
        options,
    )
    return runtime.attach_late_row_listener(spark, query)


def start_average_duration(
    spark: SparkSession, source: str, output_path: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert the average duration per ten-minute window from a topic or directory of JSON trips.

    There is no watermark, so late messages always count and state grows by one row per window.
    """
    lines = stream_trip_lines(spark, source, options)
    trips = valid_trip_lines(lines, "tripduration")
    averages = (
        rules.with_window(trips, "starttime", rules.DURATION_WINDOW)
        .groupBy("window_start")
        .agg(rules.trip_count(), rules.average_duration())
    )
    return runtime.start_upsert_stream(
        averages, average_duration_table(output_path), options
    )


def stream_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trips and return each closed day's count, parsed from the published messages."""
    replay = Replay(bike_trips(spark, data_dir).select(*_COUNTED_COLUMNS), "starttime")
    topic = new_scratch_path(spark, "topic")
    replay.feed(start_daily_trip_counts(spark, replay.source, topic, replay.options))
    fields = F.from_json("message", "array<string>")
    return read_published(spark, topic).select(
        fields[0].alias("trip_date"), fields[1].cast("bigint").alias("trips"), "message"
    )


def stream_replayed_average_duration(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Replay the last week's trips through a topic and return ten-minute average durations."""
    scratch_dir = new_scratch_path(spark, "replayed-week")
    topic = f"{scratch_dir}/topic"
    output_path = f"{scratch_dir}/averages"
    run_trip_replay(spark, table_path(data_dir, "bike_trips"), topic, as_of)
    options = StreamOptions(f"{scratch_dir}/checkpoint", drain=True)
    start_average_duration(spark, topic, output_path, options).awaitTermination()
    return average_duration_table(output_path).read(spark)
