"""Detect rides that cross borough boundaries from out-of-order messages.

A message is used only if it arrives within ten minutes of its event time. The *watermark* therefore
trails the latest publish time by ten minutes plus ``disorder_seconds``, and each ride's sequence of
points is final up to it. Each batch stores its points and appends the crossings between the
previous watermark and the new one.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions import times
from kerbflow.operators.polygons import UNKNOWN, PolygonIndex
from kerbflow.operators.sequences import with_previous
from kerbflow.sinks.tables import Table
from kerbflow.sources import rides
from kerbflow.sources.boundaries import read_boundaries
from kerbflow.sources.warehouse import table_path
from kerbflow.streaming import runtime
from kerbflow.streaming.history import ProgressTracker
from kerbflow.streaming.live_rides import RIDE_LATENESS, is_on_time_ride_report
from kerbflow.streaming.replay import replay_rides
from kerbflow.streaming.runtime import Batch, StreamOptions
from kerbflow.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Maximum time between two consecutive points of a ride for them to count as a crossing.
MAX_GAP_SECONDS = 30 * times.MINUTE

_POINT_COLUMNS = ("ts", "message_id", "borough")

# Above this many partitions, listing the whole table is cheaper than checking each partition.
_MAX_HOUR_PARTITIONS = 168


def crossing_table(path: str) -> Table:
    """Return the output table definition for :func:`start_borough_crossings`."""
    columns = """
        message_id bigint, ride_id string, from_borough string, to_borough string,
        left_at timestamp_ntz, entered_at timestamp_ntz
    """
    return Table(path, columns, time="entered_at")


def _point_table(checkpoint: str) -> Table:
    columns = "ride_id string, ts timestamp_ntz, message_id bigint, borough string"
    return Table(f"{checkpoint}/history", columns, time="ts", period="hour")


def find_crossings(points: DataFrame, gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Find pairs of consecutive ride points in different boroughs, at most ``gap_seconds`` apart.

    Points are deduplicated, then sorted by ``ts`` and ``message_id`` in hourly buckets.
    """
    order_by = [F.col("ts"), F.col("message_id")]
    hour = times.window_start(F.col("ts"), times.HOUR)
    pairs = with_previous(
        points.distinct(), ["ride_id"], order_by, hour, F.struct(*_POINT_COLUMNS)
    )
    within_gap = F.col("ts") <= F.col("previous.ts") + times.seconds(gap_seconds)
    return pairs.filter(
        within_gap & (F.col("borough") != F.col("previous.borough"))
    ).selectExpr(
        "message_id",
        "ride_id",
        "previous.borough AS from_borough",
        "borough AS to_borough",
        "previous.ts AS left_at",
        "ts AS entered_at",
    )


def _epoch_to_datetime(epoch_seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def _epoch_to_timestamp(epoch_seconds: int) -> Column:
    return times.time_literal(_epoch_to_datetime(0)) + times.seconds(epoch_seconds)


def _list_hour_partitions(start: int | None, end: int) -> list[str] | None:
    """Return the hourly partitions covering a range of epoch seconds, or None to read them all."""
    if start is None or end - start > _MAX_HOUR_PARTITIONS * times.HOUR:
        return None
    hours = range(start // times.HOUR, end // times.HOUR + 1)
    return [
        _epoch_to_datetime(hour * times.HOUR).isoformat(timespec="hours")
        for hour in hours
    ]


def _find_crossings_after(
    points: DataFrame, watermark: int | None, gap_seconds: int
) -> DataFrame:
    """Find crossings whose ``entered_at`` is after ``watermark``.

    Of the points at or before the watermark, only the latest one per ride is needed.
    """
    if watermark is None:
        return find_crossings(points, gap_seconds)
    lookback_df = points.filter(
        F.col("ts").between(
            _epoch_to_timestamp(watermark - gap_seconds), _epoch_to_timestamp(watermark)
        )
    )
    last_points = lookback_df.groupBy("ride_id").agg(
        F.max(F.struct(*_POINT_COLUMNS)).alias("point")
    )
    new_points = points.filter(F.col("ts") > _epoch_to_timestamp(watermark))
    return find_crossings(
        new_points.unionByName(last_points.select("ride_id", "point.*")), gap_seconds
    )


def start_borough_crossings(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    table: str,
    options: StreamOptions,
    gap_seconds: int = MAX_GAP_SECONDS,
) -> StreamingQuery:
    """Start a stream that appends each borough crossing once the watermark has reached it.

    Positions outside all boroughs are skipped. If the source lags by more than
    ``disorder_seconds``, points behind the watermark do not change crossings already written. These
    late points are still stored, and their count is logged as a warning.
    """
    messages = rides.stream_ride_messages(spark, source, options)
    boroughs = PolygonIndex(read_boundaries(spark, boundary_file))
    reports = boroughs.locate(rides.decode_reports(messages, "ride_id"), "borough")
    is_valid_point = is_on_time_ride_report() & (F.col("borough") != UNKNOWN)
    max_publish_time = (
        F.floor(times.epoch_seconds(F.max("publish_time")))
        .cast("bigint")
        .alias("clock")
    )
    point_table = _point_table(options.checkpoint)
    progress = ProgressTracker(spark, options.checkpoint)
    point_writer = runtime.open_table_writer(spark, point_table)
    crossing_writer = runtime.open_table_writer(spark, crossing_table(table))

    def process_batch(batch: Batch) -> None:
        watermark = progress.before(batch)
        observation = Observation()
        is_late = (
            F.lit(False)
            if watermark is None
            else F.col("ts") <= _epoch_to_timestamp(watermark)
        )
        late_count = F.count_if(is_valid_point & is_late).alias("lagging")
        observed_df = batch.rows.observe(observation, max_publish_time, late_count)
        point_writer.write(observed_df.filter(is_valid_point), batch.commit)
        metrics = observation.get
        if metrics["lagging"]:
            log.warning(
                "Batch %d had %d points in settled spans",
                batch.number,
                metrics["lagging"],
            )
        if metrics["clock"] is None:
            return
        new_watermark = progress.advance(
            batch, metrics["clock"] - options.disorder_seconds - RIDE_LATENESS
        )
        if new_watermark != watermark:
            partitions = _list_hour_partitions(
                None if watermark is None else watermark - gap_seconds, new_watermark
            )
            points = point_table.history(batch.rows.sparkSession, partitions).filter(
                F.col("ts") <= _epoch_to_timestamp(new_watermark)
            )
            crossing_writer.write(
                _find_crossings_after(points, watermark, gap_seconds), batch.commit
            )

    # Every batch rereads ``gap_seconds`` of history, so use a longer trigger interval.
    input_df = reports.select("ride_id", *_POINT_COLUMNS, "publish_time")
    return runtime.start(input_df, process_batch, options, every_seconds=times.MINUTE)


def read_crossings(
    spark: SparkSession, table: str, checkpoint: str, gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Read both finalized and provisional crossings. The stream must be between batches."""
    points = _point_table(checkpoint).read(spark)
    watermark = ProgressTracker(spark, checkpoint).latest()
    provisional_df = _find_crossings_after(points, watermark, gap_seconds)
    return crossing_table(table).read(spark).unionByName(provisional_df)


def stream_borough_crossings(
    spark: SparkSession, data_dir: str, gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Replay the ride messages and return all borough crossings, including unfinished rides."""
    replay = replay_rides(spark, data_dir)
    table = new_scratch_path(spark, "crossings")
    locations = replay.source, table_path(data_dir, "borough_shapes"), table
    replay.feed(start_borough_crossings(spark, *locations, replay.options, gap_seconds))
    return read_crossings(spark, table, replay.options.checkpoint, gap_seconds)
