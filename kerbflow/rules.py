"""Business rules shared by batch and streaming jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    HOUR,
    MINUTE,
    in_shifted_week,
    seconds,
    today,
    window_start,
)

# Both bike tables are historical. They are shifted forward by these years to simulate current data.
CITY_SHIFT_YEARS = 6
TOWN_SHIFT_YEARS = 1

# Named queries report on the week before this date. Jobs default to today instead.
REPORT_DATE = datetime(2022, 3, 4)

# Window lengths and allowed lateness, in seconds.
REVENUE_WINDOW = 5 * MINUTE
REVENUE_LATENESS = 5 * MINUTE
DURATION_WINDOW = 10 * MINUTE
STATION_WINDOW = 2 * HOUR

TOP_STATIONS = 10


def timed_trips(trips: DataFrame) -> DataFrame:
    """Drop trips missing a start time or duration, which are blank or malformed records."""
    return trips.filter(
        F.col("starttime").isNotNull() & F.col("tripduration").isNotNull()
    )


def last_week(trips: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Filter to city trips whose shifted start is in the seven days before ``as_of`` (or today)."""
    return trips.filter(
        in_shifted_week(F.col("starttime"), as_of or today(), CITY_SHIFT_YEARS)
    )


def with_station(trips: DataFrame) -> DataFrame:
    """Filter to trips with a non-null start station name and add that name as ``station``.

    Rankings identify stations by exact name, and the empty string is a valid name.
    """
    station_name = F.col("start_station_name")
    return trips.filter(station_name.isNotNull()).withColumn("station", station_name)


def start_position() -> tuple[Column, Column]:
    """Return a trip's start latitude and longitude columns."""
    return F.col("start_station_latitude"), F.col("start_station_longitude")


def end_position() -> tuple[Column, Column]:
    """Return a trip's end latitude and longitude columns."""
    return F.col("end_station_latitude"), F.col("end_station_longitude")


def trip_count() -> Column:
    """Count rows as ``trips``. Duplicates are included because trips have no ID."""
    return F.count("*").alias("trips")


def average_duration() -> Column:
    """Average the non-null durations, in seconds, as ``average_duration``."""
    return F.avg("tripduration").alias("average_duration")


def station_ranking_order() -> list[Column]:
    """Return the sort order for all station rankings: ``trips`` descending, then ``station``."""
    return [F.desc("trips"), F.asc("station")]


def with_window(df: DataFrame, time: str, length_seconds: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling window for ``time``."""
    with_start = df.withColumn(
        "window_start", window_start(F.col(time), length_seconds)
    )
    return with_start.withColumn(
        "window_end", F.col("window_start") + seconds(length_seconds)
    )


def with_revenue_window(messages: DataFrame) -> DataFrame:
    """Add each taxi message's revenue window, the window's ``deadline`` and a ``too_late`` flag.

    Lateness is based on publish time rather than processing time, which keeps results independent
    of batch sizes, backlogs and restarts.
    """
    return (
        with_window(messages, "ts", REVENUE_WINDOW)
        .withColumn("deadline", F.col("window_end") + seconds(REVENUE_LATENESS))
        .withColumn("too_late", F.col("publish_time") >= F.col("deadline"))
    )


def message_count() -> Column:
    """Count taxi messages as ``messages``."""
    return F.count("*").alias("messages")


def revenue() -> Column:
    """Sum the meter increments as ``value``, without rounding."""
    return F.sum("meter_increment").alias("value")
