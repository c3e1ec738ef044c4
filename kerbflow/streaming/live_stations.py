"""Streaming station counts and rankings from line-delimited trip files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow import rules
from kerbflow.functions import times
from kerbflow.operators.ranking import top_per_group
from kerbflow.operators.sequences import running_sum
from kerbflow.plans.trip_exports import build_ranking_messages
from kerbflow.sinks.tables import Table
from kerbflow.sinks.topics import publish, read_published
from kerbflow.sources.exports import stream_trip_lines, valid_trip_lines
from kerbflow.streaming import runtime
from kerbflow.streaming.history import HistoryTable
from kerbflow.streaming.replay import replay_trip_lines
from kerbflow.streaming.runtime import Batch, StreamOptions
from kerbflow.workspace import materialize, new_scratch_path

# In seconds: the allowed lateness after a window ends, and the interval between ranking updates.
STATION_LATENESS = 2 * times.HOUR
PREVIEW_SECONDS = 10

_WINDOW_COLUMNS = ["window_start", "window_end"]
_MIN_EPOCH_SECONDS = -(2**62)

_PREVIEW_MESSAGE = """
    window_start timestamp_ntz, window_end timestamp_ntz, landed_until timestamp_ntz,
    is_final boolean, stations array<struct<rank int, station string, trips bigint>>
"""

# Fold over a window's ticks (preview intervals). Counts only increase, so each tick's top N comes
# from the previous top N and the top N of the stations updated in that tick.
_TOP_STATIONS_PER_TICK = f"""
    aggregate(ticks, slice(ticks, 1, 0), (done, tick) -> array_append(done, named_struct(
        'landed_until', tick.landed_until,
        'leaders', slice(array_sort(concat(tick.leaders, filter(
            coalesce(try_element_at(done, -1).leaders, array()),
            earlier -> NOT array_contains(tick.leaders.station, earlier.station)
        ))), 1, {rules.TOP_STATIONS})
    )))
"""


def daily_count_table(path: str) -> Table:
    """Return the output table for :func:`start_daily_station_counts`."""
    schema = (
        "trip_date date, station string, trips bigint, last_landed_at timestamp_ntz"
    )
    return Table(path, schema, ("trip_date", "station"), "trip_date")


def ranking_table(path: str) -> Table:
    """Return the output table for :func:`start_busiest_stations`."""
    schema = "window_start timestamp_ntz, rank int, station string, trips bigint"
    return Table(path, schema, ("window_start", "rank"), "window_start")


def _stream_landed_trips(
    spark: SparkSession, source: str, options: StreamOptions
) -> DataFrame:
    lines = stream_trip_lines(spark, source, options)
    return rules.with_station(valid_trip_lines(lines, "start_station_name"))


def start_daily_station_counts(
    spark: SparkSession, source: str, table: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert trip counts per day and station as new files land, with no limit on lateness."""
    counts = (
        _stream_landed_trips(spark, source, options)
        .groupBy(F.to_date("starttime").alias("trip_date"), "station")
        .agg(rules.trip_count(), F.max("landed_at").alias("last_landed_at"))
    )
    return runtime.start_upsert_stream(counts, daily_count_table(table), options)


def _window_deadline(lateness_seconds: int) -> Column:
    return F.col("window_end") + times.seconds(lateness_seconds)


def _filter_on_time_trips(trips: DataFrame, lateness_seconds: int) -> DataFrame:
    windowed = rules.with_window(trips, "starttime", rules.STATION_WINDOW)
    on_time_trips = windowed.filter(
        F.col("landed_at") < _window_deadline(lateness_seconds)
    )
    return on_time_trips.select(
        *_WINDOW_COLUMNS, "station", F.lit(1).alias("trips"), "landed_at"
    )


def _open_count_history(spark: SparkSession, options: StreamOptions) -> HistoryTable:
    schema = """
        window_start timestamp_ntz, window_end timestamp_ntz, station string, trips bigint,
        landed_at timestamp_ntz
    """
    aggregations = {"trips": "sum", "landed_at": "max"}
    return HistoryTable(
        spark, options, schema, (*_WINDOW_COLUMNS, "station"), aggregations
    )


def _aggregate_counts(counts: DataFrame, *further: Column) -> DataFrame:
    agg_exprs = F.sum("trips").alias("trips"), F.max("landed_at").alias("landed_at")
    return counts.groupBy(*_WINDOW_COLUMNS, "station", *further).agg(*agg_exprs)


def _rank_top_stations(counts: DataFrame) -> DataFrame:
    totals = _aggregate_counts(counts.repartition(*_WINDOW_COLUMNS))
    return top_per_group(
        totals, _WINDOW_COLUMNS, rules.station_ranking_order(), rules.TOP_STATIONS
    )


def start_busiest_stations(
    spark: SparkSession,
    source: str,
    table: str,
    destination: str,
    options: StreamOptions,
    lateness_seconds: int = STATION_LATENESS,
) -> StreamingQuery:
    """Upsert the ten busiest stations per two-hour window and publish each updated ranking.

    For each window, the message with the highest ``revision`` holds the current ranking.
    """
    history = _open_count_history(spark, options)
    writer = runtime.open_table_writer(spark, ranking_table(table))

    def process_batch(batch: Batch) -> None:
        counts = history.extend(batch, _aggregate_counts(batch.rows), _WINDOW_COLUMNS)
        rankings = materialize(_rank_top_stations(counts)).withColumn(
            "revision", F.lit(batch.number)
        )
        writer.write(rankings, batch.commit)
        publish(build_ranking_messages(rankings, "revision"), destination, batch.commit)

    trips = _filter_on_time_trips(
        _stream_landed_trips(spark, source, options), lateness_seconds
    )
    return runtime.start(trips, process_batch, options, every_seconds=PREVIEW_SECONDS)


def _rank_top_stations_per_tick(counts: DataFrame) -> DataFrame:
    """Return each window's ranking after every ``tick``; null ticks hold the prior counts."""
    running_counts = counts.repartition(*_WINDOW_COLUMNS).transform(
        _aggregate_counts, F.col("tick")
    )
    running_counts = running_counts.withColumn(
        "trips", running_sum("trips", [*_WINDOW_COLUMNS, "station"], "tick")
    )
    sorted_stations = F.array_sort(
        F.collect_list(F.struct((-F.col("trips")).alias("fewer"), "station"))
    )
    top_per_tick = running_counts.groupBy(*_WINDOW_COLUMNS, "tick").agg(
        F.max(F.when(F.col("tick").isNotNull(), F.col("landed_at"))).alias(
            "landed_until"
        ),
        F.slice(sorted_stations, 1, rules.TOP_STATIONS).alias("leaders"),
    )
    return (
        top_per_tick.groupBy(*_WINDOW_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("landed_until", "leaders"))).alias(
                "ticks"
            )
        )
        .select(*_WINDOW_COLUMNS, F.inline(F.expr(_TOP_STATIONS_PER_TICK)))
        .filter("landed_until IS NOT NULL")
        .selectExpr(
            *_WINDOW_COLUMNS, "landed_until", "posexplode(leaders) AS (place, leader)"
        )
        .selectExpr(
            *_WINDOW_COLUMNS,
            "landed_until",
            "place + 1 AS rank",
            "leader.station",
            "-leader.fewer AS trips",
        )
    )


def _get_latest_landing_time(counts: DataFrame) -> int:
    """Return the latest ``landed_at`` in epoch seconds, or ``_MIN_EPOCH_SECONDS`` if empty."""
    latest = counts.agg(F.floor(times.epoch_seconds(F.max("landed_at")))).first()[0]
    return _MIN_EPOCH_SECONDS if latest is None else int(latest)


def start_station_previews(
    spark: SparkSession,
    source: str,
    destination: str,
    options: StreamOptions,
    lateness_seconds: int = STATION_LATENESS,
) -> StreamingQuery:
    """Publish an open window's ten busiest stations for each ten-second interval with new trips.

    A preview covers all of a window's trips that landed by ``landed_until``. Processing a backlog
    produces the same previews as a live run. Once a line lands after a window's deadline, the
    ranking is published with ``is_final`` set, and republished if a delayed file changes it.
    """
    history, deadline = _open_count_history(spark, options), _window_deadline(
        lateness_seconds
    )
    tick = times.window_start(F.col("landed_at"), PREVIEW_SECONDS).alias("tick")
    watermark = None

    def is_open_at(epoch_seconds: int) -> Column:
        return times.epoch_seconds(deadline) > epoch_seconds

    def count_closed_windows(epoch_seconds: int) -> int:
        return (epoch_seconds - lateness_seconds) // rules.STATION_WINDOW

    def process_batch(batch: Batch) -> None:
        nonlocal watermark
        previous_watermark = (
            _get_latest_landing_time(history.before(batch))
            if watermark is None
            else watermark
        )
        counts = history.extend(
            batch, _aggregate_counts(batch.rows, tick), _WINDOW_COLUMNS
        )
        watermark = max(
            previous_watermark, _get_latest_landing_time(counts.filter("is_new"))
        )
        previews = _rank_top_stations_per_tick(
            counts.filter(is_open_at(previous_watermark))
        )

        if count_closed_windows(watermark) > count_closed_windows(previous_watermark):
            unchanged_counts = history.before(batch).join(
                counts.filter("is_new"), _WINDOW_COLUMNS, "left_anti"
            )
            previously_open_counts = unchanged_counts.filter(
                is_open_at(previous_watermark)
            )
            counts = counts.unionByName(
                previously_open_counts, allowMissingColumns=True
            )
        final_rankings = _rank_top_stations(
            counts.filter(~is_open_at(watermark))
        ).withColumn("landed_until", deadline)
        rankings = previews.withColumn("is_final", F.lit(False)).union(
            final_rankings.select(*previews.columns, F.lit(True))
        )
        publish(
            build_ranking_messages(rankings, "landed_until", "is_final"),
            destination,
            batch.commit,
        )

    trips = _filter_on_time_trips(
        _stream_landed_trips(spark, source, options), lateness_seconds
    )
    return runtime.start(trips, process_batch, options, every_seconds=PREVIEW_SECONDS)


def read_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the previews published to a folder, with one row per ranked station."""
    decoded = F.from_json("message", _PREVIEW_MESSAGE).alias("preview")
    previews = read_published(spark, folder).select(decoded)
    return (
        previews.select("preview.*").select("*", F.inline("stations")).drop("stations")
    )


def merge_daily_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay exported lines in arrival order and return trip counts per day and station."""
    replay = replay_trip_lines(spark, data_dir)
    table = new_scratch_path(spark, "station-days")
    replay.feed(start_daily_station_counts(spark, replay.source, table, replay.options))
    return daily_count_table(table).read(spark)


def stream_busiest_stations_2h(
    spark: SparkSession, data_dir: str, lateness_seconds: int = STATION_LATENESS
) -> DataFrame:
    """Return the final station ranking per two-hour window, excluding too-late lines."""
    replay = replay_trip_lines(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "rankings")
    table = f"{scratch_dir}/table"
    topic = f"{scratch_dir}/topic"
    replay.feed(
        start_busiest_stations(
            spark, replay.source, table, topic, replay.options, lateness_seconds
        )
    )
    return ranking_table(table).read(spark)


def stream_early_station_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all previews published for open windows and each closed window's final ranking."""
    replay = replay_trip_lines(spark, data_dir)
    topic = new_scratch_path(spark, "topic")
    replay.feed(start_station_previews(spark, replay.source, topic, replay.options))
    return read_previews(spark, topic)
