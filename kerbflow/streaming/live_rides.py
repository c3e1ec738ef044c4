"""Deduplication, sessionization and pickup-to-dropoff matching for the taxi stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow import rules
from kerbflow.functions import times
from kerbflow.operators.sequences import with_next_event
from kerbflow.sinks.tables import Table
from kerbflow.sources import rides
from kerbflow.streaming import runtime
from kerbflow.streaming.history import HistoryTable
from kerbflow.streaming.replay import replay_rides
from kerbflow.streaming.runtime import Batch, StreamOptions
from kerbflow.workspace import materialize_with_metrics, new_scratch_path

# All in seconds: the deduplication horizon, allowed lateness for ride messages, maximum inactivity
# gap within a session, and maximum ride duration.
DEDUP_HORIZON = 24 * times.HOUR
RIDE_LATENESS = 10 * times.MINUTE
SESSION_GAP = 5 * times.MINUTE
MAX_RIDE_DURATION = 2 * times.HOUR


class _SessionTable(Table):
    """Aggregates per ride and ``SESSION_GAP``-wide time slot, so no slot spans two sessions."""

    def current_rows_sql(self) -> str:
        ride_window = "OVER (PARTITION BY ride_id ORDER BY slot)"
        is_new_session = (
            f"first_ts > lag(last_ts) {ride_window} + INTERVAL {SESSION_GAP} SECONDS"
        )
        return f"""
            WITH marked AS (SELECT *, {is_new_session} AS after_gap FROM ({super().current_rows_sql()})),
            numbered AS (SELECT *, count_if(after_gap) {ride_window} AS session FROM marked)
            SELECT ride_id, min(first_ts) AS first_ts, max(last_ts) AS last_ts,
                   sum(messages) AS messages, sum(value) AS value
            FROM numbered GROUP BY ride_id, session
        """


def unique_message_table(path: str) -> Table:
    """Return the output table for :func:`start_deduplication`, usable as any taxi job's source."""
    schema = """
        ts timestamp_ntz, payload string, meter_increment double, message_id bigint,
        publish_time timestamp_ntz, digest binary
    """
    return Table(path, schema, time="ts", period="hour")


def session_table(path: str) -> Table:
    """Return the output table for :func:`start_ride_sessions`; reads merge slots into sessions."""
    schema = """
        ride_id string, slot timestamp_ntz, first_ts timestamp_ntz, last_ts timestamp_ntz,
        messages bigint, value double
    """
    aggregations = {
        "first_ts": "min",
        "last_ts": "max",
        "messages": "sum",
        "value": "sum",
    }
    return _SessionTable(path, schema, ("ride_id", "slot"), "slot", aggregations)


def match_table(path: str) -> Table:
    """Return the output table for :func:`start_ride_matching`."""
    schema = "ride_id string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, fare double"
    return Table(path, schema, ("ride_id", "pickup_time"), "pickup_time")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest published message per event time and payload, and add its ``digest``.

    Map-side aggregation removes duplicates within each task, so retry storms are not shuffled.
    """
    deduplicated = messages.groupBy("ts", "payload", "meter_increment").agg(
        F.min_by("message_id", "publish_time").alias("message_id"),
        F.min("publish_time").alias("publish_time"),
    )
    return deduplicated.withColumn("digest", rides.message_digest())


def start_deduplication(
    spark: SparkSession,
    source: str,
    table: str,
    options: StreamOptions,
    horizon_seconds: int = DEDUP_HORIZON,
) -> StreamingQuery:
    """Deduplicate messages by event time and payload, appending each on first occurrence.

    Messages that arrive ``horizon_seconds`` or more after their event time are dropped. The output
    table is the only state: each batch looks up its SHA-256 digests in the affected hourly
    partitions.
    """
    reports = rides.valid_reports(rides.stream_ride_messages(spark, source, options))
    on_time_reports = reports.filter(
        F.col("publish_time") < F.col("ts") + times.seconds(horizon_seconds)
    )
    output_table = unique_message_table(table)
    writer = runtime.open_table_writer(spark, output_table)
    partition_hour = output_table.partition_of(F.col("ts"))

    def process_batch(batch: Batch) -> None:
        deduplicated, metrics = materialize_with_metrics(
            deduplicate_messages(batch.rows), hours=F.collect_set(partition_hour)
        )
        stored_digests = output_table.history(
            deduplicated.sparkSession, metrics["hours"]
        ).select("digest")
        # Semi-join first so a small batch can be broadcast and only matching digests are returned.
        duplicate_digests = stored_digests.join(
            deduplicated.select("digest"), "digest", "left_semi"
        )
        new_messages = deduplicated.join(duplicate_digests, "digest", "left_anti")
        writer.write(
            new_messages.withColumn("hour", partition_hour).hint("rebalance", "hour"),
            batch.commit,
        )

    # Use a longer trigger interval because late messages make a batch scan many hourly partitions.
    return runtime.start(
        on_time_reports, process_batch, options, every_seconds=times.MINUTE
    )


def is_on_time_ride_report() -> Column:
    """Return a predicate for reports that have a ride ID and are within the allowed lateness."""
    is_on_time = F.col("publish_time") < F.col("ts") + times.seconds(RIDE_LATENESS)
    return is_on_time & F.col("ride_id").isNotNull()


def start_ride_sessions(
    spark: SparkSession, source: str, table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain a table of sessions per ride, split on inactivity gaps."""
    messages = rides.stream_ride_messages(spark, source, options)
    reports = rides.valid_reports(messages, "ride_id").filter(is_on_time_ride_report())

    def aggregate_by_slot(batch_df: DataFrame) -> DataFrame:
        slot = times.window_start(F.col("ts"), SESSION_GAP).alias("slot")
        time_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        return batch_df.groupBy("ride_id", slot).agg(
            *time_bounds, rules.message_count(), rules.revenue()
        )

    input_df = reports.select("ride_id", "ts", "meter_increment")
    return runtime.start_incremental_aggregation(
        input_df, aggregate_by_slot, session_table(table), options
    )


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read all sessions from a table, including open sessions."""
    return session_table(table).read(spark)


def _aggregate_by_ride_and_timestamp(events: DataFrame) -> DataFrame:
    value_cols = [name for name in events.columns if name not in ("ride_id", "ts")]
    return events.groupBy("ride_id", "ts").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def find_changed_matches(events: DataFrame, longest_ride_seconds: int) -> DataFrame:
    """Match each pickup to its ride's next dropoff, keeping rows where either event ``is_new``."""
    dropoff_fields = F.struct("reading", "is_new")
    matched = with_next_event(
        _aggregate_by_ride_and_timestamp(events),
        ["ride_id"],
        "ts",
        F.col("is_dropoff"),
        dropoff_fields,
        longest_ride_seconds,
    )
    return matched.filter(
        "is_pickup AND (is_new OR next_event.value.is_new)"
    ).selectExpr(
        "ride_id",
        "ts AS pickup_time",
        "next_event.time AS dropoff_time",
        "next_event.value.reading AS fare",
    )


def start_ride_matching(
    spark: SparkSession,
    source: str,
    table: str,
    options: StreamOptions,
    longest_ride_seconds: int = MAX_RIDE_DURATION,
) -> StreamingQuery:
    """Upsert pickups into a table, adding the ride's next dropoff and fare once available.

    A stream-stream join would pair every pickup from a stuck meter with all of its dropoffs.
    Instead, each batch loads earlier pickups and dropoffs for its own rides and uses an as-of join.
    """
    messages = rides.stream_ride_messages(spark, source, options)
    reports = rides.filter_reports_by_ride_status(
        messages, ["pickup", "dropoff"], "ride_id", "meter_reading"
    )
    is_dropoff = F.col("ride_status") == "dropoff"
    events = reports.filter(is_on_time_ride_report()).select(
        "ride_id",
        "ts",
        (~is_dropoff).alias("is_pickup"),
        is_dropoff.alias("is_dropoff"),
        F.when(is_dropoff, F.col("meter_reading")).alias("reading"),
    )
    schema = """
        ride_id string, ts timestamp_ntz, is_pickup boolean, is_dropoff boolean, reading double
    """
    aggregations = dict.fromkeys(("is_pickup", "is_dropoff", "reading"), "max")
    history = HistoryTable(spark, options, schema, ("ts", "ride_id"), aggregations)
    writer = runtime.open_table_writer(spark, match_table(table))

    def process_batch(batch: Batch) -> None:
        candidate_events = history.extend(
            batch,
            _aggregate_by_ride_and_timestamp(batch.rows),
            ["ride_id"],
            longest_ride_seconds,
        )
        writer.write(
            find_changed_matches(candidate_events, longest_ride_seconds), batch.commit
        )

    return runtime.start(events, process_batch, options)


def stream_dedup_ride_messages(
    spark: SparkSession, data_dir: str, horizon_seconds: int = DEDUP_HORIZON
) -> DataFrame:
    """Return taxi messages with duplicate deliveries and retries removed."""
    replay = replay_rides(spark, data_dir)
    table = new_scratch_path(spark, "messages")
    replay.feed(
        start_deduplication(
            spark, replay.source, table, replay.options, horizon_seconds
        )
    )
    return unique_message_table(table).read(spark).drop("publish_time", "digest")


def stream_ride_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's sessions and their revenue, including open sessions."""
    replay = replay_rides(spark, data_dir)
    table = new_scratch_path(spark, "sessions")
    replay.feed(start_ride_sessions(spark, replay.source, table, replay.options))
    return read_sessions(spark, table)


def stream_pickup_dropoff_match(
    spark: SparkSession, data_dir: str, longest_ride_seconds: int = MAX_RIDE_DURATION
) -> DataFrame:
    """Return every pickup with its dropoff time and fare, both null for unmatched pickups."""
    replay = replay_rides(spark, data_dir)
    table = new_scratch_path(spark, "rides")
    query = start_ride_matching(
        spark, replay.source, table, replay.options, longest_ride_seconds
    )
    replay.feed(query)
    return match_table(table).read(spark)
