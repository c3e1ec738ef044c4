"""Archive trips in publish order from a topic with mixed message types."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from kerbflow import rules, schemas
from kerbflow.functions import times
from kerbflow.operators.lookup import LookupTable
from kerbflow.plans.last_week import run_daily_trip_counts, run_trip_replay
from kerbflow.sinks.tables import Table
from kerbflow.sinks.topics import CONSOLE, SEGMENT_COLUMNS, publish, stream_published
from kerbflow.sources.exports import decode_trip_lines
from kerbflow.sources.status import IS_OK
from kerbflow.sources.warehouse import table_path
from kerbflow.streaming import runtime
from kerbflow.streaming.history import ProgressTracker
from kerbflow.streaming.runtime import Batch, StreamOptions
from kerbflow.workspace import materialize_with_metrics, new_scratch_path

# JSON cannot represent non-finite numbers, so they are published as these strings.
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def archive_table(path: str) -> Table:
    """Return the output table definition for :func:`start_trip_archive`."""
    columns = f"arrival_no bigint, shifted_start timestamp_ntz, {schemas.to_ddl(schemas.TRIP_MESSAGE)}"
    return Table(path, columns, time="shifted_start")


def quarantined_message_table(path: str) -> Table:
    """Return the table of messages rejected by :func:`start_trip_archive`, with their file or topic."""
    return Table(path, "origin string, status string, message string")


def _decode_trip_messages(messages: DataFrame) -> DataFrame:
    lines = messages.withColumn("line", F.col("message"))
    decoded = decode_trip_lines(lines, *schemas.TRIP_MESSAGE.names).drop("line")
    coordinates = {}
    for name in (
        field.name for field in schemas.TRIP_MESSAGE if field.dataType == DoubleType()
    ):
        raw_value = F.get_json_object("message", f"$.{name}")
        coordinates[name] = F.coalesce(
            name, F.when(raw_value.isin(*_NOT_FINITE), raw_value).cast("double")
        )
    return decoded.withColumns(coordinates)


def add_arrival_number(messages: DataFrame, earlier: int) -> DataFrame:
    """Add ``arrival_no`` to materialized messages in topic order, starting at ``earlier + 1``.

    Rows are numbered per partition to avoid shuffling them. The window input is one row per segment.
    """
    indexed = messages.withColumn("in_task", F.monotonically_increasing_id())
    segments = indexed.groupBy(*SEGMENT_COLUMNS).agg(
        F.max("in_task").alias("last"), F.count("*").alias("size")
    )
    offset = (
        F.sum("size").over(Window.orderBy(*SEGMENT_COLUMNS)) + earlier - F.col("last")
    )
    with_offsets = LookupTable(
        segments.select(*SEGMENT_COLUMNS, offset.alias("shift")), SEGMENT_COLUMNS
    ).join(indexed)
    return with_offsets.selectExpr(
        "* EXCEPT (in_task, shift)", "in_task + shift AS arrival_no"
    )


def start_trip_archive(
    spark: SparkSession,
    source: str,
    archive_path: str,
    quarantine_path: str,
    options: StreamOptions,
    print_trips: bool = False,
) -> StreamingQuery:
    """Append a topic's trips to a typed table, numbered in publish order, and quarantine the rest.

    A trip is a JSON object with a valid start time. ``arrival_no`` starts at 1 and has no gaps
    across batches and restarts. ``print_trips`` also prints every trip in that order.
    """
    progress = ProgressTracker(spark, options.checkpoint)
    archive_writer = runtime.open_table_writer(spark, archive_table(archive_path))
    quarantine_writer = runtime.open_table_writer(
        spark, quarantined_message_table(quarantine_path)
    )
    shifted_start = times.shift_years(F.col("starttime"), rules.CITY_SHIFT_YEARS)
    is_trip = F.expr(IS_OK)

    def write_batch(batch: Batch) -> None:
        batch_df, counts = materialize_with_metrics(
            batch.rows, trips=F.count_if(is_trip), others=F.count_if(~is_trip)
        )
        last_arrival_no = progress.before(batch) or 0
        progress.advance(batch, last_arrival_no + counts["trips"])
        if counts["others"]:
            quarantine_writer.write(batch_df.filter(~is_trip), batch.commit)
        if counts["trips"]:
            trips = add_arrival_number(batch_df.filter(is_trip), last_arrival_no)
            archive_writer.write(
                trips.withColumn("shifted_start", shifted_start), batch.commit
            )
            if print_trips:
                publish(trips.orderBy("arrival_no"), CONSOLE)

    decoded = _decode_trip_messages(stream_published(spark, source, options))
    pruned = decoded.withColumn(
        "message", F.when(~is_trip | print_trips, F.col("message"))
    )
    return runtime.start(pruned, write_batch, options)


def stream_archive_trip_topic(
    spark: SparkSession, data_dir: str, as_of: datetime = rules.REPORT_DATE
) -> DataFrame:
    """Publish the last week's trips and daily counts to one topic, then archive and return the trips."""
    source = table_path(data_dir, "bike_trips")
    scratch_dir = new_scratch_path(spark, "trip-archive")
    topic = f"{scratch_dir}/topic"
    archive_path = f"{scratch_dir}/trips"
    run_trip_replay(spark, source, topic, as_of)
    run_daily_trip_counts(spark, source, topic, as_of)
    options = StreamOptions(f"{scratch_dir}/checkpoint", drain=True)
    start_trip_archive(
        spark, topic, archive_path, f"{scratch_dir}/others", options
    ).awaitTermination()
    return archive_table(archive_path).read(spark)
