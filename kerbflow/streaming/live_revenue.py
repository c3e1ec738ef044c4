"""Streaming aggregations of taxi revenue per borough."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow import filesystem, rules
from kerbflow.functions import times
from kerbflow.functions.sketches import distinct_sketch
from kerbflow.operators.polygons import PolygonIndex
from kerbflow.plans.revenue import run_revenue_backfill
from kerbflow.sinks import revenue_table
from kerbflow.sinks.tables import Table
from kerbflow.sources import rides
from kerbflow.sources.boundaries import read_boundaries
from kerbflow.sources.status import IS_OK, OK, sum_counts_by_status
from kerbflow.sources.warehouse import table_path
from kerbflow.streaming import runtime
from kerbflow.streaming.history import HistoryTable
from kerbflow.streaming.replay import replay_rides
from kerbflow.streaming.runtime import Batch, StreamOptions
from kerbflow.workspace import new_scratch_path

log = logging.getLogger(__name__)

SLIDING_WINDOW = 15 * times.MINUTE

# Default time at which maintain_existing_revenue_table pauses its stream for a backfill.
MAINTENANCE_TIME = datetime(2022, 3, 2, 18, 2)

_PANE_KEY = ("window_start", "borough", "pane_start")
_PANE_KEY_COLUMNS = (
    "window_start timestamp_ntz, borough string, pane_start timestamp_ntz"
)


class _ActiveRidesTable(Table):
    def current_rows_sql(self) -> str:
        estimate_expr = "double(hll_sketch_estimate(rides)) AS rides_estimate"
        return f"SELECT * EXCEPT (rides), {estimate_expr} FROM ({super().current_rows_sql()})"


def pane_table(path: str) -> Table:
    """Return the output table for :func:`start_revenue_panes`."""
    schema = f"{_PANE_KEY_COLUMNS}, timing string, value double, running_value double"
    return Table(path, schema, _PANE_KEY, "window_start")


def day_to_date_table(path: str) -> Table:
    """Return the output table for :func:`start_day_to_date_revenue`."""
    schema = """
        revenue_date date, borough string, messages bigint, value double, last_ts timestamp_ntz
    """
    return Table(path, schema, ("revenue_date", "borough"), "revenue_date")


def sliding_table(path: str) -> Table:
    """Return the output table for :func:`start_sliding_revenue`."""
    schema = """
        window_start timestamp_ntz, borough string, window_end timestamp_ntz, messages bigint,
        value double
    """
    key_cols = ("window_start", "borough", "window_end")
    aggregations = {"messages": "sum", "value": "sum"}
    return Table(path, schema, key_cols, "window_start", aggregations)


def active_rides_table(path: str) -> Table:
    """Return the output table for :func:`start_active_rides`; sketches are read as estimates."""
    schema = "window_start timestamp_ntz, borough string, messages bigint, rides binary"
    aggregations = {"messages": "sum", "rides": "hll_union_agg"}
    return _ActiveRidesTable(
        path, schema, ("window_start", "borough"), "window_start", aggregations
    )


def _stream_located_reports(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    options: StreamOptions,
    *fields: str,
) -> DataFrame:
    messages = rides.stream_ride_messages(spark, source, options)
    borough_index = PolygonIndex(read_boundaries(spark, boundary_file))
    return borough_index.locate(rides.valid_reports(messages, *fields), "borough")


def start_borough_revenue(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append revenue increments per borough and five-minute window every five seconds.

    The job is stateless: each batch writes only its own revenue, and lateness is determined per
    message. Rejected and too-late messages are counted in the same aggregation, and the counts
    are logged.
    """
    messages = rides.stream_ride_messages(spark, source, options)
    borough_index = PolygonIndex(read_boundaries(spark, boundary_file))
    reports = rules.with_revenue_window(
        borough_index.locate(rides.decode_reports(messages), "borough")
    )
    status_expr = f"if({IS_OK} AND too_late, 'too_late', status) AS status"
    status_counts = sum_counts_by_status(
        "messages", OK, "too_late", *rides.ERROR_STATUSES
    )
    count_metrics = [count.alias(name) for name, count in status_counts.items()]
    max_publish_time = F.max("publish_time")
    progress_metric = (
        F.floor(times.epoch_seconds(max_publish_time)).cast("bigint").alias("clock")
    )
    writer = revenue_table.IncrementWriter(spark, table)

    def process_batch(batch: Batch) -> None:
        observation = Observation()
        increments = (
            batch.rows.groupBy("status", *revenue_table.KEY)
            .agg(
                rules.message_count(),
                rules.revenue(),
                max_publish_time.alias("publish_time"),
            )
            .observe(observation, *count_metrics, progress_metric)
            .filter(IS_OK)
        )
        writer.append(increments, batch.commit)
        metrics = observation.get
        if (max_publish_epoch := metrics.pop("clock")) is not None:
            writer.note_progress(max_publish_epoch - options.disorder_seconds)
        log.info("Messages of batch %d: %s", batch.number, metrics)

    input_df = reports.selectExpr(
        status_expr, *revenue_table.KEY, "meter_increment", "publish_time"
    )
    return runtime.start(input_df, process_batch, options)


def start_revenue_panes(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Write revenue and its running total per window and borough in five-second arrival panes.

    A pane is 'early' if it starts before its window ends, and 'late' otherwise. A pane that spans
    two batches is rewritten by the second.
    """
    reports = rules.with_revenue_window(
        _stream_located_reports(spark, source, boundary_file, options)
    )
    on_time_reports = reports.filter(~F.col("too_late")).select(
        "window_start",
        "borough",
        times.window_start(F.col("publish_time"), runtime.EARLY_RESULT_SECONDS).alias(
            "pane_start"
        ),
        F.col("meter_increment").alias("value"),
    )
    schema = f"{_PANE_KEY_COLUMNS}, value double"
    history = HistoryTable(spark, options, schema, _PANE_KEY, {"value": "sum"})
    writer = runtime.open_table_writer(spark, pane_table(table))

    def process_batch(batch: Batch) -> None:
        increments = batch.rows.groupBy(*_PANE_KEY).agg(F.sum("value").alias("value"))
        partial_sums = history.extend(batch, increments, ["window_start", "borough"])
        writer.write(_compute_changed_panes(partial_sums), batch.commit)

    return runtime.start(on_time_reports, process_batch, options)


def _compute_changed_panes(parts: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("window_start", "borough").orderBy(
        "pane_start"
    )
    window_end = F.col("window_start") + times.seconds(rules.REVENUE_WINDOW)
    return (
        parts.repartition("window_start", "borough")
        .groupBy(*_PANE_KEY)
        .agg(F.sum("value").alias("value"), F.bool_or("is_new").alias("is_new"))
        .withColumns(
            {
                "timing": F.when(F.col("pane_start") < window_end, "early").otherwise(
                    "late"
                ),
                "running_value": F.sum("value").over(cumulative_window),
                "changed": F.bool_or("is_new").over(cumulative_window),
            }
        )
        .filter("changed")
    )


def start_day_to_date_revenue(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert daily revenue per borough, with no limit on message lateness.

    State is never evicted, so it grows by one row per borough and day.
    """
    daily_totals = (
        _stream_located_reports(spark, source, boundary_file, options)
        .groupBy(F.to_date("ts").alias("revenue_date"), "borough")
        .agg(rules.message_count(), rules.revenue(), F.max("ts").alias("last_ts"))
    )
    return runtime.start_upsert_stream(daily_totals, day_to_date_table(table), options)


def start_sliding_revenue(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Aggregate revenue per borough over 15-minute windows that slide every five minutes.

    A message counts in all three of its windows or none, based on its five-minute window deadline.
    """
    reports = rules.with_revenue_window(
        _stream_located_reports(spark, source, boundary_file, options)
    )
    sliding_window = F.window(
        "ts", f"{SLIDING_WINDOW} seconds", f"{rules.REVENUE_WINDOW} seconds"
    )
    windowed = reports.filter(~F.col("too_late")).select(
        sliding_window.start.alias("window_start"),
        sliding_window.end.alias("window_end"),
        "borough",
        "meter_increment",
    )

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        grouped = batch_df.groupBy("window_start", "window_end", "borough")
        return grouped.agg(rules.message_count(), rules.revenue())

    return runtime.start_incremental_aggregation(
        windowed, aggregate_by_window, sliding_table(table), options
    )


def start_active_rides(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain an approximate distinct ride count per borough and five-minute window.

    Each batch adds one HLL sketch per window and borough, regardless of the number of rides.
    """
    reports = _stream_located_reports(spark, source, boundary_file, options, "ride_id")
    windowed = rules.with_revenue_window(reports.dropna(subset=["ride_id"]))
    on_time_reports = windowed.filter(~F.col("too_late")).select(
        "window_start", "borough", "ride_id"
    )

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        sketch = distinct_sketch(F.col("ride_id")).alias("rides")
        return batch_df.groupBy("window_start", "borough").agg(
            rules.message_count(), sketch
        )

    return runtime.start_incremental_aggregation(
        on_time_reports, aggregate_by_window, active_rides_table(table), options
    )


def _replay_through_job(
    start_job: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str
) -> str:
    """Replay a dataset's messages through a streaming job and return the output table path."""
    replay = replay_rides(spark, data_dir)
    table = new_scratch_path(spark, "revenue")
    boundary_file = table_path(data_dir, "borough_shapes")
    replay.feed(start_job(spark, replay.source, boundary_file, table, replay.options))
    return table


def stream_borough_revenue_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed revenue per borough and five-minute window, excluding too-late messages."""
    table = _replay_through_job(start_borough_revenue, spark, data_dir)
    return revenue_table.read_revenue(spark, table).drop("recovered_value")


def maintain_existing_revenue_table(
    spark: SparkSession, data_dir: str, pause_at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Stream into a four-column table, backfill it, resume the stream and return revenue totals.

    Too-late messages are included only if published before ``pause_at``. The table is registered
    in the catalog only while the jobs run; its data files are retained.
    """
    schema = "borough string, value double, window_start timestamp_ntz, window_end timestamp_ntz"
    table_name = f"revenue_{uuid.uuid4().hex}"
    table_dir = new_scratch_path(spark, "revenue")
    archive_path = table_path(data_dir, "ride_messages")
    locations = table_path(data_dir, "borough_shapes"), f"table:{table_name}"
    replay = replay_rides(spark, data_dir, pause_at)
    filesystem.make_folder(spark, table_dir)
    spark.catalog.createTable(
        table_name, table_dir, "parquet", StructType.fromDDL(schema)
    )
    try:
        replay.feed(
            start_borough_revenue(spark, replay.source, *locations, replay.options)
        )
        run_revenue_backfill(spark, archive_path, *locations, paused_at=pause_at)
        replay.feed(
            start_borough_revenue(spark, replay.source, *locations, replay.options)
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    revenue_df = spark.read.schema(schema).parquet(table_dir)
    totals = revenue_df.groupBy(*revenue_table.KEY).agg(F.sum("value").alias("value"))
    return totals.select(*revenue_df.columns)


def stream_revenue_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute revenue per borough as early and late panes with running totals."""
    return pane_table(_replay_through_job(start_revenue_panes, spark, data_dir)).read(
        spark
    )


def stream_revenue_day_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per borough after replaying the full stream."""
    table = _replay_through_job(start_day_to_date_revenue, spark, data_dir)
    return day_to_date_table(table).read(spark)


def stream_sliding_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per borough over 15-minute windows that slide every five minutes."""
    return sliding_table(
        _replay_through_job(start_sliding_revenue, spark, data_dir)
    ).read(spark)


def stream_active_rides_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of active rides per borough and five-minute window."""
    return active_rides_table(
        _replay_through_job(start_active_rides, spark, data_dir)
    ).read(spark)
