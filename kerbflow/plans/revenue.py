"""Batch taxi revenue computed from the message archive, including late data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import rules, schemas
from kerbflow.functions import times
from kerbflow.operators.polygons import PolygonIndex
from kerbflow.sinks import revenue_table
from kerbflow.sources.boundaries import borough_index, district_index, read_boundaries
from kerbflow.sources.rides import message_digest, valid_reports, require_publish_time
from kerbflow.sources.warehouse import (
    read_table,
    ride_messages,
    repartition_small_scan,
    table_path,
)
from kerbflow.workspace import new_scratch_path

# Candidates for the allowed lateness, in seconds.
ALLOWED_LATENESS_THRESHOLDS = (0, 60, 300, 900, 3600, 6 * 3600, 24 * 3600)


def _sum_late_revenue() -> Column:
    return F.sum(F.when(F.col("too_late"), F.col("meter_increment")).otherwise(0.0))


def aggregate_window_revenue(reports: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    """Aggregate five-minute revenue per borough, with the amount the stream drops as too late."""
    return (
        rules.with_revenue_window(boroughs.locate(reports, "borough"))
        .groupBy("borough", "window_start", "window_end")
        .agg(
            rules.revenue(),
            _sum_late_revenue().alias("recovered_value"),
            rules.message_count(),
        )
    )


def aggregate_hourly_revenue(
    reports: DataFrame, areas: PolygonIndex, area_col: str
) -> DataFrame:
    """Aggregate message counts and revenue by hour and area, with the area in ``area_col``."""
    return (
        rules.with_window(areas.locate(reports, area_col), "ts", times.HOUR)
        .groupBy("window_start", area_col)
        .agg(rules.message_count(), rules.revenue())
    )


def build_revenue_rollup(reports: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    """Roll up revenue to hourly, daily and overall totals, per borough and citywide (null borough).

    Coarser levels are derived from the hourly rows, so each message is aggregated only once.
    """
    hour = F.col("window_start")
    periods = F.create_map(
        *(F.lit("hour"), hour),
        *(F.lit("day"), times.start_of_day(hour)),
        *(F.lit("all"), F.lit(None))
    )
    period_cols = ["level", "period_start"]
    return (
        aggregate_hourly_revenue(reports, boroughs, "borough")
        .select("*", F.explode(periods).alias(*period_cols))
        .groupingSets([[*period_cols, "borough"], period_cols], *period_cols, "borough")
        .agg(F.sum("messages").alias("messages"), F.sum("value").alias("value"))
    )


def compute_revenue_trend(reports: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    """Return revenue per window with its trailing one-hour average and the value a day earlier."""
    window_spec = Window.partitionBy("borough").orderBy("second")
    trailing_hour_sum = F.sum("value").over(window_spec.rangeBetween(-times.HOUR, -1))
    previous_day_value = F.sum("value").over(
        window_spec.rangeBetween(-times.DAY, -times.DAY)
    )
    windows_per_hour = times.HOUR // rules.REVENUE_WINDOW
    return (
        aggregate_window_revenue(reports, boroughs)
        .withColumn("second", times.epoch_seconds(F.col("window_start")).cast("bigint"))
        .select(
            "borough",
            "window_start",
            "value",
            (F.zeroifnull(trailing_hour_sum) / windows_per_hour).alias(
                "trailing_average"
            ),
            previous_day_value.alias("day_before"),
        )
    )


def audit_lateness(reports: DataFrame) -> DataFrame:
    """Count each window's messages by lateness category and sum the revenue the stream drops."""
    on_time = F.col("publish_time") < F.col("window_end")
    too_late = F.col("too_late")
    return (
        rules.with_revenue_window(reports)
        .groupBy("window_start")
        .agg(
            F.count_if(on_time).alias("on_time"),
            F.count_if(~on_time & ~too_late).alias("late"),
            F.count_if(too_late).alias("too_late"),
            _sum_late_revenue().alias("lost_value"),
        )
    )


def compute_loss_by_allowed_lateness(
    reports: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Total the messages and revenue the stream would drop at each allowed lateness (seconds)."""
    lateness_seconds = times.seconds_between(F.col("window_end"), F.col("publish_time"))
    losses = [
        F.struct(
            F.lit(threshold).alias("allowed_seconds"),
            F.count_if(F.col("overdue") >= threshold).alias("lost_messages"),
            F.zeroifnull(
                F.sum(F.when(F.col("overdue") >= threshold, F.col("meter_increment")))
            ).alias("lost_value"),
        )
        for threshold in thresholds
    ]
    return (
        rules.with_revenue_window(reports)
        .withColumn("overdue", F.floor(lateness_seconds).cast("bigint"))
        .agg(F.array(*losses).alias("losses"), rules.revenue())
        .select(F.inline("losses"), "value")
        .withColumn("lost_share", F.try_divide("lost_value", "value"))
        .drop("value")
    )


def compute_duplicate_revenue(messages: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    """Compute daily revenue per borough and the amount contributed by duplicate messages.

    A *redelivery* is a duplicate with the same message id; a *retry* has the same event time and
    payload but a new id. Duplicates are grouped by digest to avoid shuffling payloads.
    """
    day = F.to_date("ts").alias("revenue_date")
    digest = message_digest().alias("digest")
    row_count = F.col("copies")
    id_count = F.col("ids")
    increment = F.col("meter_increment")
    return (
        boroughs.locate(valid_reports(messages), "borough")
        .groupBy(digest, day, "borough", "meter_increment")
        .agg(F.count("*").alias("copies"), F.count_distinct("message_id").alias("ids"))
        .groupBy("revenue_date", "borough")
        .agg(
            F.sum(row_count).alias("messages"),
            F.sum(row_count - id_count).alias("redeliveries"),
            F.sum(id_count - 1).alias("retries"),
            F.sum(row_count * increment).alias("value"),
            F.sum((row_count - 1) * increment).alias("repeated_value"),
        )
    )


def run_revenue_backfill(
    spark: SparkSession,
    source: str,
    boundary_file: str,
    table: str,
    since: datetime | None = None,
    until: datetime | None = None,
    open_windows: bool = False,
    paused_at: datetime | None = None,
) -> DataFrame:
    """Recompute revenue from the archive, including late messages, and overwrite it in the table.

    ``since`` (inclusive) and ``until`` (exclusive) limit the backfill to an event-time range. They
    must align with window boundaries, because windows are always replaced in full. Windows the
    stream has not finalized are skipped, unless ``open_windows`` indicates that it has stopped
    permanently. If the stream is paused after consuming exactly the messages published before
    ``paused_at``, all windows are recomputed from those messages and it can resume afterwards.
    Returns the full table.
    """
    messages = require_publish_time(read_table(spark, source, schemas.RIDE_MESSAGES))
    if paused_at is not None:
        messages = messages.filter(
            F.col("publish_time") < times.time_literal(paused_at)
        )
    if since is not None:
        messages = messages.filter(
            F.col("ts") >= times.window_boundary_literal(since, rules.REVENUE_WINDOW)
        )
    if until is not None:
        messages = messages.filter(
            F.col("ts") < times.window_boundary_literal(until, rules.REVENUE_WINDOW)
        )
    boroughs = PolygonIndex(read_boundaries(spark, boundary_file))
    totals = aggregate_window_revenue(
        valid_reports(repartition_small_scan(messages)), boroughs
    )
    revenue_table.replace_windows(totals, table, open_windows, paused_at)
    return revenue_table.read_revenue(spark, table)


def run_revenue_report(
    spark: SparkSession, table: str, day: str | None = None
) -> DataFrame:
    """Read a revenue table, latest window first, optionally for one ``day`` (YYYY-MM-DD)."""
    revenue = revenue_table.read_revenue(spark, table, [day] if day else None)
    return revenue.orderBy(F.desc("window_start"), "borough")


def _read_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_reports(ride_messages(spark, data_dir))


def backfill_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five-minute borough revenue from the full archive, with recovered late revenue."""
    input_paths = table_path(data_dir, "ride_messages"), table_path(
        data_dir, "borough_shapes"
    )
    return run_revenue_backfill(spark, *input_paths, new_scratch_path(spark, "revenue"))


def district_revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue for each of several hundred districts."""
    return aggregate_hourly_revenue(
        _read_valid_reports(spark, data_dir),
        district_index(spark, data_dir),
        "district",
    )


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly, daily and overall revenue, per borough and citywide."""
    return build_revenue_rollup(
        _read_valid_reports(spark, data_dir), borough_index(spark, data_dir)
    )


def borough_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's five-minute revenue with the trailing hour and the previous day."""
    return compute_revenue_trend(
        _read_valid_reports(spark, data_dir), borough_index(spark, data_dir)
    )


def late_ride_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time, late and too-late message counts and lost revenue per window."""
    return audit_lateness(_read_valid_reports(spark, data_dir))


def revenue_loss_by_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's losses at thresholds from zero to one day, to tune allowed lateness."""
    return compute_loss_by_allowed_lateness(
        _read_valid_reports(spark, data_dir), ALLOWED_LATENESS_THRESHOLDS
    )


def double_counted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much redeliveries and retries overstate each borough's daily revenue."""
    return compute_duplicate_revenue(
        ride_messages(spark, data_dir), borough_index(spark, data_dir)
    )
