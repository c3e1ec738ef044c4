"""Checks on warehouse trips: sampling, profiling, data quality and export reconciliation."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbflow import rules, schemas
from kerbflow.functions import times
from kerbflow.functions.geometry import has_fix
from kerbflow.operators.ranking import top_overall
from kerbflow.sinks.commits import FolderWriter
from kerbflow.sources import exports
from kerbflow.sources.warehouse import bike_trips, read_table, table_path
from kerbflow.workspace import materialize, materialize_with_metrics, new_scratch_path

log = logging.getLogger(__name__)


def count_daily_quality_issues(trips: DataFrame) -> DataFrame:
    """Count total rows, duplicates and rows failing each data quality check, per day."""
    duration = F.col("tripduration")
    station_name = F.col("start_station_name")
    elapsed = times.seconds_between(F.col("starttime"), F.col("stoptime"))
    checks = {
        "no_duration": duration.isNull(),
        "bad_duration": duration <= 0,
        "time_mismatch": F.abs(elapsed - duration) > 1,
        "no_station": station_name.isNull() | (station_name == ""),
        "no_position": ~has_fix(
            F.col("start_station_latitude"), F.col("start_station_longitude")
        ),
    }
    copies = F.col("copies")
    return (
        trips.groupBy(*trips.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.to_date("starttime").alias("trip_date"))
        .agg(
            F.sum(copies).alias("trips"),
            F.sum(copies - 1).alias("repeats"),
            *(
                F.sum(F.when(cond, copies).otherwise(0)).alias(name)
                for name, cond in checks.items()
            ),
        )
    )


def reconcile_export(trips: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Count matched, missing and extra trips against the warehouse, per day in the export's range.

    Trips are matched on start time (truncated to the second), station name and duration. Both sides
    are counted per key and the smaller count is the number of matches, so duplicates never fan out.
    """
    match_keys = ["starttime", "start_station_name", "tripduration"]

    def tag_source(df: DataFrame, in_warehouse: int) -> DataFrame:
        return df.withColumn(
            "starttime", times.window_start(F.col("starttime"), 1)
        ).select(
            *match_keys,
            F.lit(in_warehouse).alias("stored"),
            F.lit(1 - in_warehouse).alias("exported"),
        )

    exported, bounds = materialize_with_metrics(
        tag_source(exports.valid_trip_lines(export_lines, *match_keys), in_warehouse=0),
        opens=times.start_of_day(F.min("starttime")).cast("string"),
        closes=(times.start_of_day(F.max("starttime")) + times.seconds(times.DAY)).cast(
            "string"
        ),
    )
    start, end = (
        F.lit(bounds[key]).cast("timestamp_ntz") for key in ("opens", "closes")
    )
    trips_in_range = trips.filter(
        (F.col("starttime") >= start) & (F.col("starttime") < end)
    )
    return (
        exported.unionByName(tag_source(trips_in_range, in_warehouse=1))
        .groupBy(*match_keys)
        .agg(F.sum("stored").alias("stored"), F.sum("exported").alias("exported"))
        .groupBy(F.to_date("starttime").alias("trip_date"))
        .agg(
            F.sum("stored").alias("warehouse_trips"),
            F.sum("exported").alias("export_trips"),
            F.sum(F.least("stored", "exported")).alias("matched"),
        )
        .withColumn("missing", F.col("warehouse_trips") - F.col("matched"))
        .withColumn("extra", F.col("export_trips") - F.col("matched"))
    )


def run_earliest_trips(spark: SparkSession, source: str, count: int = 100) -> DataFrame:
    """Log and return the earliest trips with all columns, ordered by start time plus one year."""
    trips = read_table(spark, source, schemas.BIKE_TRIPS)
    # Scan only starttime first to find a cutoff for the full-width scan. The one-year shift can
    # sort a 29 February trip ahead of 28 February trips, so the cutoff includes an extra day.
    first_starts = trips.select("starttime").dropna().orderBy("starttime").limit(count)
    cutoff = first_starts.agg(F.max("starttime") + times.seconds(times.DAY)).scalar()
    trips = trips.filter(F.col("starttime") <= cutoff)
    order = [
        times.shift_years(F.col("starttime"), 1),
        F.col("starttime"),
        *(F.asc_nulls_last(name) for name in trips.columns if name != "starttime"),
    ]
    earliest = materialize(top_overall(trips, order, count, place="row_no"))
    if log.isEnabledFor(logging.INFO):
        for row in earliest.take(count):
            log.info("%s", row.asDict())
    return earliest


def run_trip_scan(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Copy all trips to a folder and return one row of metrics observed during the write."""
    trips = read_table(spark, source, schemas.BIKE_TRIPS)
    metrics = [
        rules.trip_count(),
        F.count_if(F.isnull("starttime")).alias("null_starts"),
        F.count_if(F.isnull("tripduration")).alias("null_durations"),
        F.count_if(F.isnull("start_station_name")).alias("null_stations"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
        F.min("tripduration").alias("min_duration"),
        F.max("tripduration").alias("max_duration"),
    ]
    observation = Observation()
    FolderWriter(spark, destination, "parquet").append(
        trips.observe(observation, *metrics)
    )
    log.info("Copied to %s: %s", destination, observation.get)
    return spark.range(1).select(
        *(
            F.lit(None if value is None else str(value))
            .cast(field.dataType)
            .alias(field.name)
            for field, value in zip(
                trips.agg(*metrics).schema, observation.get.values()
            )
        )
    )


def earliest_100_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 earliest warehouse trips, with all columns."""
    return run_earliest_trips(spark, table_path(data_dir, "bike_trips"))


def observe_trip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null counts and value ranges observed while copying all trips."""
    return run_trip_scan(
        spark, table_path(data_dir, "bike_trips"), new_scratch_path(spark, "trips")
    )


def trip_quality_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicate rows and data quality issues that affect the trip jobs."""
    return count_daily_quality_issues(bike_trips(spark, data_dir))


def reconcile_trip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export with the warehouse, counting matched, missing and extra trips by day."""
    export_lines = exports.read_trip_lines(spark, table_path(data_dir, "trip_lines"))
    return reconcile_export(bike_trips(spark, data_dir), export_lines)
