"""Approximate distinct counts of start times and bikes, using sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import rules, schemas
from kerbflow.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merged_estimate,
)
from kerbflow.sinks.tables import Table
from kerbflow.sources.warehouse import bike_trips, read_table, table_path
from kerbflow.workspace import new_scratch_path

COMPARED_REGISTER_BITS = (8, 12, 16)


def sketch_table(path: str) -> Table:
    """Return the table of daily sketches, which upserts on ``trip_date``."""
    columns = "trip_date date NOT NULL, trips bigint, starts binary, bikes binary"
    return Table(path, columns, key=("trip_date",))


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Compute each day's trip count and distinct-count sketches of its start times and bikes."""
    return trips.groupBy(F.to_date("starttime").alias("trip_date")).agg(
        rules.trip_count(),
        distinct_sketch(F.col("starttime")).alias("starts"),
        distinct_sketch(F.col("bikeid")).alias("bikes"),
    )


def estimate_rolling_weeks(sketches: DataFrame) -> DataFrame:
    """Sum trips and estimate distinct start times and bikes over a trailing seven-day window.

    Returns one row for each day that has a sketch.
    """
    day = F.col("day")
    return (
        sketches.withColumnRenamed("trip_date", "day")
        .withColumn("trip_date", F.explode(F.sequence(day, day + 6)))
        .groupBy("trip_date")
        .agg(
            F.sum("trips").alias("week_trips"),
            merged_estimate(F.col("starts")).alias("starts_estimate"),
            merged_estimate(F.col("bikes")).alias("bikes_estimate"),
            F.max(day).alias("day"),
        )
        .filter(day == F.col("trip_date"))
        .drop("day")
    )


def compute_sketch_errors(trips: DataFrame, register_bits: Sequence[int]) -> DataFrame:
    """Estimate daily distinct start times for each sketch size, with the percentage error."""
    estimates = [
        F.struct(
            F.lit(bits).alias("register_bits"),
            distinct_estimate(F.col("starttime"), bits).alias("estimate"),
        )
        for bits in register_bits
    ]
    exact_count = F.col("distinct_starts")
    return (
        trips.select("starttime")
        .distinct()
        .groupBy(F.to_date("starttime").alias("trip_date"))
        .agg(
            F.count("*").alias("distinct_starts"),
            F.array(*estimates).alias("estimates"),
        )
        .select("*", F.inline("estimates"))
        .select("trip_date", "register_bits", exact_count, "estimate")
        .withColumn(
            "error_percent", (F.col("estimate") - exact_count) / exact_count * 100
        )
    )


def run_daily_sketches(spark: SparkSession, source: str, sketch_path: str) -> None:
    """Write one row of sketches for each day in the source."""
    trips = rules.timed_trips(read_table(spark, source, schemas.BIKE_TRIPS))
    sketch_table(sketch_path).write(build_daily_sketches(trips))


def run_rolling_weeks(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Compute rolling seven-day estimates using only the stored sketches."""
    return estimate_rolling_weeks(sketch_table(sketch_path).read(spark))


def rolling_week_from_daily_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate rolling seven-day distinct start times and bikes."""
    sketch_path = new_scratch_path(spark, "sketches")
    run_daily_sketches(spark, table_path(data_dir, "bike_trips"), sketch_path)
    return run_rolling_weeks(spark, sketch_path)


def estimate_error_by_sketch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error in estimated daily distinct start times across three sketch sizes."""
    return compute_sketch_errors(
        rules.timed_trips(bike_trips(spark, data_dir)), COMPARED_REGISTER_BITS
    )
