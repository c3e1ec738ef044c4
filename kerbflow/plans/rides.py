"""Taxi rides reconstructed from their meter reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geometry import great_circle_km, has_fix
from kerbflow.operators.polygons import PolygonIndex
from kerbflow.operators.sequences import with_neighbours, with_previous
from kerbflow.sources.boundaries import borough_index
from kerbflow.sources.rides import valid_reports
from kerbflow.sources.warehouse import ride_messages
from kerbflow.workspace import materialize

# Allowed difference, in currency units, between a reading and the previous one plus the increment.
READING_TOLERANCE = 0.005

# A point is a GPS jump if it is more than this many degrees from both of its neighbours, while
# they are within this distance of each other.
JUMP_DEGREES = 1 / 32

# A stuck meter can reuse one ride id indefinitely, so rides are sorted in blocks of 2^12 points
# to limit skew.
_BLOCK_BITS = 12


def ride_points(messages: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate reports by ``ride_id`` and ``point_idx``, keeping the lowest message id's row.

    If ``fields`` includes ``ride_status``, it is encoded as ``is_pickup`` and ``is_dropoff``:
    fixed-width values let Spark use a hash aggregate instead of a sort aggregate.
    """
    key_cols = ["ride_id", "point_idx"]
    value_cols = ("ts", "latitude", "longitude", "meter_increment", *fields)
    values = {name: F.col(name) for name in value_cols}
    if "ride_status" in values:
        status = values.pop("ride_status")
        values |= {
            f"is_{endpoint}": status.eqNullSafe(endpoint)
            for endpoint in ("pickup", "dropoff")
        }
    return (
        valid_reports(messages, *key_cols, *fields)
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            *(
                F.min_by(value, "message_id").alias(name)
                for name, value in values.items()
            )
        )
    )


def _with_previous_point(
    points: DataFrame, key_cols: list[str], value: Column
) -> DataFrame:
    block = F.shiftright("point_idx", _BLOCK_BITS)
    return with_previous(points, key_cols, [F.col("point_idx")], block, value)


def summarize_rides(messages: DataFrame) -> DataFrame:
    """Aggregate each ride's point count, time range, fare and distance driven.

    A ride is ``complete`` if it has both a pickup and a dropoff.
    """
    position = F.col("latitude"), F.col("longitude")
    points = ride_points(messages, "ride_status").withColumn(
        "has_fix", has_fix(*position)
    )
    segments = _with_previous_point(points, ["ride_id", "has_fix"], F.struct(*position))
    segment_km = great_circle_km(
        F.col("previous.latitude"), F.col("previous.longitude"), *position
    )
    return segments.groupBy("ride_id").agg(
        F.count("*").alias("points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("meter_increment").alias("fare"),
        (F.bool_or("is_pickup") & F.bool_or("is_dropoff")).alias("complete"),
        F.zeroifnull(F.sum(F.when(F.col("has_fix"), segment_km))).alias("path_km"),
    )


def aggregate_fare_flows(messages: DataFrame, boroughs: PolygonIndex) -> DataFrame:
    """Aggregate rides and fares by pickup and dropoff borough, looking up only the endpoints."""
    pickup_idx = F.when(F.col("is_pickup"), F.col("point_idx"))
    dropoff_idx = F.when(F.col("is_dropoff"), F.col("point_idx"))
    axes = ("longitude", "latitude")
    rides = (
        ride_points(messages, "ride_status")
        .groupBy("ride_id")
        .agg(
            F.sum("meter_increment").alias("fare"),
            (F.bool_or("is_pickup") & F.bool_or("is_dropoff")).alias("complete"),
            *(F.min_by(axis, pickup_idx).alias(f"pickup_{axis}") for axis in axes),
            *(F.max_by(axis, dropoff_idx).alias(f"dropoff_{axis}") for axis in axes),
        )
        .filter("complete")
    )
    for endpoint in ("pickup", "dropoff"):
        rides = boroughs.locate(
            rides,
            f"{endpoint}_borough",
            f"{endpoint}_longitude",
            f"{endpoint}_latitude",
        )
    return rides.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("rides"),
        F.sum("fare").alias("total_fare"),
        F.avg("fare").alias("average_fare"),
    )


def find_inconsistent_rides(messages: DataFrame) -> DataFrame:
    """Return rides with missing points or meter readings that do not match their increments."""
    index = F.col("point_idx")
    reading = F.col("meter_reading")
    points = ride_points(messages, "meter_reading")
    segments = _with_previous_point(points, ["ride_id"], F.struct(index, reading))
    discrepancy = reading - F.col("previous.meter_reading") - F.col("meter_increment")
    mismatch = (F.col("previous.point_idx") + 1 == index) & (
        F.abs(discrepancy) > READING_TOLERANCE
    )
    missing_count = F.greatest(F.max(index) - F.count_if(index >= 0) + 1, F.lit(0))
    return (
        segments.groupBy("ride_id")
        .agg(
            F.count("*").alias("points"),
            missing_count.alias("missing_points"),
            F.count_if(mismatch).alias("mismatches"),
        )
        .filter((F.col("missing_points") > 0) | (F.col("mismatches") > 0))
    )


def _with_neighbouring_points(points: DataFrame, is_eligible: Column) -> DataFrame:
    point = F.when(is_eligible, F.struct("point_idx", "latitude", "longitude"))
    return with_neighbours(points, ["ride_id"], "point_idx", "block", point)


def repair_tracks(messages: DataFrame, jump_degrees: float = JUMP_DEGREES) -> DataFrame:
    """Label each ride point with its ``fault`` and interpolate the positions of faulty points.

    The fault is 'missing' without a GPS fix, 'jump' for an isolated outlier, and 'none' otherwise.
    Faulty points are linearly interpolated by point index between the nearest valid points.
    Faulty points at the start or end of a ride get a null position.
    """
    axes = ("latitude", "longitude")
    previous = F.col("before")
    current = F.struct("point_idx", *axes)
    following = F.col("after")

    def is_far(first: Column, second: Column) -> Column:
        delta_lat, delta_lon = (first[axis] - second[axis] for axis in axes)
        return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon) > jump_degrees

    def index_offset(point: Column) -> Column:
        # Cast to decimal so that subtracting two indexes cannot overflow.
        return (point["point_idx"].cast("decimal(20)") - previous["point_idx"]).cast(
            "double"
        )

    has_position = has_fix(*map(F.col, axes))
    is_valid = F.col("fault") == "none"
    is_jump = (
        is_far(current, previous)
        & is_far(current, following)
        & ~is_far(previous, following)
    )
    fault = F.when(~has_position, "missing").when(is_jump, "jump").otherwise("none")
    base_cols = "ride_id", "point_idx", "ts", "meter_increment"
    block = F.shiftright("point_idx", _BLOCK_BITS)
    points = materialize(ride_points(messages).withColumn("block", block))
    points_with_neighbours = _with_neighbouring_points(points, has_position)
    classified = points_with_neighbours.select(
        *base_cols, "block", fault.alias("fault"), *axes
    )

    fraction = F.try_divide(index_offset(current), index_offset(following))
    interpolated = {
        axis: previous[axis] + (following[axis] - previous[axis]) * fraction
        for axis in axes
    }
    position = [
        F.when(is_valid, F.col(axis)).otherwise(interpolated[axis]).alias(axis)
        for axis in axes
    ]
    return _with_neighbouring_points(classified, is_valid).select(
        *base_cols, "fault", *position
    )


def ride_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per taxi ride, with its time range, fare and distance driven."""
    return summarize_rides(ride_messages(spark, data_dir))


def ride_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination table of taxi rides between boroughs, with their fares."""
    return aggregate_fare_flows(
        ride_messages(spark, data_dir), borough_index(spark, data_dir)
    )


def meter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides whose revenue is unreliable due to missing points or inconsistent readings."""
    return find_inconsistent_rides(ride_messages(spark, data_dir))


def repair_ride_tracks(
    spark: SparkSession, data_dir: str, jump_degrees: float = JUMP_DEGREES
) -> DataFrame:
    """Return each ride's track, with missing positions and GPS jumps replaced by interpolation."""
    return repair_tracks(ride_messages(spark, data_dir), jump_degrees)
