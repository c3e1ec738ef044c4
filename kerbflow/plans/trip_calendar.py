"""Bike demand over time: by day, month, weekday, hour and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import rules
from kerbflow.functions import times
from kerbflow.functions.geometry import great_circle_km, is_on_earth
from kerbflow.operators.medians import compute_medians
from kerbflow.operators.ranking import top_per_group
from kerbflow.operators.sequences import running_sum, aggregate_daily_levels
from kerbflow.sources.warehouse import bike_trips, town_trips


def build_daily_series(trips: DataFrame) -> DataFrame:
    """Return date-ordered daily trip counts with zero-filled gaps and a seven-day moving average.

    The unpartitioned windows process one row per calendar day, regardless of trip volume.
    """
    day = F.col("day")
    day_window = Window.orderBy("day")
    gaps_filled = (
        trips.groupBy(F.to_date("starttime").alias("day"))
        .agg(rules.trip_count())
        .withColumn("until", F.coalesce(F.lead(day).over(day_window) - 1, day))
        .select(
            "trips", F.posexplode(F.sequence(day, "until")).alias("days_after", "day")
        )
        .withColumn(
            "trips", F.when(F.col("days_after") == 0, F.col("trips")).otherwise(0)
        )
    )
    return gaps_filled.select(
        times.day_text(day).alias("trip_date"),
        F.row_number().over(day_window).alias("day_no"),
        "trips",
        F.avg("trips").over(day_window.rowsBetween(-6, 0)).alias("week_average"),
    ).orderBy("day_no")


def aggregate_monthly_durations(trips: DataFrame) -> DataFrame:
    """Compute the trip count, non-null duration count and mean duration per calendar month."""
    return (
        trips.filter(F.col("starttime").isNotNull())
        .groupBy(F.year("starttime").alias("year"), F.month("starttime").alias("month"))
        .agg(
            rules.trip_count(),
            F.count("tripduration").alias("timed_trips"),
            rules.average_duration(),
        )
    )


def find_busiest_windows(trips: DataFrame, count: int) -> DataFrame:
    """Return each day's top ``count`` ten-minute windows by trip starts, earliest first on ties."""
    valid_trips = trips.filter(F.col("starttime").isNotNull())
    windows = (
        rules.with_window(valid_trips, "starttime", rules.DURATION_WINDOW)
        .groupBy("window_start")
        .agg(rules.trip_count(), rules.average_duration())
        .withColumn("trip_date", F.to_date("window_start"))
    )
    busiest = top_per_group(
        windows, ["trip_date"], [F.desc("trips"), F.asc("window_start")], count
    )
    return busiest.select(
        "trip_date", "rank", "window_start", "trips", "average_duration"
    )


def compute_weekly_demand_profile(trips: DataFrame) -> DataFrame:
    """Aggregate demand and duration by weekday and hour; averages exclude days with no trips."""
    hourly_totals = trips.groupBy(
        F.to_date("starttime").alias("day"), F.hour("starttime").alias("hour")
    ).agg(
        rules.trip_count(), F.sum(F.col("tripduration").cast("double")).alias("seconds")
    )
    weekday_window = Window.partitionBy("weekday")
    return (
        hourly_totals.withColumn("weekday", F.weekday("day") + 1)
        .withColumn("nth_day", F.dense_rank().over(weekday_window.orderBy("day")))
        .withColumn("days", F.max("nth_day").over(weekday_window))
        .groupBy("weekday", "hour", times.is_peak_hour(F.col("hour")).alias("is_peak"))
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("trips") / F.max("days")).alias("trips_per_day"),
            (F.sum("seconds") / F.sum("trips")).alias("average_duration"),
        )
    )


def compute_hourly_speeds(trips: DataFrame) -> DataFrame:
    """Compute mean great-circle distance and exact median speed by hour of day and rider type."""
    start = rules.start_position()
    end = rules.end_position()
    has_moved = (start[0] != end[0]) | (start[1] != end[1])
    is_valid = (
        (F.col("tripduration") > 0)
        & is_on_earth(*start)
        & is_on_earth(*end)
        & has_moved
    )
    speeds = (
        trips.filter(F.col("starttime").isNotNull() & is_valid)
        .withColumns({"hour": F.hour("starttime"), "km": great_circle_km(*start, *end)})
        .withColumn("kmh", F.col("km") / (F.col("tripduration") / times.HOUR))
    )
    return compute_medians(speeds, ["hour", "usertype"], "kmh", sums=["km"]).select(
        "hour",
        "usertype",
        F.col("count").alias("trips"),
        (F.col("km") / F.col("count")).alias("average_km"),
        ((F.col("lower_median") + F.col("upper_median")) / 2).alias("median_kmh"),
    )


def compute_daily_concurrency_peaks(trips: DataFrame) -> DataFrame:
    """Compute peak concurrency and when it was first reached, for each day with a trip start.

    Starts and stops are netted per timestamp, and a sweep line runs over each day independently.
    Trips carried over from earlier days come from a running sum over one row per day.
    """
    deltas = (
        trips.filter(F.col("stoptime") > F.col("starttime"))
        .selectExpr("stack(2, starttime, 1, stoptime, -1) AS (instant, change)")
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    carryover = running_sum("change", [], "day") - F.col("change")
    daily_levels = aggregate_daily_levels(deltas, [], ["starts"]).withColumn(
        "inherited", carryover
    )
    midnight = times.start_of_day(F.col("day"))
    at_midnight = (F.col("first_instant") > midnight) & (F.col("rise") <= 0)
    return daily_levels.filter(F.col("starts") > 0).select(
        F.col("day").alias("trip_date"),
        (F.col("inherited") + F.when(at_midnight, 0).otherwise(F.col("rise"))).alias(
            "peak_trips"
        ),
        F.when(at_midnight, midnight).otherwise(F.col("risen_at")).alias("peak_time"),
    )


def compare_systems(city: DataFrame, town: DataFrame) -> DataFrame:
    """Compute both systems' trip counts and mean duration in minutes per year-shifted date."""

    def normalize(
        trips: DataFrame,
        system: str,
        start_col: str,
        offset_years: int,
        minutes: Column,
    ) -> DataFrame:
        return trips.filter(F.col(start_col).isNotNull()).select(
            times.shift_years(F.to_date(start_col), offset_years).alias("shifted_date"),
            F.lit(1).alias(f"{system}_trips"),
            minutes.alias(f"{system}_minutes"),
        )

    city_minutes = F.col("tripduration") / times.MINUTE
    both = normalize(
        city, "city", "starttime", rules.CITY_SHIFT_YEARS, city_minutes
    ).unionByName(
        normalize(
            town,
            "town",
            "start_time",
            rules.TOWN_SHIFT_YEARS,
            F.col("duration_minutes"),
        ),
        allowMissingColumns=True,
    )
    return both.groupBy("shifted_date").agg(
        *(F.count(name).alias(name) for name in ("city_trips", "town_trips")),
        *(F.avg(name).alias(name) for name in ("city_minutes", "town_minutes")),
    )


def aggregate_pass_usage(trips: DataFrame) -> DataFrame:
    """Count distinct trips and bikes per month and subscriber type (trimmed and lowercased)."""
    return (
        trips.filter(F.col("start_time").isNotNull())
        .groupBy(
            F.trunc(F.to_date("start_time"), "month").alias("month_start"),
            F.lower(F.trim("subscriber_type")).alias("subscriber_type"),
        )
        .agg(
            F.count_distinct("trip_id").alias("trips"),
            F.count_distinct("bikeid").alias("bikes"),
        )
    )


def trips_per_day_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of daily trip counts, by date, with a seven-day moving average."""
    return build_daily_series(rules.timed_trips(bike_trips(spark, data_dir)))


def average_duration_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average trip duration per calendar month."""
    return aggregate_monthly_durations(bike_trips(spark, data_dir))


def peak_time_frames(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each day's busiest ten-minute windows with their average trip duration."""
    return find_busiest_windows(bike_trips(spark, data_dir), count)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and duration by weekday and hour, with peak hours flagged."""
    return compute_weekly_demand_profile(rules.timed_trips(bike_trips(spark, data_dir)))


def trip_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean great-circle distance and median speed by hour of day and rider type."""
    return compute_hourly_speeds(bike_trips(spark, data_dir))


def trips_under_way_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips and when it was reached."""
    return compute_daily_concurrency_peaks(bike_trips(spark, data_dir))


def both_systems_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the city and town systems by day, after applying each system's year offset."""
    return compare_systems(bike_trips(spark, data_dir), town_trips(spark, data_dir))


def town_trips_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the town system's distinct trips and bikes per month and subscriber type."""
    return aggregate_pass_usage(town_trips(spark, data_dir))
