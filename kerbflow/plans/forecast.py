"""Forecast of next week's departures per station and two-hour window.

A *slot* is a window's offset within the week, in seconds from the weekday and time of the cutoff.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow import rules
from kerbflow.functions import times
from kerbflow.sources.warehouse import bike_trips
from kerbflow.workspace import materialize_with_metrics

# Default end of the training period for the named query.
FORECAST_CUTOFF = datetime(2016, 3, 25)

_WEEK = 7 * times.DAY

# Prior strengths: the trip count at which a station's history weighs as much as the coarser
# estimate. The first shrinks its daily seasonality towards the city's, and the second shrinks a
# single day of the week towards days of the same type (weekday or weekend).
_SEASONALITY_PRIOR_TRIPS = 10
_WEEKDAY_PRIOR_TRIPS = 50

# The demand level is estimated from this many recent weeks, and the adjustment is damped by half.
_LEVEL_WEEKS = 4
_LEVEL_DAMPING = 0.5


def forecast_demand(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each station's actual and forecast two-hourly departures for the week from ``cutoff``.

    A station's mean for a slot is based on a small sample. The forecast therefore starts from the
    city's weekly seasonality scaled to the station, and moves towards the station's own daily
    seasonality, then its day-of-week pattern, weighted by sample size. Finally, it is scaled to the
    city's recent demand level.
    """
    forecast_start = times.window_boundary_literal(cutoff, rules.STATION_WINDOW)
    counts, history_metrics = materialize_with_metrics(
        _count_trips_by_slot(trips, forecast_start),
        seconds=times.seconds_between(
            times.start_of_day(F.min("first")), forecast_start
        ).cast("bigint"),
    )
    history_seconds = max(history_metrics["seconds"] or 0, 0)
    slots, city_totals = materialize_with_metrics(
        _fill_missing_slots(counts, forecast_start, history_seconds),
        seen=F.sum("seen"),
        recent=F.sum("recent"),
    )
    level = 1.0
    if city_totals["seen"] and history_seconds > _LEVEL_WEEKS * _WEEK:
        growth = (city_totals["recent"] / _LEVEL_WEEKS) / (
            city_totals["seen"] * _WEEK / history_seconds
        )
        level += _LEVEL_DAMPING * (growth - 1)

    expected = F.col("expected")
    observed = F.col("seen")
    is_weekend = F.weekday(F.to_date("window_start")) >= 5
    seasonal_window = Window.partitionBy(
        "station_id", is_weekend, F.hour("window_start")
    )

    def apply_shrinkage(
        observed_trips: Column, expected_trips: Column, prior_trips: int
    ) -> Column:
        return (
            expected * (observed_trips + prior_trips) / (expected_trips + prior_trips)
        )

    city_share = F.sum(observed).over(Window.partitionBy("slot")) / (
        city_totals["seen"] or 1
    )
    seasonal_estimate = apply_shrinkage(
        F.sum(observed).over(seasonal_window),
        F.sum(expected).over(seasonal_window),
        _SEASONALITY_PRIOR_TRIPS,
    )
    weekly_rate = F.zeroifnull(
        F.try_divide(apply_shrinkage(observed, expected, _WEEKDAY_PRIOR_TRIPS), "weeks")
    )
    return (
        slots.withColumn("city_share", city_share)
        .withColumn(
            "expected", F.expr("sum(seen) OVER (PARTITION BY station_id) * city_share")
        )
        .withColumn("expected", seasonal_estimate)
        .select(
            "station_id",
            "window_start",
            "trips",
            (weekly_rate * level).alias("forecast"),
        )
    )


def _count_trips_by_slot(trips: DataFrame, forecast_start: Column) -> DataFrame:
    """Count trips per station and slot, in the forecast week (``trips``) and before it (``seen``).

    ``recent`` counts only the last ``_LEVEL_WEEKS`` weeks of the training period.
    """
    week, count = F.col("week"), F.col("count")
    offset = times.seconds_between(forecast_start, F.col("window_start")).cast("bigint")
    is_recent = week.between(-_LEVEL_WEEKS, -1)
    departures = trips.dropna(subset=["start_station_id"]).filter(
        F.col("starttime") < forecast_start + times.seconds(_WEEK)
    )
    return (
        rules.with_window(departures, "starttime", rules.STATION_WINDOW)
        .groupBy(F.col("start_station_id").alias("station_id"), "window_start")
        .count()
        .withColumns(
            {"week": F.floor(offset / _WEEK), "slot": F.pmod(offset, F.lit(_WEEK))}
        )
        .groupBy("station_id", "slot")
        .agg(
            F.sum(F.when(week == 0, count)).alias("trips"),
            F.sum(F.when(week < 0, count)).alias("seen"),
            F.sum(F.when(is_recent, count)).alias("recent"),
            F.min("window_start").alias("first"),
        )
    )


def _fill_missing_slots(
    counts: DataFrame, forecast_start: Column, history_seconds: int
) -> DataFrame:
    """Return every slot for each station with training data, filling missing counts with zero.

    ``weeks`` is the number of times the slot occurs in the training period.
    """
    slot = F.col("slot")
    return (
        counts.filter(F.col("seen") > 0)
        .select("station_id")
        .distinct()
        .withColumn(
            "slot", F.expr(f"explode(sequence(0, {_WEEK - 1}, {rules.STATION_WINDOW}))")
        )
        .join(counts, ["station_id", "slot"], "left")
        .fillna(0)
        .withColumn("window_start", forecast_start + times.seconds(1) * slot)
        .withColumn("weeks", F.floor((slot.cast("bigint") + history_seconds) / _WEEK))
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Report each station's forecast and actual departures in every two-hour window of a week."""
    return forecast_demand(bike_trips(spark, data_dir), cutoff)
