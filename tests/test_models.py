"""Tests evaluating the models against naive baselines on held-out data."""

import math
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.functions.times import time_literal
from kerbflow.plans import forecast, models
from kerbflow.sources.warehouse import bike_trips
from tests.support import (
    assert_same_rows,
    at,
    create_table_df,
    fetch_sql_rows,
    make_trip,
)

VALID_TRIP_FILTER = """
    starttime IS NOT NULL AND tripduration > 0 AND start_station_latitude <> 0
    AND start_station_longitude <> 0 AND end_station_latitude <> 0 AND end_station_longitude <> 0
"""


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    rows = models.station_usage_clusters(spark, data_dir).collect()
    station_index = {row.station_id: i for i, row in enumerate(rows)}
    counts = np.zeros((len(rows), 48))
    events_sql = """SELECT start_station_id, hour(starttime) FROM bike_trips
                UNION ALL SELECT end_station_id, 24 + hour(stoptime) FROM bike_trips"""
    for station, slot in fetch_sql_rows(data_dir, events_sql):
        if station is not None and slot is not None:
            counts[station_index[station], slot] += 1
    assert [row.events for row in rows] == counts.sum(axis=1).tolist()

    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).all()


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_cluster_count_matches_distinct_profile_count(spark, profiles):
    hours = [0] * 40 + list(range(profiles))
    trips = [
        make_trip(f"2016-01-01T{hour:02}:00", start_station_id=i)
        for i, hour in enumerate(hours)
    ]
    rows = models.cluster_stations(
        create_table_df(spark, "bike_trips", trips), 4
    ).collect()
    assert {row.cluster for row in rows} == set(range(profiles))


def test_duration_model_beats_median_baseline(spark, data_dir):
    rows = models.trip_duration_model(spark, data_dir).collect()
    columns = "starttime, bikeid, start_station_id, end_station_id, tripduration"
    valid_trips_sql = f"FROM bike_trips WHERE {VALID_TRIP_FILTER}"
    holdout_sql = f"SELECT {columns} {valid_trips_sql} AND starttime >= '2016-03-01'"
    baseline_sql = (
        f"SELECT median(tripduration) {valid_trips_sql} AND starttime < '2016-03-01'"
    )
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(data_dir, holdout_sql))
    assert all(0 < row.predicted_duration < math.inf for row in rows)

    [(median,)] = fetch_sql_rows(data_dir, baseline_sql)
    error = statistics.median(
        abs(row.predicted_duration - row.tripduration) for row in rows
    )
    assert error <= 0.4 * statistics.median(
        abs(median - row.tripduration) for row in rows
    )


def test_duration_predictions_scale_with_labels(spark, sample_dir):
    def median_prediction(factor):
        scaled_duration = F.col("tripduration") * factor
        trips_df = bike_trips(spark, sample_dir).withColumn(
            "tripduration", scaled_duration
        )
        predictions_df = models.predict_durations(trips_df, models.DURATION_CUTOFF)
        return predictions_df.agg(F.median("predicted_duration")).first()[0]

    assert median_prediction(600) == pytest.approx(600 * median_prediction(1), rel=0.01)


def test_duration_model_has_no_target_leakage(spark, sample_dir):
    trips_df = bike_trips(spark, sample_dir)
    cutoff = models.DURATION_CUTOFF
    is_holdout = F.col("starttime") >= time_literal(cutoff)
    duration = F.col("tripduration") * F.when(is_holdout, 50).otherwise(1)
    perturbed_df = trips_df.withColumns(
        {"tripduration": duration, "stoptime": F.lit(None)}
    )
    assert_same_rows(
        models.predict_durations(perturbed_df, cutoff).drop("tripduration").collect(),
        models.predict_durations(trips_df, cutoff).drop("tripduration").collect(),
    )


def test_duration_model_handles_empty_training_set(spark, sample_dir):
    rows = models.trip_duration_model(spark, sample_dir, at("2000-01-01")).collect()
    assert rows and all(0 < row.predicted_duration < math.inf for row in rows)


def test_forecast_beats_station_weekly_mean_baseline(spark, sample_dir):
    cutoff = forecast.FORECAST_CUTOFF
    week = timedelta(days=7)
    two_hours = timedelta(hours=2)
    windows_sql = """
        SELECT start_station_id, time_bucket(INTERVAL 2 HOUR, starttime) FROM bike_trips
        WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL"""
    counts = Counter(fetch_sql_rows(sample_dir, windows_sql))
    first_day = min(start for _, start in counts).replace(hour=0)
    known_stations = {station for station, start in counts if start < cutoff}
    grid = [
        (station, cutoff + two_hours * i)
        for station in known_stations
        for i in range(84)
    ]

    def weekly_mean(station, start):
        lags = range(1, (start - first_day) // week + 1)
        return statistics.fmean(counts[station, start - week * lag] for lag in lags)

    rows = forecast.station_demand_forecast(spark, sample_dir).collect()
    assert_same_rows([row[:3] for row in rows], [(*key, counts[key]) for key in grid])
    assert all(0 <= row.forecast < math.inf for row in rows)
    squared_error = sum((row.forecast - row.trips) ** 2 for row in rows)
    assert squared_error < sum((weekly_mean(*key) - counts[key]) ** 2 for key in grid)


def test_forecast_uses_only_data_before_cutoff(spark, sample_dir):
    trips_df = bike_trips(spark, sample_dir)
    cutoff = forecast.FORECAST_CUTOFF
    history_df = trips_df.filter(F.col("starttime") < time_literal(cutoff))
    assert_same_rows(
        forecast.forecast_demand(history_df, cutoff).drop("trips").collect(),
        forecast.forecast_demand(trips_df, cutoff).drop("trips").collect(),
    )


def test_forecast_scales_linearly_with_trip_volume(spark, sample_dir):
    def total_per_copy(copies):
        trips_df = bike_trips(spark, sample_dir).selectExpr(
            "*", f"explode(sequence(1, {copies}))"
        )
        forecast_df = forecast.forecast_demand(trips_df, forecast.FORECAST_CUTOFF)
        return forecast_df.agg(F.sum("forecast")).first()[0] / copies

    assert total_per_copy(100) == pytest.approx(total_per_copy(1), rel=0.1)


def test_new_station_forecast_is_at_least_its_weekly_mean(spark):
    cutoff = forecast.FORECAST_CUTOFF
    weekly_trips = [
        make_trip(cutoff - timedelta(weeks=lag), start_station_id=1)
        for lag in range(1, 17)
    ]
    new_station_trips = [
        make_trip(cutoff - timedelta(weeks=1), start_station_id=2)
    ] * 1600
    forecast_df = forecast.forecast_demand(
        create_table_df(spark, "bike_trips", weekly_trips * 4 + new_station_trips),
        cutoff,
    )
    assert (
        sum(row.forecast for row in forecast_df.filter("station_id = 2").collect())
        >= 100
    )
