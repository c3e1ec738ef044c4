"""Tests comparing sketch estimates and approximate quantiles with exact results."""

import json

import pytest

from kerbflow.plans import (
    estimates,
    estimates_sql,
    last_week,
    last_week_sql,
    station_rankings,
    trip_exports,
    trip_exports_sql,
)
from kerbflow.streaming import live_revenue, live_revenue_sql
from tests.support import (
    assert_within_tolerance,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
    write_table,
)


def zip_with_sql_rows(df, data_dir, sql):
    return zip(
        collect_sorted_rows(df), sorted(fetch_sql_rows(data_dir, sql)), strict=True
    )


def test_last_week_daily_estimates_are_within_tolerance(spark, data_dir):
    result_df = last_week.publish_daily_estimate_accuracy(spark, data_dir)
    for row, exact in zip_with_sql_rows(
        result_df, data_dir, last_week_sql.DAILY_DISTINCT_STARTS
    ):
        day, trips, estimate, accuracy, message = row
        assert (day, trips) == exact[:2]
        assert_within_tolerance(estimate, exact[2])
        assert accuracy == estimate / trips * 100
        assert json.loads(message) == [day, accuracy]


def test_json_document_daily_estimates_are_within_tolerance(spark, data_dir):
    result_df = trip_exports.json_array_estimate_accuracy(spark, data_dir)
    for row, exact in zip_with_sql_rows(
        result_df, data_dir, trip_exports_sql.DOCUMENT_DISTINCT_STARTS
    ):
        _, trips, starts, estimate, pct_of_rows, pct_of_starts = row
        assert row[:3] == exact
        assert_within_tolerance(estimate, starts)
        assert (pct_of_rows, pct_of_starts) == (
            estimate / trips * 100,
            estimate / starts * 100,
        )


def test_rolling_weeks_from_stored_sketches(spark, data_dir):
    result_df = estimates.rolling_week_from_daily_sketches(spark, data_dir)
    for row, exact in zip_with_sql_rows(
        result_df, data_dir, estimates_sql.ROLLING_WEEKS
    ):
        assert row[:2] == exact[:2]
        assert_within_tolerance(row[2], exact[2])
        assert_within_tolerance(row[3], exact[3])


def test_reprocessing_overwrites_daily_sketch(spark, tmp_path):
    table = str(tmp_path / "sketches")
    initial = [
        make_trip("2016-01-01T10:00", bikeid=1),
        make_trip("2016-01-02T10:00", bikeid=2),
    ]
    updated = [make_trip("2016-01-02T10:00", bikeid=1), make_trip("2016-01-02T11:00")]
    for name, trips in [("first", initial), ("again", updated)]:
        source = write_table(tmp_path / name, "bike_trips", trips)
        estimates.run_daily_sketches(spark, source, table)
    weeks = collect_sorted_rows(estimates.run_rolling_weeks(spark, table))
    assert [week[1:] for week in weeks] == [(1, 1, 1), (3, 3, 1)]


def test_reports_estimate_error_per_day_and_sketch_size(spark, data_dir):
    rows = estimates.estimate_error_by_sketch_size(spark, data_dir).collect()
    exact = fetch_sql_rows(data_dir, estimates_sql.DAILY_DISTINCT_STARTS)
    expected = [(day, bits, starts) for day, starts in exact for bits in (8, 12, 16)]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for _, bits, starts, estimate, error in rows:
        assert_within_tolerance(
            estimate, starts, {8: 0.35, 12: 0.09, 16: 0.02}[bits], 5
        )
        assert error == pytest.approx((estimate - starts) / starts * 100)


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    starts_df = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2016-01-01 00:00:00' + id * INTERVAL '0.25' SECOND AS starttime"
    )
    for row in estimates.compute_sketch_errors(starts_df, (8, 12, 16)).collect():
        assert_within_tolerance(
            row.estimate, 300_000, {8: 0.35, 12: 0.09, 16: 0.02}[row.register_bits]
        )


def test_streaming_active_ride_estimates_are_within_tolerance(spark, data_dir):
    result_df = live_revenue.stream_active_rides_estimate(spark, data_dir)
    for row, exact in zip_with_sql_rows(
        result_df, data_dir, live_revenue_sql.ACTIVE_RIDES
    ):
        assert row[:3] == exact[:3]
        assert_within_tolerance(row[3], exact[3])


def test_duration_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    sql = """SELECT start_station_name, list(tripduration) FROM bike_trips
                   WHERE start_station_name IS NOT NULL AND tripduration > 0 GROUP BY ALL"""
    result_df = station_rankings.station_duration_percentiles(spark, data_dir)
    for (station, trips, *percentiles), (name, durations) in zip_with_sql_rows(
        result_df, data_dir, sql
    ):
        assert (station, trips) == (name, len(durations))
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            assert value in durations
            assert (
                sum(duration < value for duration in durations)
                <= (quantile + 0.005) * trips
            )
            assert (
                sum(duration <= value for duration in durations)
                >= (quantile - 0.005) * trips
            )
