"""Tests for batch job side effects: published messages, logs and table writes."""

import json
import logging
from datetime import timedelta

import pytest

from kerbflow import rules, schemas
from kerbflow.plans import (
    fleet,
    last_week,
    last_week_sql,
    revenue,
    ride_geography,
    station_rankings,
    trip_calendar,
    trip_checks,
    trip_exports,
    trip_exports_sql,
)
from tests.support import (
    after,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_bbox_ring,
    create_table_df,
    write_landing_file,
    message,
    polygon,
    read_published_messages,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
    write_feature_collection,
    write_table,
)


@pytest.fixture
def trips(data_dir):
    return f"{data_dir}/bike_trips.parquet"


@pytest.fixture
def topic(tmp_path):
    return str(tmp_path / "topic")


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, "kerbflow")
    return caplog


@pytest.mark.parametrize(
    "job", [last_week.run_daily_trip_counts, last_week.run_daily_estimate_accuracy]
)
def test_publishes_one_message_per_day_including_leap_day(spark, trips, topic, job):
    days = job(spark, trips, topic, rules.REPORT_DATE).collect()
    assert sorted(read_published_messages(topic)) == sorted(day.message for day in days)
    assert len(days) == 8


def test_report_date_defaults_to_today(spark, trips, topic, monkeypatch):
    monkeypatch.setattr(rules, "today", lambda: rules.REPORT_DATE + timedelta(days=10))
    days = last_week.run_daily_trip_counts(spark, trips, topic).collect()
    assert sorted(day.trip_date for day in days) == [
        f"2016-03-{day:02}" for day in range(7, 14)
    ]


def test_publishes_peak_stations_as_one_message_and_skips_empty_week(
    spark, trips, topic
):
    job = last_week.run_peak_hour_busiest_stations
    assert job(spark, trips, topic, at("1990-01-01")).isEmpty()
    rows = job(spark, trips, topic, rules.REPORT_DATE).collect()
    assert read_published_messages(topic) == [
        ", ".join(row.station for row in sorted(rows))
    ]


def test_most_popular_station_logs_none_for_empty_week(spark, trips, logged):
    top_station_df = last_week.run_most_popular_station(spark, trips, at("1990-01-01"))
    assert collect_sorted_rows(top_station_df) == [(None, 0)]
    assert "Most popular start station: None (0 trips)" in logged.text


def decode_trip(payload):
    fields = json.loads(payload)
    assert list(fields) == schemas.TRIP_MESSAGE.names
    return tuple(
        at(value) if isinstance(value, str) else value for value in fields.values()
    )


def test_trip_replay_is_lossless_and_ordered(spark, data_dir, trips, topic):
    result_df = last_week.run_trip_replay(spark, trips, topic, rules.REPORT_DATE)
    assert_matches_sql(
        result_df.drop("message"), data_dir, last_week_sql.REPLAYED_TRIPS
    )
    rows = result_df.collect()
    assert all(decode_trip(row.message) == row[:-1] for row in rows)
    assert sorted(read_published_messages(topic)) == sorted(row.message for row in rows)

    starts = [
        json.loads(text)["starttime"].replace("02-29", "02-28")
        for text in read_published_messages(topic)
    ]
    assert starts == sorted(starts)
    assert {len(start) for start in starts} == {19, 26}


def test_publishes_first_recent_trips_as_json(spark, trips, topic):
    rows = collect_sorted_rows(
        last_week.run_first_recent_trips(spark, trips, topic, rules.REPORT_DATE)
    )
    assert [decode_trip(text) for text in read_published_messages(topic)] == [
        row[1:-1] for row in rows
    ]


def test_logs_earliest_trips_in_order(spark, trips, logged):
    rows = sorted(trip_checks.run_earliest_trips(spark, trips, 5).collect())
    assert logged.messages == [str(row.asDict()) for row in rows]


def test_town_trips_and_daily_counts_are_sorted(spark, data_dir):
    starts = [
        row.timestamp for row in last_week.recent_town_trips(spark, data_dir).collect()
    ]
    days = [
        row.trip_date
        for row in trip_calendar.trips_per_day_sorted(spark, data_dir).collect()
    ]
    assert starts == sorted(starts) and days == sorted(days)


def test_trip_scan_copies_all_rows_and_logs_once(
    spark, data_dir, trips, tmp_path, logged
):
    trip_checks.run_trip_scan(spark, trips, str(tmp_path))
    copied_rows = spark.read.parquet(str(tmp_path)).drop("commit").collect()
    assert_same_rows(copied_rows, fetch_sql_rows(data_dir, "FROM bike_trips"))
    assert len(logged.messages) == 1 and f"'trips': {len(copied_rows)}" in logged.text


def test_publishes_one_message_per_peak_window(spark, trips, topic):
    windows = station_rankings.run_peak_window_messages(spark, trips, topic).collect()
    assert sorted(read_published_messages(topic)) == sorted(
        window.message for window in windows
    )


def test_publishes_one_station_ranking_per_window(spark, data_dir, topic):
    source = f"{data_dir}/trip_lines.parquet"
    rows = collect_sorted_rows(trip_exports.run_busiest_stations(spark, source, topic))
    assert rows == [
        (at(window["window_start"]), at(window["window_end"]), *station.values())
        for window in map(json.loads, sorted(read_published_messages(topic)))
        for station in window["stations"]
    ]


def test_publishes_average_durations_including_nulls(spark, data_dir, topic):
    result_df = trip_exports.run_average_duration(
        spark, f"{data_dir}/trip_lines.parquet", topic
    )
    assert_matches_sql(
        result_df.drop("message"), data_dir, trip_exports_sql.AVERAGE_DURATIONS
    )
    rows = collect_sorted_rows(result_df)
    assert any(average is None for *_, average, _ in rows)
    assert list(map(json.loads, sorted(read_published_messages(topic)))) == [
        {"window_start": start.isoformat(), "month": month, "average_duration": average}
        for start, month, _, average, _ in rows
    ]


def test_logs_rejected_input_counts(spark, tmp_path, topic, logged):
    # These synthetic files are intentionally malformed.
    write_landing_file(
        tmp_path / "lines", "a", '\n{"starttime": \n{"starttime": null}\n'
    )
    write_landing_file(tmp_path / "documents", "a", "[null, {}, 3]")
    write_landing_file(tmp_path / "documents", "b", "[{")
    assert trip_exports.run_busiest_stations(
        spark, str(tmp_path / "lines"), topic
    ).isEmpty()
    assert trip_exports.run_document_trips_per_hour(
        spark, str(tmp_path / "documents")
    ).isEmpty()
    assert "{'bad_json': 2, 'bad_start': 1}" in logged.text
    assert "{'unreadable': 1, 'bad_element': 3}" in logged.text


def test_detects_station_outage_but_ignores_low_traffic_and_system_closure(spark):
    open_days = [day for day in range(1, 31) if day != 25]
    days = {
        1: open_days * 9,
        2: [day for day in open_days if not 10 <= day <= 13] * 9,
        3: [1, 30],
    }
    trips = [
        make_trip(f"2016-01-{day:02}T10:00", start_station_id=station)
        for station in days
        for day in days[station]
    ]
    [outage] = fleet.find_outages(
        create_table_df(spark, "bike_trips", trips), 15
    ).collect()
    assert (outage.station_id, outage.first_day.day, outage.last_day.day) == (2, 10, 13)


def test_boundary_load_overwrites_existing_rings(spark, tmp_path):
    def load_boundaries(*rings):
        boroughs = write_feature_collection(
            tmp_path / f"b{len(rings)}", [("B", polygon(*rings))]
        )
        districts = write_feature_collection(tmp_path / "d", [], "district_name")
        return ride_geography.run_boundary_load(
            spark, boroughs, districts, str(tmp_path / "rings")
        )

    assert (
        load_boundaries(make_bbox_ring(0, 0, 3, 3), make_bbox_ring(1, 1, 2, 2)).count()
        == 2
    )
    [ring] = load_boundaries(make_bbox_ring(0, 0, 4, 4)[::-1]).collect()
    assert ring.clockwise and ring.coordinates == make_bbox_ring(0, 0, 4, 4)[::-1]


def test_backfill_overwrites_only_complete_windows_in_range(spark, tmp_path):
    messages = [message(1, 0), message(2, 1, 600, meter_increment=2), message(3, 300)]
    source = write_table(tmp_path / "archive", "ride_messages", messages)
    table = str(tmp_path / "table")

    def backfill(borough, **time_range):
        shapes = write_feature_collection(
            tmp_path / borough, [(borough, polygon(make_bbox_ring(0, 0, 2, 2)))]
        )
        return collect_sorted_rows(
            revenue.run_revenue_backfill(spark, source, shapes, table, **time_range)
        )

    first = (3.0, after(0), after(300), 2.0)
    second = (1.0, after(300), after(600), 0.0)
    assert backfill("Old") == backfill("Old") == [("Old", *second), ("Old", *first)]
    assert collect_sorted_rows(spark.read.parquet(table).select("value")) == [
        (1.0,),
        (3.0,),
    ]
    assert backfill("New", until=after(300)) == [("New", *first), ("Old", *second)]
    assert [
        row.borough for row in revenue.run_revenue_report(spark, table).collect()
    ] == [
        "Old",
        "New",
    ]
    with pytest.raises(ValueError, match="inside a window of 300 seconds"):
        backfill("New", since=after(10))
