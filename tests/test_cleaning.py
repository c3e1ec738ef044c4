"""Tests for trip cleaning, station history and ride track repair, using synthetic data."""

import random
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from kerbflow import schemas
from kerbflow.operators.sequences import with_neighbours
from kerbflow.plans.rides import repair_tracks
from kerbflow.plans.trip_cleaning import (
    clean_trips,
    run_station_history,
    run_trip_cleaning,
)
from kerbflow.sources.warehouse import read_table
from tests.support import (
    at,
    create_table_df,
    message,
    collect_sorted_rows,
    make_trip,
    write_table,
)

START = "2016-02-20T10:00:00"
STATIONS = [
    {"station_id": station_id, "station_name": name}
    for station_id, name in [(1, "A"), (2, "Twin"), (3, "Twin"), (4, None)]
]


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_cleaning_fills_ids_only_from_unique_exact_names_and_truncates_durations(spark):
    trips = [
        make_trip(START, None, stoptime=at(f"{START}.9"), bikeid=1),
        make_trip(START, None, stoptime=at("2016-02-20T09:59:58.5"), bikeid=2),
        make_trip(START, station="Twin", bikeid=3),
        make_trip(START, station="a", bikeid=4),
        make_trip(START, station="Old", start_station_id=1, bikeid=5),
        make_trip(START, station="A", start_station_id=4, bikeid=6),
        make_trip(None, 0, None, bikeid=7),
    ]
    stations_df = create_table_df(spark, "bike_stations", STATIONS)
    cleaned_df = clean_trips(create_table_df(spark, "bike_trips", trips), stations_df)
    columns = (
        "bikeid",
        "status",
        "tripduration",
        "start_station_id",
        "start_station_name",
    )
    assert collect_sorted_rows(cleaned_df.select(*columns)) == [
        (1, "bad_duration", 0, 1, "A"),
        (2, "bad_duration", -1, 1, "A"),
        (3, "no_station", 600, None, "Twin"),
        (4, "no_station", 600, None, "a"),
        (5, "ok", 600, 1, "A"),
        (6, "ok", 600, 4, "A"),
        (7, "no_start", 0, None, None),
    ]


def test_cleaning_rerun_adds_only_new_trips_and_output_is_readable_as_trips(
    spark, tmp_path
):
    stations_path = write_table(
        tmp_path / "stations.parquet", "bike_stations", STATIONS
    )
    source, table, quarantine = (
        str(tmp_path / name) for name in ("in", "out/ok", "out/bad")
    )
    # The third trip matches the first two only after they are repaired, so it is not deduplicated.
    trips = [
        make_trip(START),
        make_trip(START),
        make_trip(START, start_station_id=1),
        make_trip(None),
    ]
    write_table(f"{source}/1.parquet", "bike_trips", trips)

    def run_job():
        stored_df = run_trip_cleaning(spark, source, stations_path, table, quarantine)
        return collect_sorted_rows(
            stored_df.select("status", "copies")
        ), list_parquet_files(tmp_path / "out")

    first_run = run_job()
    assert first_run[0] == [("no_start", 1), ("ok", 1), ("ok", 2)]
    assert run_job() == first_run
    write_table(f"{source}/2.parquet", "bike_trips", [make_trip(START, 60)])
    run_job()
    valid_df = read_table(spark, table, schemas.BIKE_TRIPS)
    assert collect_sorted_rows(valid_df.select("tripduration")) == [
        (60,),
        (600,),
        (600,),
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine).select("status")) == [
        ("no_start",)
    ]


def test_station_history_merges_name_variants_and_gaps_and_writes_only_on_change(
    spark, tmp_path
):
    def make_row(day, name):
        position = {"start_station_latitude": 1.0, "start_station_longitude": 0.0}
        return make_trip(
            f"2016-02-{day}T10:00:00", station=name, start_station_id=7, **position
        )

    def run_job():
        history_df = run_station_history(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        versions_df = history_df.select("version", "station_name", "valid_to", "trips")
        return collect_sorted_rows(versions_df), list_parquet_files(tmp_path / "out")

    trips = [
        make_row(10, "Café "),
        make_row(10, "CAFÉ"),
        make_row(10, "Bay"),
        make_row(15, "café"),
    ]
    write_table(
        tmp_path / "in/1.parquet",
        "bike_trips",
        [*trips, make_row(16, "Z"), make_row(16, "Bay")],
    )
    first_run = run_job()
    assert first_run[0] == [(1, "café", date(2016, 2, 16), 4), (2, "bay", None, 2)]
    assert run_job() == first_run
    write_table(
        tmp_path / "in/2.parquet",
        "bike_trips",
        [make_row(17, " "), make_row(18, "Café")],
    )
    assert run_job()[0][1:] == [(2, "bay", date(2016, 2, 18), 2), (3, "café", None, 1)]


def test_with_neighbours_skips_all_null_blocks(spark):
    rng = random.Random(5)
    rows = [
        (key, position, position if rng.random() < non_null_rate else None)
        for key, non_null_rate in enumerate([0, 0.05, 0.5, 1])
        for position in range(-40, 40)
    ]
    expected = []
    for key, position, value in rows:
        values = [v for k, _, v in rows if k == key and v is not None]
        previous_value = max((v for v in values if v < position), default=None)
        next_value = min((v for v in values if v > position), default=None)
        expected.append((key, position, value, previous_value, next_value))
    input_df = spark.createDataFrame(rows, "key int, place int, value int")
    blocked_df = input_df.withColumn("block", F.shiftright("place", 2))
    result_df = with_neighbours(blocked_df, ["key"], "place", "block", F.col("value"))
    assert collect_sorted_rows(result_df.drop("block")) == expected


def test_track_repair_interpolates_by_point_index_across_blocks_without_extrapolating(
    spark,
):
    latitudes = {
        -1: None,
        0: 1.0,
        4096: 9.0,
        8192: None,
        16384: 1 + 1 / 32,
        16385: None,
    }
    messages = [
        message(index, 0, ride_id="r", point_idx=index, latitude=latitude)
        for index, latitude in latitudes.items()
    ]
    track_df = repair_tracks(create_table_df(spark, "ride_messages", messages))
    assert collect_sorted_rows(
        track_df.select("point_idx", "fault", "latitude", "longitude")
    ) == [
        (-1, "missing", None, None),
        (0, "none", 1.0, 1.5),
        (4096, "jump", 1 + 1 / 128, 1.5),
        (8192, "missing", 1 + 1 / 64, 1.5),
        (16384, "none", 1 + 1 / 32, 1.5),
        (16385, "missing", None, None),
    ]
