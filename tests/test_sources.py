"""Test that raw files, catalog tables and Kafka records yield the same rows as archived tables."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from kerbflow import schemas
from kerbflow.plans import trip_exports, trip_exports_sql
from kerbflow.sources import exports, rides, warehouse
from kerbflow.sources.boundaries import read_boundaries
from tests.support import (
    assert_matches_sql,
    at,
    make_bbox_ring,
    write_landing_file,
    polygon,
    collect_sorted_rows,
    write_feature_collection,
)


def read_archived_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_reads_json_lines_directory(spark, data_dir, tmp_path):
    lines = [row["line"] + "\n" for row in read_archived_rows(data_dir, "trip_lines")]
    write_landing_file(tmp_path / "in", "nested/a.jsonl", "".join(lines[::2]))
    (tmp_path / "in" / "b.jsonl.gz").write_bytes(
        gzip.compress("".join(lines[1::2]).encode())
    )
    result = trip_exports.run_busiest_stations(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_matches_sql(result, data_dir, trip_exports_sql.BUSIEST_STATIONS)


def test_landed_at_is_file_modification_time(spark, tmp_path):
    write_landing_file(tmp_path, "a.jsonl", "{}\n", "2016-03-13T02:30:00")
    [line] = exports.read_trip_lines(spark, str(tmp_path)).collect()
    assert line.file_name.endswith("/a.jsonl") and line.landed_at == at(
        "2016-03-13T02:30"
    )


def test_reads_json_array_directory(spark, data_dir, tmp_path):
    for row in read_archived_rows(data_dir, "trip_files"):
        write_landing_file(tmp_path, row["file_name"], row["content"])
    result = trip_exports.run_document_trips_per_day(spark, str(tmp_path))
    assert_matches_sql(result, data_dir, trip_exports_sql.DOCUMENT_TRIPS_PER_DAY)


def test_reads_geojson_feature_collection(spark, sample_dir, tmp_path):
    archived_rows = sorted(
        read_archived_rows(sample_dir, "borough_shapes"),
        key=lambda row: row["feature_no"],
    )
    features = [
        (row["boro_name"], json.loads(row["geometry"])) for row in archived_rows
    ]
    features.append(("Statue", {"type": "Point", "coordinates": [1, 2]}))
    path = write_feature_collection(tmp_path / "boroughs.geojson", features)
    expected = collect_sorted_rows(
        read_boundaries(spark, f"{sample_dir}/borough_shapes.parquet")
    )
    assert collect_sorted_rows(read_boundaries(spark, path)) == [
        *expected,
        (len(archived_rows), "Statue", None),
    ]


def test_read_boundaries_rejects_multiple_files(spark, tmp_path):
    for name in "ab":
        write_feature_collection(
            tmp_path / name, [(name, polygon(make_bbox_ring(0, 0, 1, 1)))]
        )
    with pytest.raises(ValueError, match="one file"):
        read_boundaries(spark, str(tmp_path))


@pytest.mark.parametrize(
    "source", ["table:stored_trips", "sql:SELECT * FROM stored_trips"]
)
def test_catalog_tables_and_queries_are_cast_to_schema(spark, source):
    query = "SELECT 'x' AS other, TIMESTAMP '2016-03-13 02:30:00Z' AS starttime, 5 AS tripduration"
    spark.sql(query).createOrReplaceTempView("stored_trips")
    schema = schemas.select_fields(schemas.BIKE_TRIPS, "tripduration", "starttime")
    trips = warehouse.read_table(spark, source, schema)
    assert trips.dtypes == [("tripduration", "bigint"), ("starttime", "timestamp_ntz")]
    assert collect_sorted_rows(trips) == [(5, at("2016-03-13T02:30"))]


def test_kafka_event_time_is_parsed_from_header(spark):
    timestamps = [
        "1646136000500",
        "2022-03-01T12:00:00.5",
        "2022-03-01T07:00:00.5-05:00",
        "soon",
    ]
    header_lists = [[("id", b"7"), ("ts", ts.encode())] for ts in timestamps] + [None]
    records = spark.createDataFrame(
        [
            (1, i, at("2022-03-01T12:00:03+00:00"), b"{}", headers)
            for i, headers in enumerate(header_lists)
        ],
        """partition int, offset bigint, timestamp timestamp, value binary,
           headers array<struct<key string, value binary>>""",
    )
    event_times = [at("2022-03-01T12:00:00.5")] * 3 + [None, None]
    assert collect_sorted_rows(rides.from_kafka_records(records)) == [
        (2**48 + i, at("2022-03-01T12:00:03"), ts, "{}")
        for i, ts in enumerate(event_times)
    ]
