"""Helpers for building synthetic test tables and comparing results with DuckDB."""

import contextlib
import io
import json
import math
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbflow import schemas

TABLE_SCHEMAS = {
    "bike_trips": schemas.BIKE_TRIPS,
    "town_trips": schemas.TOWN_TRIPS,
    "bike_stations": schemas.BIKE_STATIONS,
    "ride_messages": schemas.RIDE_MESSAGES,
    "trip_lines": schemas.TRIP_LINES,
    "trip_files": schemas.TRIP_FILES,
    "borough_shapes": schemas.shapes("boro_name"),
    "district_shapes": schemas.shapes("district_name"),
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

NOON = datetime(2022, 3, 1, 12)


def at(text):
    return datetime.fromisoformat(text)


def after(seconds):
    """Return the timestamp `seconds` after NOON, the base time for the taxi tests."""
    return NOON + timedelta(seconds=seconds)


def make_trip(start, seconds=600, station="A", **columns):
    start = at(start) if isinstance(start, str) else start
    stop = start + timedelta(seconds=seconds) if start and seconds is not None else None
    time_fields = {"starttime": start, "stoptime": stop, "tripduration": seconds}
    return {**time_fields, "start_station_name": station, **columns}


def message(message_id, ts, publish_offset=None, **fields):
    """Build a taxi message with event and publish times given in seconds after NOON."""
    payload = {"latitude": 1.5, "longitude": 1.5, "meter_increment": 1.0, **fields}
    return {
        "message_id": message_id,
        "ts": after(ts),
        "publish_time": after(ts if publish_offset is None else publish_offset),
        "payload": json.dumps(payload),
    }


def make_bbox_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings):
    return {"type": "Polygon", "coordinates": list(rings)}


def write_feature_collection(path, features, name_property="boro_name"):
    """Write (name, geometry) pairs as a GeoJSON file."""
    collection = {
        "type": "FeatureCollection",
        "features": [
            {
                "type": "Feature",
                "properties": {name_property: name, "code": 7},
                "geometry": shape,
            }
            for name, shape in features
        ],
    }
    Path(path).write_text(json.dumps(collection, indent=1), encoding="utf-8")
    return str(path)


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )
    return str(path)


def write_dataset(folder, **tables):
    """Write every table to `folder` as Parquet, leaving unspecified tables empty."""
    for table in TABLE_SCHEMAS:
        write_table(Path(folder, f"{table}.parquet"), table, tables.get(table, []))
    return str(folder)


def write_stream_file(folder, table, rows):
    """Atomically add a file with the latest modification time to a streaming source directory."""
    file_index = len(os.listdir(folder))
    staging_path = Path(
        write_table(Path(folder, f"_{file_index}.parquet"), table, rows)
    )
    os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
    staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))


def write_landing_file(folder, name, text, landed_at=None):
    """Write a text file, optionally setting its modification time to `landed_at` (UTC)."""
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    if landed_at:
        mtime = at(f"{landed_at}+00:00").timestamp()
        os.utime(path, (mtime, mtime))


def read_published_messages(folder):
    """Return the messages published to `folder`, ordered by commit and file."""
    files = sorted(Path(folder).glob("[!._]*"))
    return [
        line
        for path in files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def create_table_df(spark, table, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table])


def collect_sorted_rows(df):
    return _sort_rows(tuple(row) for row in df.collect())


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    cursor = connect_duckdb(data_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower()))
        for name, duckdb_type, *_ in cursor.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), cursor.fetchall())


def assert_same_rows(actual, expected):
    """Assert multiset equality, allowing for floating-point error from summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected)


def assert_within_tolerance(estimate, exact, rel_tol=0.02, abs_tol=2):
    assert abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows):
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def get_physical_plan(df):
    """Return the current physical plan, which is the final AQE plan once an action has run."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]
