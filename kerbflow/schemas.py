"""Declared schemas of everything the library reads. No schema is ever inferred."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """The named fields of a schema, in the schema's order."""
    unknown = set(names) - set(schema.names)
    if unknown:
        raise ValueError(f"no such fields: {sorted(unknown)}")
    return StructType([field for field in schema if field.name in names])


def to_ddl(schema: StructType) -> str:
    """A schema's columns as SQL text. Unlike ``toDDL``, this needs no session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def shapes(name_column: str) -> StructType:
    """A stored boundary file: each feature's place, name and GeoJSON geometry."""
    return _build_schema(
        **{"feature_no": _BIGINT, name_column: _TEXT, "geometry": _TEXT}
    )


BIKE_TRIPS = _build_schema(
    tripduration=_BIGINT,
    starttime=_TIME,
    stoptime=_TIME,
    start_station_id=_BIGINT,
    start_station_name=_TEXT,
    start_station_latitude=_DOUBLE,
    start_station_longitude=_DOUBLE,
    end_station_id=_BIGINT,
    end_station_name=_TEXT,
    end_station_latitude=_DOUBLE,
    end_station_longitude=_DOUBLE,
    bikeid=_BIGINT,
    usertype=_TEXT,
)

TOWN_TRIPS = _build_schema(
    trip_id=_BIGINT,
    subscriber_type=_TEXT,
    bikeid=_BIGINT,
    start_time=_TIME,
    start_station_id=_BIGINT,
    start_station_name=_TEXT,
    duration_minutes=_BIGINT,
)

BIKE_STATIONS = _build_schema(
    station_id=_BIGINT,
    station_name=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    capacity=IntegerType(),
)

RIDE_MESSAGES = _build_schema(
    message_id=_BIGINT, publish_time=_TIME, ts=_TIME, payload=_TEXT
)

# The JSON object in a taxi message's payload.
METER_REPORT = _build_schema(
    ride_id=_TEXT,
    point_idx=_BIGINT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    meter_reading=_DOUBLE,
    meter_increment=_DOUBLE,
    ride_status=_TEXT,
    passenger_count=_BIGINT,
)

TRIP_LINES = _build_schema(
    line_id=_BIGINT, file_name=_TEXT, landed_at=_TIME, line=_TEXT
)

TRIP_FILES = _build_schema(file_name=_TEXT, content=_TEXT)

# The JSON object that describes a trip in line-delimited files and in array documents.
EXPORTED_TRIP = _build_schema(
    tripduration=_BIGINT,
    starttime=_TIME,
    stoptime=_TIME,
    start_station_name=_TEXT,
    start_station_latitude=_DOUBLE,
    start_station_longitude=_DOUBLE,
    end_station_latitude=_DOUBLE,
    end_station_longitude=_DOUBLE,
)

# The JSON object that describes a trip on a topic.
TRIP_MESSAGE = StructType(
    [field for field in EXPORTED_TRIP if field.name != "start_station_name"]
)

# An exported trip's start as it was written.
START_TEXT = _build_schema(starttime=_TEXT)
