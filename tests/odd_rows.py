"""Edge-case rows that are added to the sample tables.

All rows are synthetic test data, and the malformed JSON is intentional.
"""

import json
from itertools import count

from tests.support import after, at, make_bbox_ring, message, polygon, make_trip

_ids = count(9_000_000_000_000)

_ROUTE = {
    "start_station_latitude": 1.5,
    "start_station_longitude": 1.5,
    "end_station_latitude": 3.5,
    "end_station_longitude": 3.5,
}


def _make_station_trip(
    start_time, start_station_id, end_station_id, seconds=600, bikeid=-1
):
    return make_trip(
        start_time,
        seconds,
        start_station_id=start_station_id,
        end_station_id=end_station_id,
        bikeid=bikeid,
    )


_BOUNDARY_START_TIMES = """
    2016-02-25T00:00:00 2016-02-25T00:00:00.000001 2016-03-03T23:59:59.999999 2016-03-04T00:00:00
    2016-02-28T10:00:00 2016-02-29T09:00:00 2016-02-29T00:00:00 2016-02-26T06:59:59
    2016-02-26T07:00:00 2016-02-26T09:00:00 2016-02-26T17:00:00 2016-02-26T19:00:00
    2016-03-13T02:30:00 2016-11-06T01:30:00 1969-12-31T23:59:59.500000
""".split()

BIKE_TRIPS = [
    {},
    {},
    *(make_trip(start, **_ROUTE) for start in _BOUNDARY_START_TIMES),
    # Tied trip counts. The last two names sort differently in code point and UTF-16 order.
    *(
        make_trip("2016-02-27T08:00", station=name)
        for name in ["", "a", "A ", "～", "🚲"] * 30
    ),
    *(
        make_trip("2016-02-27T12:00", seconds, **_ROUTE)
        for seconds in (None, 0, -60, 400_000)
    ),
    make_trip("2016-02-27T12:00", 600, stoptime=at("2016-02-27T12:10:01")),
    make_trip("2016-02-27T12:00", 600, stoptime=at("2016-02-27T12:10:01.000001")),
    make_trip("2016-02-27T12:00", **{**_ROUTE, "start_station_latitude": 91.0}),
    make_trip("2016-02-27T12:00", **{**_ROUTE, "start_station_longitude": None}),
    # The only trips on these dates: overnight trips, one ending at midnight, and back-to-back trips.
    make_trip("2016-06-01T23:00", 3 * 3600),
    make_trip("2016-06-01T23:30", 3 * 3600),
    make_trip("2016-06-02T23:00", 3600),
    make_trip("2016-06-03T10:00", 600),
    make_trip("2016-06-03T10:10", 600),
    _make_station_trip("2016-01-05T10:00", 1, 2),
    _make_station_trip("2016-01-05T10:00", 1, 2),
    _make_station_trip("2016-01-05T10:00", None, 3),
    _make_station_trip("2016-01-05T10:00", 1, None),
    _make_station_trip("2016-01-05T10:20", 4, 5),
    _make_station_trip("2016-01-05T10:59:59", 6, 7),
    _make_station_trip("2016-01-05T11:00", 8, 8),
    _make_station_trip("2016-03-05T11:00", 9, 1),
]

_PAYLOADS = [
    '{"meter_increment": 1}',
    ' {"meter_increment" : 1e0,\n"latitude": null} ',
    '{"meter_increment": 1} x',
    '{"meter_increment": 1}{"meter_increment": 2}',
    '{"meter_increment": 1},{"meter_increment": 2}',
    '{"meter_increment": 1,}',
    "{'meter_increment': 1}",
    '[{"meter_increment": 1}]',
    '{"meter_increment": NaN}',
    '{"meter_increment": "1"}',
    '{"meter_increment": true}',
    '{"meter_increment": 1, "latitude": "1.5"}',
    '{"meter_increment": 1, "longitude": [1.5]}',
    '{"meter_increment": 1, "extra": {"latitude": "stale"}, "note": "}"}',
    '{"meter_increment": 1, "ride_id": 17, "point_idx": 0, "ride_status": false}',
    '{"meter_increment": 1, "ride_id": "17", "point_idx": 1.0, "passenger_count": "2"}',
    '{"meter_increment": 1, "ride_id": "", "point_idx": 2, "ride_status": "pick\\u0075p"}',
    "{}",
    "null",
]


def _make_ride_messages(ride_id, *reports):
    return [
        message(next(_ids), ts, publish_time, ride_id=ride_id, **fields)
        for ts, publish_time, fields in reports
    ]


def _make_dropoff_fields(reading):
    return {"ride_status": "dropoff", "meter_reading": reading}


def _make_point_report(index, reading):
    return (
        0,
        1,
        {"point_idx": index, "meter_reading": reading, "latitude": index / 4000},
    )


_PICKUP_FIELDS = {"ride_status": "pickup"}

# Points relative to the "Ring" polygon: on a vertex, on an edge, in the hole, on the hole's edge,
# in the overlap with "unknown", halfway to "Twin", and two distant points.
_POINTS_NEAR_RING = [
    (1, 1),
    (1, 2),
    (2.5, 2.5),
    (2, 2.5),
    (3.75, 3.75),
    (4.002, 2),
    (4.2, 2),
    (0, 0),
]

RIDE_MESSAGES = [
    *({**message(next(_ids), 0), "payload": payload} for payload in _PAYLOADS),
    {**message(next(_ids), 0), "ts": None},
    *(
        message(next(_ids), 299.999, publish_time)
        for publish_time in (299.999, 300, 599.999, 600, 86_700)
    ),
    *(message(next(_ids), 0, longitude=x, latitude=y) for x, y in _POINTS_NEAR_RING),
    *_make_ride_messages(
        "fast clock",
        (40 * 86_400, -40_000, _PICKUP_FIELDS),
        (40 * 86_400 + 9, 50_000, _make_dropoff_fields(3)),
    ),
    *_make_ride_messages("gaps", (0, 1, {}), (600, 601, {}), (300, 899, {})),
    *_make_ride_messages("gaps", (900.001, 901, {}), (1000, 1600, {})),
    *_make_ride_messages(
        "two hours",
        (0, 1, _PICKUP_FIELDS),
        (7200, 7201, _make_dropoff_fields(5)),
        (7200, 7300, _make_dropoff_fields(6)),
    ),
    *_make_ride_messages(
        "too long", (0, 1, _PICKUP_FIELDS), (7200.001, 7201, _make_dropoff_fields(5))
    ),
    *_make_ride_messages(
        "reversed",
        (0, 500, _PICKUP_FIELDS),
        (0, 2, _make_dropoff_fields("much")),
        (-5, 1, _make_dropoff_fields(1)),
    ),
    *_make_ride_messages(
        "blocks",
        *(_make_point_report(index, reading=index) for index in (-2, 4094, 4095)),
        *(_make_point_report(index, reading=9) for index in (4096, 20_000)),
        (0, 0, {"point_idx": 4095, "meter_reading": 0}),
    ),
    *_make_ride_messages("negative", (0, 1, {"point_idx": -1})),
    *_make_ride_messages(
        "date line",
        (0, 1, {**_PICKUP_FIELDS, "latitude": 10.0, "longitude": -179.9995}),
    ),
    {**message(next(_ids), 0), "ts": at("2022-03-13T02:30"), "publish_time": after(0)},
]

_LINES = [
    '{"starttime": "2016-02-29T07:00:00.1234567", "tripduration": 1.0, "start_station_name": 5}',
    '{"starttime": "2016-02-29T07:00:00.0", "tripduration": "5", "start_station_name": "5"}',
    '{"starttime": "2016-02-29T07:00:00", "stoptime": "soon", "start_station_name": "a}b"}',
    '{"starttime": "2016-02-29T07:00:00", "start_station_name": "two\\nlines"}',
    '{"starttime": "2016-02-29T07:00:00"} trailing',
    '{"starttime": "2016-02-29T07:00:00\\n"}',
    '{"starttime": "2016-02-29T07:00:00Z"}',
    '{"starttime": "2016-02-29T24:00:00"}',
    '{"starttime": "2016-02-29T07:00:60"}',
    '{"starttime": "2016-02-29T07:00"}',
    '{"starttime": "2015-02-29T07:00:00"}',
    '{"starttime": "2016-03-13T02:30:00", "start_station_name": ""}',
    '{"starttime": 1456729200}',
]

TRIP_LINES = [
    {
        "line_id": next(_ids),
        "file_name": "x",
        "landed_at": at("2016-02-29T09:59:59"),
        "line": line,
    }
    for line in _LINES
]

_START_TIME_JSON = '{"starttime": "2016-03-13T02:30:00"}'
_DOCUMENTS = [
    f"[{_START_TIME_JSON}, null, 5, [{_START_TIME_JSON}], {json.dumps(_START_TIME_JSON)}, {{}}]",
    f' [ {_START_TIME_JSON} , {{"starttime": "2016-03-13T02:30:00.5"}} ]\n',
    '[{"starttime": "2016-03-13T02:30:00", "note": 1, "note": 2}]',
    f"[{_START_TIME_JSON}] trailing",
    f"[{_START_TIME_JSON}],[{_START_TIME_JSON}]",
    f"[{_START_TIME_JSON},]",
    f"[{_START_TIME_JSON}",
    _START_TIME_JSON,
    "[]",
    "null",
    "",
]

TRIP_FILES = [
    {"file_name": f"odd-{i}", "content": text} for i, text in enumerate(_DOCUMENTS)
]

TOWN_TRIPS = [
    {"trip_id": -1},
    {
        "trip_id": -1,
        "start_time": at("2021-02-25T00:00"),
        "subscriber_type": " DAY pass ",
    },
    {
        "trip_id": -1,
        "start_time": at("2021-02-25T00:01"),
        "subscriber_type": "day pass\t",
    },
    {"trip_id": -2, "start_time": at("2020-02-29T12:00")},
]

BIKE_STATIONS = [
    {"station_id": -1},
    {"station_id": -2, "latitude": 10.0, "longitude": 179.9995, "capacity": 0},
]

_SHAPES = [
    ("Ring", polygon(make_bbox_ring(1, 1, 4, 4), make_bbox_ring(2, 2, 3, 3))),
    ("unknown", polygon(make_bbox_ring(3.5, 3.5, 5, 5)[::-1])),
    ("Twin", polygon(make_bbox_ring(4.004, 1, 4.1, 3))),
]

BOROUGH_SHAPES = [
    {"feature_no": 100 + i, "boro_name": name, "geometry": json.dumps(geometry)}
    for i, (name, geometry) in enumerate(_SHAPES)
]

ROWS_BY_TABLE = {
    "bike_trips": BIKE_TRIPS,
    "ride_messages": RIDE_MESSAGES,
    "trip_lines": TRIP_LINES,
    "trip_files": TRIP_FILES,
    "town_trips": TOWN_TRIPS,
    "bike_stations": BIKE_STATIONS,
    "borough_shapes": BOROUGH_SHAPES,
    "district_shapes": [],
}
