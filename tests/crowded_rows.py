"""Random low-cardinality synthetic tables with frequent ties, duplicates and boundary values."""

import json
import random
from datetime import timedelta

from tests.odd_rows import BOROUGH_SHAPES
from tests.support import at, message

_DELAYS = [-9000, -1, 0, 0, 1, 4, 5, 299, 300, 599, 600, 601, 86_399, 86_400]
_NAMES = [None, "", *"abcdefghijklm"]
_COORDINATES = [None, 0.0, 1.0, 1.001, 1.003, 1.5, 2.0, 2.5, 3.75, 4.002]


def generate_dense_tables(seed):
    rng = random.Random(seed)
    trips = [_generate_trip(rng) for _ in range(1500)]
    return {
        "ride_messages": _generate_messages(rng),
        "bike_trips": trips + rng.choices(trips, k=300),
        "trip_lines": [
            _generate_trip_line(rng, line_id, rng.choice(trips))
            for line_id in range(2500)
        ],
        "borough_shapes": BOROUGH_SHAPES,
    }


def _generate_messages(rng):
    def generate_event():
        return rng.randrange(200) * 150 + rng.choice([0, 0, 0, 0.001]), {
            "ride_id": rng.choice([None, "stuck", "stuck", f"r{rng.randrange(40)}"]),
            "point_idx": rng.choice([None, -1, 0, 1, 2, 3, 4095, 4096, 4097]),
            "latitude": rng.choice(_COORDINATES),
            "longitude": rng.choice(_COORDINATES),
            "meter_reading": rng.choice([None, "x", 1, 2, 3]),
            "meter_increment": rng.choice([None, -1, 0, 0.5, 1, 1]),
            "ride_status": rng.choice([None, "pickup", "enroute", "dropoff"]),
        }

    events = rng.choices([generate_event() for _ in range(1500)], k=3000)
    messages = [
        message(message_id, ts, ts + rng.choice(_DELAYS), **fields)
        for message_id, (ts, fields) in enumerate(events)
    ]
    return messages + rng.choices(messages, k=300)


def _generate_trip(rng):
    day = rng.choice([0, 3, 4, 8, 12])
    half_hour = rng.choice([0, 13, 14, 17, 18, 34, 47])
    start = at("2016-02-25") + timedelta(days=day, minutes=30 * half_hour)
    stop = start + timedelta(minutes=30 * rng.choice([-1, 0, 1, 1, 4, 100]))
    row = {
        "tripduration": rng.choice([-5, 0, 1799, 1800, 1802, 7200]),
        "starttime": start,
        "stoptime": stop,
        "bikeid": rng.randrange(9),
        "usertype": rng.choice(["member", "casual", ""]),
    }
    for prefix in ("start", "end"):
        row[f"{prefix}_station_id"] = rng.randrange(25)
        row[f"{prefix}_station_name"] = rng.choice(_NAMES)
        row[f"{prefix}_station_latitude"] = rng.choice(_COORDINATES)
        row[f"{prefix}_station_longitude"] = rng.choice(_COORDINATES)
    return {name: value for name, value in row.items() if rng.random() > 0.05}


def _generate_trip_line(rng, line_id, trip):
    delay_hours = rng.choice([0, 0.5, 2, 3, 3.5, 4, 70])
    return {
        "line_id": line_id,
        "file_name": str(line_id),
        "landed_at": trip.get("starttime", at("2016-03-01"))
        + timedelta(hours=delay_hours),
        "line": json.dumps(trip, default=lambda ts: ts.isoformat()),
    }
