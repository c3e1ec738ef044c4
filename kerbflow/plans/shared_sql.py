"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs).

The queries run against views named after the tables. They favour obvious correctness over speed
and use none of the library's optimizations (grids, bands, blocks or envelopes).
"""

PEAK_HOUR = "hour(starttime) IN (7, 8, 17, 18)"


def strict_json(text: str, json_type: str) -> str:
    """Build SQL that returns ``text`` if it is strict JSON of ``json_type``, otherwise null.

    DuckDB's own validation accepts NaN and trailing commas.
    """
    strings_masked = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"""
        CASE WHEN json_valid({text}) THEN CASE
            WHEN json_type({text}) = '{json_type}'
             AND NOT regexp_matches({strings_masked}, '(?i)nan|inf|,\s*[\]}}]') THEN {text}
        END END"""


def json_field(document: str, name: str, sql_type: str) -> str:
    """Build SQL to extract a top-level field, or null if its JSON type doesn't fit ``sql_type``."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return f"""
        CASE WHEN json_type({document}, '$.{name}') IN ({json_types[sql_type]})
             THEN try_cast(json_extract_string({document}, '$.{name}') AS {sql_type}) END"""


def iso_time(text: str, allow_fraction: bool) -> str:
    """Build SQL to parse ``text`` as a YYYY-MM-DDTHH:MM:SS timestamp, or null if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        + r"(\.\d+)?" * allow_fraction
    )
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMP), NULL)"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Build SQL for the start of the epoch-aligned window containing ``timestamp``."""
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {timestamp}, TIMESTAMP '1970-01-01')"
    )


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build SQL for the great-circle distance in km between two non-null positions."""
    return f"""
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
            + cos(radians({lat1})) * cos(radians({lat2}))
            * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


def edges(shapes_table: str, name_col: str) -> str:
    """Build the ``edges`` CTE, with one row per edge of each polygon ring in ``shapes_table``."""
    return f"""
    rings AS (
        SELECT feature_no, {name_col} AS name, unnest(
            CASE WHEN (geometry ->> 'type') = 'Polygon'
                 THEN (geometry -> 'coordinates')::DOUBLE[][][]
                 ELSE flatten((geometry -> 'coordinates')::DOUBLE[][][][]) END) AS ring
        FROM {shapes_table}),
    edges AS MATERIALIZED (
        SELECT feature_no, name, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (SELECT feature_no, name, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings))"""


def locate(
    cte_name: str, points: str, name: str, x: str = "longitude", y: str = "latitude"
) -> str:
    """Build a point-in-polygon join as the CTE ``cte_name``, using ray casting.

    Adds the containing feature's name and number to ``points`` as ``{name}`` and ``{name}_no``.
    """
    return f"""
    {cte_name}_hits AS (
        SELECT x, y, min(feature_no) AS feature_no, arg_min(name, feature_no) AS name
        FROM (
            SELECT x, y, feature_no, name
            FROM (SELECT DISTINCT {x} AS x, {y} AS y FROM {points})
            JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
            GROUP BY ALL
            HAVING count(*) FILTER (
                       (y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
               AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                               AND x BETWEEN least(x1, x2) AND greatest(x1, x2)))
        GROUP BY ALL),
    {cte_name} AS (
        SELECT p.*, h.feature_no AS {name}_no, coalesce(h.name, 'unknown') AS {name}
        FROM {points} p LEFT JOIN {cte_name}_hits h ON p.{x} = h.x AND p.{y} = h.y)"""


BOROUGH_EDGES = edges("borough_shapes", "boro_name")

TIMED_TRIPS = """
    timed AS (SELECT * FROM bike_trips WHERE starttime IS NOT NULL AND tripduration IS NOT NULL)"""

LAST_WEEK = """
    whole_week AS (
        SELECT * FROM bike_trips
        WHERE starttime + INTERVAL 6 YEAR > TIMESTAMP '2022-02-25'
          AND starttime + INTERVAL 6 YEAR < TIMESTAMP '2022-03-04'),
    last_week AS (SELECT * FROM whole_week WHERE tripduration IS NOT NULL)"""

REPORTS = f"""
    decoded AS MATERIALIZED (
        SELECT message_id, publish_time, ts, payload,
               {json_field("body", "ride_id", "VARCHAR")} AS ride_id,
               {json_field("body", "point_idx", "BIGINT")} AS point_idx,
               {json_field("body", "latitude", "DOUBLE")} AS latitude,
               {json_field("body", "longitude", "DOUBLE")} AS longitude,
               {json_field("body", "meter_reading", "DOUBLE")} AS meter_reading,
               {json_field("body", "meter_increment", "DOUBLE")} AS meter_increment,
               {json_field("body", "ride_status", "VARCHAR")} AS ride_status,
               {json_field("body", "passenger_count", "BIGINT")} AS passenger_count,
               CASE WHEN body IS NULL THEN 'bad_json'
                    WHEN ts IS NULL THEN 'no_time'
                    WHEN latitude IS NULL AND json_type(body, '$.latitude') <> 'NULL'
                      OR longitude IS NULL AND json_type(body, '$.longitude') <> 'NULL'
                    THEN 'bad_position'
                    WHEN meter_increment IS NULL THEN 'bad_increment'
                    ELSE 'ok' END AS status
        FROM (SELECT *, {strict_json("payload", "OBJECT")} AS body FROM ride_messages)),
    reports AS (
        SELECT *, {time_bucket("ts", 300)} AS window_start,
               window_start + INTERVAL 300 SECOND AS window_end,
               publish_time >= window_end + INTERVAL 300 SECOND AS is_too_late
        FROM decoded WHERE status = 'ok')"""

LOCATED_REPORTS = (
    f"{REPORTS}, {BOROUGH_EDGES}, {locate('located', 'reports', 'borough')}"
)

LINES = f"""
    decoded_lines AS MATERIALIZED (
        SELECT line_id, landed_at,
               {json_field("body", "tripduration", "BIGINT")} AS tripduration,
               {json_field("body", "starttime", "VARCHAR")} AS start_text,
               {json_field("body", "stoptime", "VARCHAR")} AS stop_text,
               {iso_time("start_text", allow_fraction=True)} AS starttime,
               {iso_time("stop_text", allow_fraction=True)} AS stoptime,
               {json_field("body", "start_station_name", "VARCHAR")} AS start_station_name,
               {json_field("body", "start_station_latitude", "DOUBLE")} AS start_station_latitude,
               {json_field("body", "start_station_longitude", "DOUBLE")} AS start_station_longitude,
               {json_field("body", "end_station_latitude", "DOUBLE")} AS end_station_latitude,
               {json_field("body", "end_station_longitude", "DOUBLE")} AS end_station_longitude,
               CASE WHEN body IS NULL THEN 'bad_json'
                    WHEN starttime IS NULL THEN 'bad_start'
                    ELSE 'ok' END AS status
        FROM (SELECT *, {strict_json("line", "OBJECT")} AS body FROM trip_lines)),
    valid_lines AS (SELECT * FROM decoded_lines WHERE status = 'ok')"""

DOCUMENTS = f"""
    parsed_files AS MATERIALIZED (
        SELECT file_name, {strict_json("content", "ARRAY")} AS body FROM trip_files),
    elements AS (
        SELECT file_name, {json_field("element", "starttime", "VARCHAR")} AS start_text,
               {iso_time("start_text", allow_fraction=False)} AS starttime
        FROM (SELECT file_name, unnest(json_extract(body, '$[*]')) AS element FROM parsed_files)),
    document_trips AS (SELECT * FROM elements WHERE starttime IS NOT NULL)"""
