"""DuckDB reference queries for :mod:`kerbflow.streaming.ingest`."""

from kerbflow.plans.shared_sql import DOCUMENTS, LINES, REPORTS

LOADED_MESSAGES = f"""
    WITH {REPORTS}
    SELECT message_id, publish_time, ts, status, ride_id, point_idx, latitude, longitude,
           meter_reading, meter_increment, ride_status, passenger_count
    FROM reports
    UNION ALL BY NAME
    SELECT message_id, publish_time, ts, status FROM decoded WHERE status <> 'ok'
"""

LOADED_LINES = f"""
    WITH {LINES}
    SELECT line_id, status, tripduration, starttime, stoptime, start_station_name,
           start_station_latitude, start_station_longitude,
           end_station_latitude, end_station_longitude
    FROM valid_lines
    UNION ALL BY NAME
    SELECT line_id, status FROM decoded_lines WHERE status <> 'ok'
"""

FILE_REPORT = f"""
    WITH {DOCUMENTS}
    SELECT f.file_name, readable, count(starttime) AS trips,
           count(e.file_name) - count(starttime) AS rejected,
           min(starttime) AS first_start, max(starttime) AS last_start
    FROM (SELECT file_name, body IS NOT NULL AS readable FROM parsed_files) f
    LEFT JOIN elements e ON e.file_name = f.file_name
    GROUP BY f.file_name, readable
"""
