"""DuckDB reference queries for :mod:`kerbflow.plans.trip_exports`."""

from kerbflow.plans.shared_sql import DOCUMENTS, LINES, PEAK_HOUR, time_bucket

BUSIEST_STATIONS = f"""
    WITH {LINES}
    SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end,
           row_number() OVER (PARTITION BY window_start ORDER BY trips DESC, station)::INT AS rank,
           station, trips
    FROM (SELECT {time_bucket("starttime", 7200)} AS window_start, start_station_name AS station,
                 count(*) AS trips
          FROM valid_lines WHERE start_station_name IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10
"""

DOCUMENT_TRIPS_PER_DAY = f"""
    WITH {DOCUMENTS}
    SELECT strftime(starttime, '%Y-%m-%d') AS trip_date, count(*) AS trips
    FROM document_trips GROUP BY ALL
"""

DOCUMENT_TRIPS_PER_HOUR = f"""
    WITH {DOCUMENTS}
    SELECT strftime(starttime, '%Y-%m-%dT%H') AS trip_hour, count(*) AS trips
    FROM document_trips GROUP BY ALL
"""

START_TIME_FIELDS = f"""
    WITH {LINES}
    SELECT line_id,
           CASE WHEN starttime IS NULL THEN 'invalid'
                WHEN length(start_text) = 19 THEN 'strict' ELSE 'fraction' END AS form,
           starttime, epoch_us(starttime) / 1e6 AS epoch_seconds,
           strftime(starttime, '%Y-%m-%d') AS trip_date, month(starttime)::INT AS month,
           hour(starttime)::INT AS hour, {PEAK_HOUR} AS is_peak
    FROM decoded_lines
"""

# The message column is omitted because its exact formatting is unspecified.
AVERAGE_DURATIONS = f"""
    WITH {LINES}
    SELECT {time_bucket("starttime", 600)} AS window_start, month(starttime)::INT AS month,
           count(*) AS trips, avg(tripduration) AS average_duration
    FROM valid_lines GROUP BY ALL
"""

# Exact counts to compare with the job's estimates.
DOCUMENT_DISTINCT_STARTS = f"""
    WITH {DOCUMENTS}
    SELECT strftime(starttime, '%Y-%m-%d') AS trip_date, count(*) AS trips,
           count(DISTINCT starttime) AS distinct_starts
    FROM document_trips GROUP BY ALL
"""
