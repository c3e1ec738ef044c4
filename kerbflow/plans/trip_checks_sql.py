"""DuckDB reference queries for :mod:`kerbflow.plans.trip_checks`."""

from kerbflow.plans.shared_sql import LINES

EARLIEST_TRIPS = """
    SELECT row_number() OVER (
               ORDER BY starttime + INTERVAL 1 YEAR, starttime, tripduration, stoptime,
                        start_station_id, start_station_name, start_station_latitude,
                        start_station_longitude, end_station_id, end_station_name,
                        end_station_latitude, end_station_longitude, bikeid, usertype
           )::INT AS row_no, *
    FROM bike_trips WHERE starttime IS NOT NULL QUALIFY row_no <= 100
"""

TRIP_SCAN_METRICS = """
    SELECT count(*) AS trips, count(*) - count(starttime) AS null_starts,
           count(*) - count(tripduration) AS null_durations,
           count(*) - count(start_station_name) AS null_stations,
           min(starttime) AS first_start, max(starttime) AS last_start,
           min(tripduration) AS min_duration, max(tripduration) AS max_duration
    FROM bike_trips
"""

DAILY_QUALITY_ISSUES = """
    SELECT starttime::DATE AS trip_date, count(*) AS trips, count(*) - count(DISTINCT t) AS repeats,
           count(*) FILTER (tripduration IS NULL) AS no_duration,
           count(*) FILTER (tripduration <= 0) AS bad_duration,
           count(*) FILTER (
               abs((epoch_us(stoptime) - epoch_us(starttime)) / 1e6 - tripduration) > 1
           ) AS time_mismatch,
           count(*) FILTER (coalesce(start_station_name, '') = '') AS no_station,
           count(*) FILTER (
               start_station_latitude IS NULL OR start_station_longitude IS NULL
               OR start_station_latitude = 0 AND start_station_longitude = 0) AS no_position
    FROM bike_trips t GROUP BY trip_date
"""

EXPORT_RECONCILIATION = f"""
    WITH {LINES},
    in_export AS (
        SELECT date_trunc('second', starttime) AS starttime, start_station_name, tripduration
        FROM valid_lines),
    in_warehouse AS (
        SELECT date_trunc('second', starttime) AS starttime, start_station_name, tripduration
        FROM bike_trips
        WHERE starttime::DATE BETWEEN (SELECT min(starttime)::DATE FROM in_export)
                                  AND (SELECT max(starttime)::DATE FROM in_export)),
    sides AS (
        SELECT starttime, 'warehouse' AS side FROM in_warehouse
        UNION ALL SELECT starttime, 'export' FROM in_export
        UNION ALL SELECT starttime, 'both' FROM (FROM in_warehouse INTERSECT ALL FROM in_export))
    SELECT starttime::DATE AS trip_date, count(*) FILTER (side = 'warehouse') AS warehouse_trips,
           count(*) FILTER (side = 'export') AS export_trips,
           count(*) FILTER (side = 'both') AS "matched",
           warehouse_trips - "matched" AS missing, export_trips - "matched" AS extra
    FROM sides GROUP BY trip_date
"""
