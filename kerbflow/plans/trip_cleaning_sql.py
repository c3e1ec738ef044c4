"""DuckDB reference queries for :mod:`kerbflow.plans.trip_cleaning`."""

CLEAN_TRIPS = """
    WITH different AS (SELECT *, count(*) AS copies FROM bike_trips GROUP BY ALL),
    unshared AS (
        SELECT station_name, min(station_id) AS station_id
        FROM bike_stations GROUP BY ALL HAVING count(*) = 1),
    repaired AS (
        SELECT t.* REPLACE (
            coalesce(tripduration, (epoch_us(stoptime) - epoch_us(starttime)) // 1000000)
                AS tripduration,
            coalesce(start_station_id, s.station_id) AS start_station_id,
            coalesce(end_station_id, e.station_id) AS end_station_id)
        FROM different t
        LEFT JOIN unshared s ON s.station_name = start_station_name
        LEFT JOIN unshared e ON e.station_name = end_station_name)
    SELECT CASE WHEN starttime IS NULL THEN 'no_start'
                WHEN coalesce(tripduration, 0) <= 0 THEN 'bad_duration'
                WHEN start_station_id IS NULL THEN 'no_station'
                ELSE 'ok' END AS status,
           copies, tripduration, starttime, stoptime,
           start_station_id, coalesce(s.station_name, start_station_name) AS start_station_name,
           end_station_id, coalesce(e.station_name, end_station_name) AS end_station_name, bikeid
    FROM repaired
    LEFT JOIN bike_stations s ON s.station_id = start_station_id
    LEFT JOIN bike_stations e ON e.station_id = end_station_id
"""

STATION_VERSIONS = """
    WITH sightings AS (
        SELECT start_station_id AS station_id, starttime::DATE AS day,
               nfc_normalize(lower(trim(start_station_name, ' '))) AS station_name,
               start_station_latitude AS latitude, start_station_longitude AS longitude,
               count(*) AS seen
        FROM bike_trips GROUP BY ALL),
    states AS (
        SELECT *, sum(seen) OVER (PARTITION BY station_id, day) AS trips
        FROM sightings
        WHERE station_id IS NOT NULL AND day IS NOT NULL AND station_name <> ''
          AND latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
        QUALIFY row_number() OVER (
            PARTITION BY station_id, day
            ORDER BY seen DESC, station_name, latitude, longitude) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day) - row_number() OVER (
            PARTITION BY station_id, station_name, latitude, longitude ORDER BY day) AS run
        FROM states),
    versions AS (
        SELECT station_id, station_name, latitude, longitude, run, min(day) AS valid_from,
               sum(trips)::BIGINT AS trips
        FROM runs GROUP BY ALL)
    SELECT station_id, (row_number() OVER in_order)::INTEGER AS version, station_name, latitude,
           longitude, valid_from, lead(valid_from) OVER in_order AS valid_to, trips
    FROM versions WINDOW in_order AS (PARTITION BY station_id ORDER BY valid_from)
"""
