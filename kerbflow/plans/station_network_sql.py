"""DuckDB reference queries for :mod:`kerbflow.plans.station_network`."""

TRAVEL_TIMES = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT start_station_id AS start_id, end_station_id AS end_id, count(*) AS trips,
               list_sort(list(tripduration))[(count(*) + 1) // 2] AS duration
        FROM bike_trips WHERE tripduration > 0 AND start_station_id <> end_station_id GROUP BY ALL),
    busiest AS (
        SELECT start_id FROM links GROUP BY start_id ORDER BY sum(trips) DESC, start_id LIMIT 1),
    reached(station_id, seconds) USING KEY (station_id) AS (
        SELECT start_id, 0::BIGINT FROM busiest
        UNION ALL
        SELECT end_id, min(here.seconds + duration)
        FROM reached here JOIN links ON start_id = here.station_id
        LEFT JOIN recurring.reached known ON known.station_id = end_id
        WHERE known.seconds IS NULL OR here.seconds + duration < known.seconds
        GROUP BY end_id)
    SELECT station_id, (SELECT start_id FROM busiest) AS source_id, seconds
    FROM (SELECT start_id AS station_id FROM links UNION SELECT end_id FROM links)
    LEFT JOIN reached USING (station_id)
"""
