"""DuckDB reference queries for :mod:`kerbflow.plans.fleet`."""

from kerbflow.plans.shared_sql import TIMED_TRIPS

DAILY_FLOWS = """
    WITH dock_events AS (
        SELECT start_station_id AS station_id, starttime AS instant, 1 AS taken FROM bike_trips
        UNION ALL SELECT end_station_id, stoptime, -1 FROM bike_trips),
    running AS (
        SELECT *, sum(taken) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant) AS short
        FROM dock_events WHERE station_id IS NOT NULL AND instant IS NOT NULL)
    SELECT station_id, instant::DATE AS flow_date, count(*) FILTER (taken = 1) AS departures,
           count(*) FILTER (taken = -1) AS arrivals, arrivals - departures AS net,
           greatest(max(short), 0)::BIGINT AS bikes_needed
    FROM running GROUP BY station_id, flow_date
"""

RELOCATIONS = """
    SELECT bikeid, lag(starttime) OVER in_order AS previous_start, starttime AS next_start,
           lag(end_station_id) OVER in_order AS from_station_id, start_station_id AS to_station_id
    FROM (SELECT DISTINCT bikeid, starttime, start_station_id, end_station_id
          FROM bike_trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL)
    WINDOW in_order AS (PARTITION BY bikeid ORDER BY starttime, start_station_id, end_station_id)
    QUALIFY from_station_id <> to_station_id
"""

DOCK_UTILIZATION = f"""
    WITH {TIMED_TRIPS}
    SELECT coalesce(s.station_id, start_station_id) AS station_id,
           s.station_id IS NOT NULL AS listed, station_name, capacity,
           count(starttime) AS departures,
           count(DISTINCT starttime::DATE) AS active_days,
           CASE WHEN capacity > 0 THEN departures / capacity END AS departures_per_dock
    FROM bike_stations s
    FULL JOIN (FROM timed WHERE start_station_id IS NOT NULL) ON s.station_id = start_station_id
    GROUP BY 1, 2, 3, 4
"""

OUTAGES = """
    WITH daily AS MATERIALIZED (
        SELECT start_station_id AS station_id, starttime::DATE AS day, count(*) AS trips
        FROM bike_trips WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL),
    totals AS MATERIALIZED (SELECT day, sum(trips) AS system_trips FROM daily GROUP BY ALL),
    shares AS (
        SELECT station_id, max(trips) / sum(system_trips) AS usual_share
        FROM (SELECT station_id, min(day) AS opened, max(day) AS last_seen, sum(trips) AS trips
              FROM daily GROUP BY ALL)
        JOIN totals ON day BETWEEN opened AND last_seen GROUP BY ALL),
    pauses AS (
        SELECT station_id, usual_share, day + 1 AS first_day,
               lead(day) OVER (PARTITION BY station_id ORDER BY day) - 1 AS last_day
        FROM daily JOIN shares USING (station_id))
    SELECT station_id, first_day, last_day, sum(system_trips) * max(usual_share) AS lost_trips
    FROM pauses JOIN totals ON day BETWEEN first_day AND last_day
    GROUP BY ALL HAVING lost_trips >= 15
"""
