"""DuckDB reference queries for :mod:`kerbflow.plans.last_week`."""

from kerbflow.plans.shared_sql import LAST_WEEK, PEAK_HOUR, TIMED_TRIPS, time_bucket

DAILY_TRIP_COUNTS = f"""
    WITH {LAST_WEEK}
    SELECT strftime(starttime, '%Y-%m-%d') AS trip_date, count(*) AS trips,
           '["' || trip_date || '", ' || trips || ']' AS message
    FROM last_week GROUP BY trip_date
"""

PEAK_HOUR_BUSIEST_STATIONS = f"""
    WITH {LAST_WEEK},
    leaders AS (
        SELECT row_number() OVER (ORDER BY count(*) DESC, start_station_name)::INT AS rank,
               start_station_name AS station, count(*) AS trips
        FROM last_week WHERE start_station_name IS NOT NULL AND {PEAK_HOUR}
        GROUP BY start_station_name QUALIFY rank <= 10)
    SELECT *, (SELECT string_agg(station, ', ' ORDER BY rank) FROM leaders) AS message FROM leaders
"""

MOST_POPULAR_STATION = f"""
    WITH {LAST_WEEK}
    SELECT first(name ORDER BY starts DESC, name) AS station, coalesce(max(starts), 0) AS trips
    FROM (SELECT start_station_name AS name, count(*) AS starts
          FROM last_week WHERE start_station_name IS NOT NULL GROUP BY ALL)
"""

FIRST_RECENT_TRIPS = f"""
    WITH {LAST_WEEK}
    SELECT row_number() OVER (
               ORDER BY starttime + INTERVAL 6 YEAR, starttime, tripduration, stoptime,
                        start_station_latitude, start_station_longitude,
                        end_station_latitude, end_station_longitude)::INT AS row_no,
           tripduration, starttime, stoptime, start_station_latitude, start_station_longitude,
           end_station_latitude, end_station_longitude, {time_bucket("starttime", 600)} AS window_start
    FROM whole_week QUALIFY row_no <= 100
"""

RECENT_TOWN_TRIPS = """
    SELECT trip_id, subscriber_type, bikeid, start_time + INTERVAL 1 YEAR AS "timestamp",
           start_station_id, start_station_name
    FROM town_trips
    WHERE "timestamp" > TIMESTAMP '2022-02-25' AND "timestamp" < TIMESTAMP '2022-03-04'
"""

POPULAR_STATION_BY_WEEK = f"""
    WITH {TIMED_TRIPS},
    candidates AS (
        SELECT station, shifted, shifted::DATE + unnest(range(9))::INT AS as_of
        FROM (SELECT start_station_name AS station, starttime + INTERVAL 6 YEAR AS shifted
              FROM timed)
        WHERE station IS NOT NULL)
    SELECT as_of, (sum(count(*)) OVER (PARTITION BY as_of))::BIGINT AS week_trips, station,
           count(*) AS trips
    FROM candidates WHERE shifted > as_of - INTERVAL 7 DAY AND shifted < as_of
    GROUP BY as_of, station
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, station) = 1
"""

# The exact counts that the job estimates.
DAILY_DISTINCT_STARTS = f"""
    WITH {LAST_WEEK}
    SELECT strftime(starttime, '%Y-%m-%d') AS trip_date, count(*) AS trips,
           count(DISTINCT starttime) AS distinct_starts
    FROM last_week GROUP BY ALL
"""

# The message column is omitted because its JSON whitespace is unspecified.
REPLAYED_TRIPS = f"""
    WITH {LAST_WEEK}
    SELECT tripduration, starttime, stoptime, start_station_latitude, start_station_longitude,
           end_station_latitude, end_station_longitude
    FROM last_week
"""
