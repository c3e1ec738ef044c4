"""DuckDB reference queries for :mod:`kerbflow.plans.trip_calendar`."""

from kerbflow.plans.shared_sql import PEAK_HOUR, TIMED_TRIPS, time_bucket, distance_km

DAILY_SERIES = f"""
    WITH {TIMED_TRIPS},
    calendar AS (
        SELECT unnest(generate_series(
            min(starttime)::DATE, max(starttime)::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM timed)
    SELECT strftime(day, '%Y-%m-%d') AS trip_date, row_number() OVER (ORDER BY day)::INT AS day_no,
           count(starttime) AS trips,
           avg(count(starttime)) OVER (ORDER BY day ROWS 6 PRECEDING) AS week_average
    FROM calendar LEFT JOIN timed ON starttime::DATE = day GROUP BY day ORDER BY day
"""

MONTHLY_DURATIONS = """
    SELECT year(starttime)::INT AS year, month(starttime)::INT AS month, count(*) AS trips,
           count(tripduration) AS timed_trips, avg(tripduration) AS average_duration
    FROM bike_trips WHERE starttime IS NOT NULL GROUP BY ALL
"""

BUSIEST_WINDOWS = f"""
    SELECT window_start::DATE AS trip_date,
           row_number() OVER (
               PARTITION BY trip_date ORDER BY trips DESC, window_start)::INT AS rank,
           window_start, trips, average_duration
    FROM (SELECT {time_bucket("starttime", 600)} AS window_start, count(*) AS trips,
                 avg(tripduration) AS average_duration
          FROM bike_trips WHERE starttime IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 3
"""

WEEKLY_DEMAND_PROFILE = f"""
    WITH {TIMED_TRIPS},
    open_days AS (
        SELECT isodow(starttime)::INT AS weekday, count(DISTINCT starttime::DATE) AS days
        FROM timed GROUP BY ALL)
    SELECT weekday, hour(starttime)::INT AS hour, {PEAK_HOUR} AS is_peak, count(*) AS trips,
           count(*) / max(days) AS trips_per_day, avg(tripduration) AS average_duration
    FROM timed JOIN open_days ON isodow(starttime) = weekday GROUP BY ALL
"""

HOURLY_SPEEDS = f"""
    WITH positions AS (
        SELECT *, start_station_latitude AS lat1, start_station_longitude AS lon1,
               end_station_latitude AS lat2, end_station_longitude AS lon2
        FROM bike_trips WHERE starttime IS NOT NULL AND tripduration > 0),
    distances AS (
        SELECT *, {distance_km("lat1", "lon1", "lat2", "lon2")} AS km FROM positions
        WHERE abs(lat1) <= 90 AND abs(lon1) <= 180 AND NOT (lat1 = 0 AND lon1 = 0)
          AND abs(lat2) <= 90 AND abs(lon2) <= 180 AND NOT (lat2 = 0 AND lon2 = 0)
          AND NOT (lat1 = lat2 AND lon1 = lon2))
    SELECT hour(starttime)::INT AS hour, usertype, count(*) AS trips, avg(km) AS average_km,
           median(km / (tripduration / 3600)) AS median_kmh
    FROM distances GROUP BY ALL
"""

DAILY_CONCURRENCY_PEAKS = """
    WITH ridden AS (SELECT starttime, stoptime FROM bike_trips WHERE stoptime > starttime),
    instants AS (SELECT starttime AS instant FROM ridden UNION SELECT starttime::DATE FROM ridden),
    loads AS (
        SELECT instant, count(starttime) AS under_way
        FROM instants JOIN ridden ON starttime <= instant AND instant < stoptime GROUP BY ALL)
    SELECT instant::DATE AS trip_date, max(under_way) AS peak_trips,
           first(instant ORDER BY under_way DESC, instant) AS peak_time
    FROM loads GROUP BY ALL
"""

SYSTEMS_PER_DAY = """
    WITH city AS (
        SELECT (starttime + INTERVAL 6 YEAR)::DATE AS shifted_date, count(*) AS trips,
               avg(tripduration / 60) AS city_minutes
        FROM bike_trips WHERE starttime IS NOT NULL GROUP BY ALL),
    town AS (
        SELECT (start_time + INTERVAL 1 YEAR)::DATE AS shifted_date, count(*) AS trips,
               avg(duration_minutes) AS town_minutes
        FROM town_trips WHERE start_time IS NOT NULL GROUP BY ALL)
    SELECT shifted_date, coalesce(city.trips, 0) AS city_trips,
           coalesce(town.trips, 0) AS town_trips, city_minutes, town_minutes
    FROM city FULL JOIN town USING (shifted_date)
"""

PASS_USAGE = """
    SELECT date_trunc('month', start_time)::DATE AS month_start,
           lower(trim(subscriber_type, ' ')) AS subscriber_type,
           count(DISTINCT trip_id) AS trips, count(DISTINCT bikeid) AS bikes
    FROM town_trips WHERE start_time IS NOT NULL GROUP BY 1, 2
"""
