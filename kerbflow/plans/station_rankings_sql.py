"""DuckDB reference queries for :mod:`kerbflow.plans.station_rankings`."""

from kerbflow.plans.shared_sql import PEAK_HOUR, TIMED_TRIPS, time_bucket

WINDOW_COUNTS = f"""
    SELECT {time_bucket("starttime", 7200)} AS window_start, start_station_name AS station,
           window_start + INTERVAL 2 HOUR AS window_end, count(*) AS trips
    FROM bike_trips WHERE starttime IS NOT NULL AND start_station_name IS NOT NULL
    GROUP BY window_start, station
"""

STATION_SHARES = """
    SELECT start_station_name AS station, count(*) AS trips,
           count(*) / sum(count(*)) OVER () AS share
    FROM bike_trips WHERE tripduration IS NOT NULL AND start_station_name IS NOT NULL
    GROUP BY station
"""

TRIPS_WITH_STATION_RANK = """
    WITH stations AS (
        SELECT start_station_name, count(*) AS station_trips,
               rank() OVER (ORDER BY count(*) DESC)::INT AS station_rank
        FROM bike_trips WHERE tripduration IS NOT NULL AND start_station_name IS NOT NULL
        GROUP BY start_station_name)
    SELECT starttime, tripduration, bikeid, start_station_name, station_trips, station_rank
    FROM bike_trips LEFT JOIN stations USING (start_station_name) WHERE tripduration IS NOT NULL
"""

PEAK_WINDOW_MESSAGES = f"""
    WITH ranked AS (
        SELECT *,
               row_number() OVER (PARTITION BY window_start ORDER BY starts DESC, station) AS rank
        FROM (SELECT {time_bucket("starttime", 7200)} AS window_start, start_station_name AS station,
                     count(*) AS starts
              FROM bike_trips WHERE start_station_name IS NOT NULL AND {PEAK_HOUR} GROUP BY ALL))
    SELECT window_start, sum(starts)::BIGINT AS trips,
           (sum(starts) FILTER (rank <= 10))::BIGINT AS top_trips,
           string_agg(station, ', ' ORDER BY rank) FILTER (rank <= 10) AS message
    FROM ranked GROUP BY ALL
"""

MONTHLY_TOP_ROUTES = f"""
    WITH {TIMED_TRIPS}
    SELECT month_start, row_number() OVER (
               PARTITION BY month_start ORDER BY trips DESC, start_station, end_station
           )::INT AS rank,
           start_station, end_station, trips, average_duration
    FROM (SELECT date_trunc('month', starttime)::DATE AS month_start,
                 start_station_name AS start_station, end_station_name AS end_station,
                 count(*) AS trips, avg(tripduration) AS average_duration
          FROM timed WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
          GROUP BY ALL)
    QUALIFY rank <= 10
"""

WEEKLY_RANK_CHANGES = f"""
    WITH {TIMED_TRIPS},
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY trips DESC, station) AS rank
        FROM (SELECT date_trunc('week', starttime)::DATE AS week_start,
                     start_station_name AS station, count(*) AS trips
              FROM timed WHERE start_station_name IS NOT NULL GROUP BY ALL))
    SELECT this.week_start, this.rank::INT AS rank, this.station, this.trips,
           coalesce(earlier.trips, 0) AS previous_trips, earlier.rank::INT AS previous_rank
    FROM ranked this
    LEFT JOIN ranked earlier
      ON earlier.station = this.station AND earlier.week_start = this.week_start - 7
    WHERE this.rank <= 10
"""

NAME_CONFLICTS = """
    WITH named AS (
        SELECT start_station_id AS station_id, start_station_name AS station, starttime
        FROM bike_trips WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL)
    SELECT station_id, station, count(*) AS trips, min(starttime) AS first_start,
           max(starttime) AS last_start, names_of_id, ids_of_name
    FROM named
    NATURAL JOIN (SELECT station_id, count(DISTINCT station) AS names_of_id FROM named GROUP BY ALL)
    NATURAL JOIN (SELECT station, count(DISTINCT station_id) AS ids_of_name FROM named GROUP BY ALL)
    WHERE names_of_id > 1 OR ids_of_name > 1 GROUP BY ALL
"""
