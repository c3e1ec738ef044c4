"""DuckDB SQL for the results of :mod:`kerbflow.streaming.live_trips`."""

from kerbflow.plans.shared_sql import LAST_WEEK, TIMED_TRIPS, time_bucket

CLOSED_DAYS = f"""
    WITH {TIMED_TRIPS}
    SELECT strftime(starttime, '%Y-%m-%d') AS trip_date, count(*) AS trips,
           '["' || trip_date || '", ' || trips || ']' AS message
    FROM timed WHERE starttime < (SELECT max(starttime)::DATE FROM timed) GROUP BY trip_date
"""

REPLAYED_AVERAGE_DURATION = f"""
    WITH {LAST_WEEK}
    SELECT {time_bucket("starttime", 600)} AS window_start, count(*) AS trips,
           avg(tripduration) AS average_duration
    FROM last_week GROUP BY ALL
"""
