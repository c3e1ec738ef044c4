"""DuckDB reference queries for the exact counts that :mod:`kerbflow.plans.estimates` estimates."""

from kerbflow.plans.shared_sql import TIMED_TRIPS

ROLLING_WEEKS = f"""
    WITH {TIMED_TRIPS}
    SELECT trip_date, count(*) AS week_trips, count(DISTINCT starttime) AS starts,
           count(DISTINCT bikeid) AS bikes
    FROM (SELECT DISTINCT starttime::DATE AS trip_date FROM timed)
    JOIN timed ON starttime::DATE BETWEEN trip_date - 6 AND trip_date
    GROUP BY ALL
"""

DAILY_DISTINCT_STARTS = f"""
    WITH {TIMED_TRIPS}
    SELECT starttime::DATE AS trip_date, count(DISTINCT starttime) AS distinct_starts
    FROM timed GROUP BY ALL
"""
