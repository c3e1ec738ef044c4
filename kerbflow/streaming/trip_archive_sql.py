"""DuckDB SQL for the result of :mod:`kerbflow.streaming.trip_archive`."""

from kerbflow.plans.shared_sql import LAST_WEEK

# arrival_no is omitted because trips with the same shifted start may be published in any order.
ARCHIVED_TRIPS = f"""
    WITH {LAST_WEEK}
    SELECT starttime + INTERVAL 6 YEAR AS shifted_start, tripduration, starttime, stoptime,
           start_station_latitude, start_station_longitude, end_station_latitude,
           end_station_longitude
    FROM last_week
"""
