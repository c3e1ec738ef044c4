"""DuckDB reference queries for :mod:`kerbflow.plans.trip_geography`."""

from kerbflow.plans.shared_sql import (
    BOROUGH_EDGES,
    PEAK_HOUR,
    REPORTS,
    TIMED_TRIPS,
    locate,
)

_DEPARTURES = f"""
    {TIMED_TRIPS}, {BOROUGH_EDGES},
    {locate("departures", "timed", "borough", "start_station_longitude", "start_station_latitude")}
"""

DAILY_DEPARTURES = f"""
    WITH {_DEPARTURES}
    SELECT starttime::DATE AS trip_date, borough, count(*) AS trips,
           count(*) FILTER ({PEAK_HOUR}) AS peak_trips, avg(tripduration) AS average_duration
    FROM departures GROUP BY ALL
"""

ORIGIN_DESTINATION = f"""
    WITH {_DEPARTURES},
    {locate("flows", "departures", "end_borough", "end_station_longitude", "end_station_latitude")}
    SELECT borough AS start_borough, end_borough, count(*) AS trips,
           count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share,
           avg(tripduration) AS average_duration
    FROM flows GROUP BY borough, end_borough
"""

TOP_PEAK_STATIONS = f"""
    WITH {_DEPARTURES}
    SELECT borough, period,
           row_number() OVER (
               PARTITION BY borough, period ORDER BY trips DESC, station)::INT AS rank,
           station, trips
    FROM (SELECT borough, if(hour(starttime) < 12, 'morning', 'evening') AS period,
                 start_station_name AS station, count(*) AS trips
          FROM departures WHERE start_station_name IS NOT NULL AND {PEAK_HOUR} GROUP BY ALL)
    QUALIFY rank <= 10
"""

MODES_BY_HOUR = f"""
    WITH {_DEPARTURES}, {REPORTS}, {locate("located", "reports", "borough")},
    counts AS (
        SELECT borough, hour(started)::INT AS hour, count(DISTINCT ride_id) AS taxi_pickups,
               count(bike) AS bike_starts
        FROM (SELECT borough, ts AS started, ride_id FROM located WHERE ride_status = 'pickup'
              UNION ALL BY NAME SELECT borough, starttime AS started, 1 AS bike FROM departures)
        GROUP BY ALL)
    SELECT *, taxi_pickups / nullif(sum(taxi_pickups) OVER (PARTITION BY borough), 0) AS taxi_share,
           bike_starts / nullif(sum(bike_starts) OVER (PARTITION BY borough), 0) AS bike_share
    FROM counts WHERE taxi_pickups > 0 OR bike_starts > 0
"""
