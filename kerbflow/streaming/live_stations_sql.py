"""DuckDB reference queries for :mod:`kerbflow.streaming.live_stations`."""

from kerbflow.plans.shared_sql import LINES, time_bucket

DAILY_STATION_COUNTS = f"""
    WITH {LINES}
    SELECT starttime::DATE AS trip_date, start_station_name AS station, count(*) AS trips,
           max(landed_at) AS last_landed_at
    FROM valid_lines WHERE start_station_name IS NOT NULL GROUP BY ALL
"""

FINAL_RANKINGS = f"""
    WITH {LINES}
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY trips DESC, station)::INT AS rank,
           station, trips
    FROM (SELECT {time_bucket("starttime", 7200)} AS window_start, start_station_name AS station,
                 count(*) AS trips
          FROM valid_lines
          WHERE start_station_name IS NOT NULL AND landed_at < window_start + INTERVAL 4 HOUR
          GROUP BY ALL)
    QUALIFY rank <= 10
"""

PREVIEWS = f"""
    WITH {LINES},
    timely AS (
        SELECT {time_bucket("starttime", 7200)} AS window_start, start_station_name AS station,
               landed_at, window_start + INTERVAL 4 HOUR AS deadline
        FROM valid_lines WHERE start_station_name IS NOT NULL AND landed_at < deadline),
    moments AS (
        SELECT window_start, max(landed_at) AS landed_until, false AS is_final
        FROM timely GROUP BY window_start, {time_bucket("landed_at", 10)}
        UNION
        SELECT window_start, deadline, true
        FROM timely WHERE deadline <= (SELECT max(landed_at) FROM timely))
    SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end, landed_until, is_final,
           row_number() OVER (
               PARTITION BY window_start, landed_until ORDER BY trips DESC, station)::INT AS rank,
           station, trips
    FROM (SELECT window_start, landed_until, is_final, station, count(*) AS trips
          FROM moments JOIN timely USING (window_start)
          WHERE landed_at <= landed_until GROUP BY ALL)
    QUALIFY rank <= 10
"""
