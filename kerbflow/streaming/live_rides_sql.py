"""DuckDB reference queries for :mod:`kerbflow.streaming.live_rides`."""

from kerbflow.plans.shared_sql import REPORTS

_ON_TIME_REPORTS = f"""
    {REPORTS},
    timely AS (
        SELECT * FROM reports
        WHERE ride_id IS NOT NULL AND publish_time < ts + INTERVAL 600 SECOND)"""

# Omit message_id because deduplication may keep the ID of any duplicate.
UNIQUE_MESSAGES = f"""
    WITH {REPORTS}
    SELECT DISTINCT ts, payload, meter_increment
    FROM reports WHERE publish_time < ts + INTERVAL 24 HOUR
"""

RIDE_SESSIONS = f"""
    WITH {_ON_TIME_REPORTS},
    gaps AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY ride_id ORDER BY ts) + INTERVAL 300 SECOND AS gap
        FROM timely),
    numbered AS (
        SELECT *, count(*) FILTER (gap) OVER (PARTITION BY ride_id ORDER BY ts) AS session_no
        FROM gaps)
    SELECT ride_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages,
           sum(meter_increment) AS value
    FROM numbered GROUP BY ride_id, session_no
"""

MATCHED_RIDES = f"""
    WITH {_ON_TIME_REPORTS}
    SELECT p.ride_id, p.ts AS pickup_time, d.ts AS dropoff_time, d.meter_reading AS fare
    FROM (SELECT DISTINCT ride_id, ts FROM timely WHERE ride_status = 'pickup') p
    LEFT JOIN (FROM timely WHERE ride_status = 'dropoff') d
      ON d.ride_id = p.ride_id AND d.ts BETWEEN p.ts AND p.ts + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY p.ride_id, p.ts ORDER BY d.ts, d.meter_reading DESC NULLS LAST) = 1
"""
