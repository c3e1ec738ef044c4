"""DuckDB reference SQL for the output of :mod:`kerbflow.streaming.crossings`."""

from kerbflow.plans.shared_sql import LOCATED_REPORTS

BOROUGH_CROSSINGS = f"""
    WITH {LOCATED_REPORTS},
    points AS (
        SELECT DISTINCT ride_id, ts, message_id, borough FROM located
        WHERE borough <> 'unknown' AND ride_id IS NOT NULL
          AND publish_time < ts + INTERVAL 600 SECOND)
    SELECT message_id, ride_id, lag(borough) OVER along AS from_borough, borough AS to_borough,
           lag(ts) OVER along AS left_at, ts AS entered_at
    FROM points WINDOW along AS (PARTITION BY ride_id ORDER BY ts, message_id)
    QUALIFY from_borough <> to_borough AND entered_at <= left_at + INTERVAL 30 MINUTE
"""
