"""DuckDB reference queries for :mod:`kerbflow.streaming.live_revenue`."""

from kerbflow.plans.shared_sql import LOCATED_REPORTS, time_bucket

BOROUGH_REVENUE = f"""
    WITH {LOCATED_REPORTS}
    SELECT borough, sum(meter_increment) AS value, window_start, window_end
    FROM located WHERE NOT is_too_late GROUP BY ALL
"""

MAINTAINED_REVENUE = f"""
    WITH {LOCATED_REPORTS}
    SELECT borough, sum(meter_increment) AS value, window_start, window_end
    FROM located WHERE NOT is_too_late OR publish_time < TIMESTAMP '2022-03-02 18:02:00'
    GROUP BY ALL
"""

REVENUE_PANES = f"""
    WITH {LOCATED_REPORTS}
    SELECT window_start, borough, pane_start,
           if(pane_start < window_end, 'early', 'late') AS timing, value,
           sum(value) OVER (PARTITION BY window_start, borough ORDER BY pane_start) AS running_value
    FROM (SELECT window_start, window_end, borough, {time_bucket("publish_time", 5)} AS pane_start,
                 sum(meter_increment) AS value
          FROM located WHERE NOT is_too_late GROUP BY ALL)
"""

DAY_TO_DATE_REVENUE = f"""
    WITH {LOCATED_REPORTS}
    SELECT ts::DATE AS revenue_date, borough, count(*) AS messages, sum(meter_increment) AS value,
           max(ts) AS last_ts
    FROM located GROUP BY ALL
"""

SLIDING_REVENUE = f"""
    WITH {LOCATED_REPORTS}
    SELECT opens AS window_start, borough, opens + INTERVAL 15 MINUTE AS window_end,
           count(*) AS messages, sum(meter_increment) AS value
    FROM (SELECT borough, meter_increment, window_start - to_minutes(unnest([0, 5, 10])) AS opens
          FROM located WHERE NOT is_too_late)
    GROUP BY opens, borough
"""

# Exact distinct counts, which the streaming job approximates.
ACTIVE_RIDES = f"""
    WITH {LOCATED_REPORTS}
    SELECT window_start, borough, count(*) AS messages, count(DISTINCT ride_id) AS rides
    FROM located WHERE NOT is_too_late AND ride_id IS NOT NULL GROUP BY ALL
"""
