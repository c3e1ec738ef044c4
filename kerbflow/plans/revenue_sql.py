"""DuckDB SQL equivalents of the queries in :mod:`kerbflow.plans.revenue`."""

from kerbflow.plans.shared_sql import LOCATED_REPORTS, REPORTS, edges, locate

BACKFILLED_REVENUE = f"""
    WITH {LOCATED_REPORTS}
    SELECT borough, sum(meter_increment) AS value, window_start, window_end,
           coalesce(sum(meter_increment) FILTER (is_too_late), 0) AS recovered_value
    FROM located GROUP BY ALL
"""

HOURLY_DISTRICT_REVENUE = f"""
    WITH {REPORTS}, {edges("district_shapes", "district_name")},
    {locate("located", "reports", "district")}
    SELECT date_trunc('hour', ts) AS window_start, district, count(*) AS messages,
           sum(meter_increment) AS value
    FROM located GROUP BY 1, 2
"""

REVENUE_ROLLUP = f"""
    WITH {LOCATED_REPORTS},
    levels AS (
        SELECT 'hour' AS level, date_trunc('hour', ts) AS period_start, * FROM located
        UNION ALL SELECT 'day', date_trunc('day', ts), * FROM located
        UNION ALL SELECT 'all', NULL, * FROM located)
    SELECT level, period_start, borough, count(*) AS messages, sum(meter_increment) AS value
    FROM levels GROUP BY ALL
    UNION ALL
    SELECT level, period_start, NULL, count(*), sum(meter_increment) FROM levels GROUP BY 1, 2
"""

REVENUE_TREND = f"""
    WITH {LOCATED_REPORTS},
    totals AS MATERIALIZED (
        SELECT borough, window_start, sum(meter_increment) AS value FROM located GROUP BY ALL)
    SELECT *,
           (SELECT coalesce(sum(value), 0) / 12 FROM totals past
            WHERE past.borough = this.borough AND past.window_start < this.window_start
              AND past.window_start >= this.window_start - INTERVAL 1 HOUR) AS trailing_average,
           (SELECT value FROM totals past
            WHERE past.borough = this.borough
              AND past.window_start = this.window_start - INTERVAL 24 HOUR) AS day_before
    FROM totals this
"""

LATENESS_AUDIT = f"""
    WITH {REPORTS}
    SELECT window_start, count(*) FILTER (publish_time < window_end) AS on_time,
           count(*) FILTER (publish_time >= window_end AND NOT is_too_late) AS late,
           count(*) FILTER (is_too_late) AS too_late,
           coalesce(sum(meter_increment) FILTER (is_too_late), 0) AS lost_value
    FROM reports GROUP BY ALL
"""

LOSS_BY_ALLOWED_LATENESS = f"""
    WITH {REPORTS}
    SELECT allowed_seconds, count(ts) AS lost_messages,
           coalesce(sum(meter_increment), 0) AS lost_value,
           lost_value / (SELECT nullif(sum(meter_increment), 0) FROM reports) AS lost_share
    FROM (SELECT unnest([0, 60, 300, 900, 3600, 21600, 86400]) AS allowed_seconds)
    LEFT JOIN reports ON publish_time >= window_end + to_seconds(allowed_seconds)
    GROUP BY allowed_seconds
"""

DUPLICATE_REVENUE = f"""
    WITH {LOCATED_REPORTS},
    numbered AS (
        SELECT *, row_number() OVER same_text AS copy_no, rank() OVER same_text AS first_of_id
        FROM located WINDOW same_text AS (PARTITION BY ts, payload ORDER BY message_id))
    SELECT ts::DATE AS revenue_date, borough, count(*) AS messages,
           count(*) FILTER (copy_no > first_of_id) AS redeliveries,
           count(*) FILTER (copy_no = first_of_id AND copy_no > 1) AS retries,
           sum(meter_increment) AS value,
           coalesce(sum(meter_increment) FILTER (copy_no > 1), 0) AS repeated_value
    FROM numbered GROUP BY ALL
"""
