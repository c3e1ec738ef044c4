"""DuckDB SQL equivalents of the queries in :mod:`kerbflow.plans.rides`."""

from kerbflow.plans.shared_sql import BOROUGH_EDGES, REPORTS, distance_km, locate

_RIDE_POINTS = f"""
    {REPORTS},
    ride_points AS MATERIALIZED (
        SELECT * FROM reports WHERE ride_id IS NOT NULL AND point_idx IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ride_id, point_idx ORDER BY message_id) = 1)"""

RIDE_SUMMARIES = f"""
    WITH {_RIDE_POINTS},
    steps AS (
        SELECT ride_id, latitude, longitude, lag(latitude) OVER in_order AS from_latitude,
               lag(longitude) OVER in_order AS from_longitude
        FROM ride_points
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
        WINDOW in_order AS (PARTITION BY ride_id ORDER BY point_idx)),
    paths AS (
        SELECT ride_id,
               sum({distance_km("from_latitude", "from_longitude", "latitude", "longitude")}) AS km
        FROM steps WHERE from_latitude IS NOT NULL GROUP BY ALL)
    SELECT ride_id, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts,
           sum(meter_increment) AS fare,
           count(*) FILTER (ride_status = 'pickup') > 0
               AND count(*) FILTER (ride_status = 'dropoff') > 0 AS complete,
           coalesce(max(km), 0) AS path_km
    FROM ride_points LEFT JOIN paths USING (ride_id) GROUP BY ALL
"""

FARE_FLOWS = f"""
    WITH {_RIDE_POINTS}, {BOROUGH_EDGES}, {locate("located", "ride_points", "borough")},
    whole_rides AS (
        SELECT arg_min(borough, point_idx) FILTER (ride_status = 'pickup') AS pickup_borough,
               arg_max(borough, point_idx) FILTER (ride_status = 'dropoff') AS dropoff_borough,
               sum(meter_increment) AS fare
        FROM located GROUP BY ride_id)
    SELECT pickup_borough, dropoff_borough, count(*) AS rides, sum(fare) AS total_fare,
           avg(fare) AS average_fare
    FROM whole_rides WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY ALL
"""

INCONSISTENT_RIDES = f"""
    WITH {_RIDE_POINTS}
    SELECT this.ride_id, count(*) AS points,
           greatest(max(this.point_idx) + 1, 0) - count(*) FILTER (this.point_idx >= 0)
               AS missing_points,
           count(*) FILTER (
               abs(this.meter_reading - earlier.meter_reading - this.meter_increment) > 0.005
           ) AS mismatches
    FROM ride_points this
    LEFT JOIN ride_points earlier
      ON earlier.ride_id = this.ride_id AND earlier.point_idx = this.point_idx - 1
    GROUP BY this.ride_id HAVING missing_points > 0 OR mismatches > 0
"""

REPAIRED_TRACKS = f"""
    WITH {_RIDE_POINTS},
    located AS (
        SELECT ride_id, point_idx, latitude AS y, longitude AS x,
               lag(latitude) OVER along AS y0, lag(longitude) OVER along AS x0,
               lead(latitude) OVER along AS y1, lead(longitude) OVER along AS x1
        FROM ride_points
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
        WINDOW along AS (PARTITION BY ride_id ORDER BY point_idx)),
    judged AS MATERIALIZED (
        SELECT ride_id, point_idx, ts, meter_increment, y, x,
               CASE WHEN x IS NULL THEN 'missing'
                    WHEN sqrt(pow(x - x0, 2) + pow(y - y0, 2)) > 1 / 32
                     AND sqrt(pow(x - x1, 2) + pow(y - y1, 2)) > 1 / 32
                     AND sqrt(pow(x1 - x0, 2) + pow(y1 - y0, 2)) <= 1 / 32 THEN 'jump'
                    ELSE 'none' END AS fault
        FROM ride_points LEFT JOIN located USING (ride_id, point_idx)),
    sound AS (FROM judged WHERE fault = 'none'),
    framed AS (
        SELECT p.*, a.y AS y0, a.x AS x0, b.y AS y1, b.x AS x1,
               (p.point_idx::HUGEINT - a.point_idx) / (b.point_idx::HUGEINT - a.point_idx) AS part
        FROM judged p
        ASOF LEFT JOIN sound a ON a.ride_id = p.ride_id AND p.point_idx > a.point_idx
        ASOF LEFT JOIN sound b ON b.ride_id = p.ride_id AND p.point_idx < b.point_idx)
    SELECT ride_id, point_idx, ts, meter_increment, fault,
           if(fault = 'none', y, y0 + (y1 - y0) * part) AS latitude,
           if(fault = 'none', x, x0 + (x1 - x0) * part) AS longitude
    FROM framed
"""
