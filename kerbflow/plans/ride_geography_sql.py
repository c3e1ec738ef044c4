"""DuckDB SQL equivalents of the queries in :mod:`kerbflow.plans.ride_geography`."""

from kerbflow.plans.shared_sql import LOCATED_REPORTS, REPORTS, distance_km

BOUNDARY_RINGS = """
    WITH features AS (
        SELECT layer, feature_no, name,
               CASE WHEN (geometry ->> 'type') = 'Polygon'
                    THEN [(geometry -> 'coordinates')::DOUBLE[][][]]
                    ELSE (geometry -> 'coordinates')::DOUBLE[][][][] END AS polygons
        FROM (SELECT 'borough' AS layer, feature_no, boro_name AS name, geometry FROM borough_shapes
              UNION ALL
              SELECT 'district', feature_no, district_name, geometry FROM district_shapes)),
    parts AS (
        SELECT layer, feature_no, name, generate_subscripts(polygons, 1) - 1 AS polygon_no,
               unnest(polygons) AS part
        FROM features),
    rings AS (
        SELECT layer, feature_no, name, polygon_no, generate_subscripts(part, 1) - 1 AS ring_no,
               unnest(part) AS ring
        FROM parts)
    SELECT layer, feature_no, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, name,
           count(*)::INT AS positions, sum(a[1] * b[2] - b[1] * a[2]) < 0 AS clockwise,
           min(a[1]) AS min_longitude, min(a[2]) AS min_latitude,
           max(a[1]) AS max_longitude, max(a[2]) AS max_latitude
    FROM (SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:]) AS b FROM rings)
    GROUP BY ALL
"""

LOCATED_POINTS = f"""
    WITH {LOCATED_REPORTS}
    SELECT message_id, ts, latitude, longitude, borough_no AS feature_no, borough FROM located
"""

UNLOCATED_REVENUE = f"""
    WITH {LOCATED_REPORTS}
    SELECT if(latitude IS NULL, NULL, floor(longitude * 128))::BIGINT AS cell_x,
           if(longitude IS NULL, NULL, floor(latitude * 128))::BIGINT AS cell_y,
           count(*) AS messages, sum(meter_increment) AS value
    FROM located WHERE borough_no IS NULL GROUP BY ALL
"""

SNAPPED_POSITIONS = f"""
    WITH {LOCATED_REPORTS},
    strays AS (
        SELECT DISTINCT message_id, longitude AS x, latitude AS y FROM located
        WHERE borough_no IS NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
    feet AS (
        SELECT *, least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
                                       / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0))) AS along
        FROM strays JOIN edges ON y >= least(y1, y2) - 0.005 AND y <= greatest(y1, y2) + 0.005),
    distances AS (
        SELECT message_id, feature_no, name,
               min(sqrt(pow(x - x1 - along * (x2 - x1), 2)
                        + pow(y - y1 - along * (y2 - y1), 2))) AS distance
        FROM feet GROUP BY ALL),
    closest AS (
        SELECT *, min(distance) OVER (PARTITION BY message_id) AS shortest FROM distances
        QUALIFY shortest <= 1 / 256 AND distance <= shortest + 1e-9)
    SELECT message_id, min(feature_no) AS feature_no,
           coalesce(arg_min(name, feature_no), 'unknown') AS borough
    FROM strays LEFT JOIN closest USING (message_id) GROUP BY ALL
"""

PICKUPS_BY_STATION = f"""
    WITH {REPORTS},
    near AS (
        SELECT station_id, ride_id
        FROM bike_stations s
        JOIN reports r ON r.latitude >= s.latitude - 0.003 AND r.latitude <= s.latitude + 0.003
        WHERE ride_status = 'pickup' AND r.longitude IS NOT NULL AND s.longitude IS NOT NULL
          AND {distance_km("r.latitude", "r.longitude", "s.latitude", "s.longitude")} <= 0.25)
    SELECT station_id, station_name, count(DISTINCT ride_id) AS pickups
    FROM bike_stations LEFT JOIN near USING (station_id) GROUP BY ALL
"""

HOTSPOTS = f"""
    WITH RECURSIVE {REPORTS},
    dense AS MATERIALIZED (
        SELECT floor(longitude * 512)::BIGINT AS cell_x, floor(latitude * 512)::BIGINT AS cell_y,
               count(DISTINCT message_id) AS pickups
        FROM reports WHERE ride_status = 'pickup' AND longitude IS NOT NULL AND latitude IS NOT NULL
        GROUP BY cell_x, cell_y QUALIFY pickups * 2000 >= sum(pickups) OVER ()),
    reach AS (
        SELECT cell_x, cell_y, cell_x AS x, cell_y AS y FROM dense
        UNION
        SELECT r.cell_x, r.cell_y, d.cell_x, d.cell_y
        FROM reach r JOIN dense d ON abs(d.cell_x - r.x) <= 1 AND abs(d.cell_y - r.y) <= 1),
    roots AS (SELECT cell_x, cell_y, min([x, y]) AS root FROM reach GROUP BY ALL)
    SELECT cell_x, cell_y, pickups, root[1] AS hotspot_x, root[2] AS hotspot_y,
           (sum(pickups) OVER (PARTITION BY root))::BIGINT AS hotspot_pickups
    FROM dense JOIN roots USING (cell_x, cell_y)
"""
