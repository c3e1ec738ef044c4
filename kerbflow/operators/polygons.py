"""Spatial joins between points and polygons using a grid index.

*Features* have the columns ``feature_no``, ``name`` and ``polygons`` (polygons made of rings of
[x, y] positions). For point-in-polygon lookups, each grid cell is one row holding all the data for
its features, so the join causes no fan-out and needs no aggregation afterwards.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.lookup import LookupTable
from kerbflow.workspace import materialize_with_metrics

UNKNOWN = "unknown"

# Features whose distances differ by at most this many degrees are treated as equidistant.
TIE_TOLERANCE_DEGREES = 1e-9

_CELL_KEYS = ["_cell_x", "_cell_y"]
_CELLS_PER_EDGE = 8
_MAX_CELLS = 1 << 18

# Edges are oriented north, or east if horizontal, so features that share a border compute identical
# values for it regardless of winding order. The sum of ``area`` estimates the area the grid must
# cover: a bounding square for every ring and every edge.
_EDGES_SQL = """
    WITH rings AS (
        SELECT struct(feature_no, name) AS feature, ring,
               transform(ring, p -> p[0]) AS xs, transform(ring, p -> p[1]) AS ys
        FROM {features} LATERAL VIEW explode(flatten(polygons)) AS ring),
    measured AS (
        SELECT feature, ring, pow(greatest(array_max(xs) - array_min(xs),
                                           array_max(ys) - array_min(ys)), 2) / size(ring) AS share
        FROM rings)
    SELECT feature, if(a[1] < b[1] OR a[1] = b[1] AND a[0] <= b[0],
                       struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2),
                       struct(b[0] AS x1, b[1] AS y1, a[0] AS x2, a[1] AS y2)) AS edge,
           share + pow(greatest(abs(b[0] - a[0]), abs(b[1] - a[1])), 2) AS area
    FROM measured LATERAL VIEW inline(arrays_zip(ring, slice(ring, 2, size(ring)))) ends AS a, b
    WHERE b IS NOT NULL
"""

# A closed ring crosses a grid row's northern boundary an even number of times. A cell has odd
# parity if it lies between the first and second crossings, the third and fourth, and so on.
_CONTAINMENT_CELLS_SQL = """
    WITH in_rows AS (
        SELECT /*+ REPARTITION(_cell_y) */ feature, edge, _cell_y,
               floor(least(edge.x1, edge.x2) * :scale) AS west,
               floor(greatest(edge.x1, edge.x2) * :scale) AS east,
               if(_cell_y < floor(edge.y2 * :scale), floor(edge.x2 * :scale), NULL) AS leaves_at
        FROM {edges}
        LATERAL VIEW explode(sequence(floor(edge.y1 * :scale),
                                      floor(edge.y2 * :scale))) AS _cell_y),
    spans AS (
        SELECT *, if(row_number() OVER along_row % 2 = 1, lead(leaves_at) OVER along_row - 1, NULL)
                      AS odd_until
        FROM in_rows
        WINDOW along_row AS (PARTITION BY _cell_y, feature ORDER BY leaves_at NULLS LAST)),
    candidates AS (
        SELECT _cell_x, _cell_y, feature,
               count_if(_cell_x BETWEEN leaves_at AND odd_until) > 0 AS odd,
               collect_list(if(_cell_x <= east, edge, NULL)) AS edges
        FROM spans LATERAL VIEW explode(sequence(west, greatest(east, odd_until))) AS _cell_x
        GROUP BY ALL)
    SELECT _cell_x, _cell_y,
           if(size(listed[0].edges) = 0, listed[0].feature, NULL) AS _settled,
           if(size(listed[0].edges) = 0, NULL, listed) AS _candidates
    FROM (SELECT _cell_x, _cell_y, sort_array(collect_list(struct(feature, odd, edges))) AS listed
          FROM candidates GROUP BY ALL)
"""

# Cross product: positive if the point (_x, _y) is to the left of edge e, and zero if collinear.
_SIDE = "((e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1))"

_ON_EDGE = f"""e.y1 <= _y AND _y <= e.y2 AND least(e.x1, e.x2) <= _x AND _x <= greatest(e.x1, e.x2)
               AND {_SIDE} = 0"""

_RAY_CROSSES = f"(e.y1 <= _y AND _y < e.y2 AND {_SIDE} > 0)"

# Where a ring exits the cell to the east, ``odd`` accounts for crossings beyond the endpoint of its
# last edge in the cell, so correct the parity at that endpoint.
_PARITY_CORRECTION = """((e.y1 > _y AND floor(e.x1 * _scale) > _cell_x)
                  != (e.y2 > _y AND floor(e.x2 * _scale) > _cell_x))"""

_CONTAINING_FEATURE = f"""
    coalesce(_settled, get(filter(_candidates, c ->
        aggregate(c.edges, c.odd, (odd, e) -> odd != ({_RAY_CROSSES} != {_PARITY_CORRECTION}))
        AND NOT exists(c.edges, e -> {_ON_EDGE})), 0).feature)
"""

_NEARBY_EDGES_SQL = """
    SELECT _cell_x, _cell_y, feature AS _near, edge AS e
    FROM {edges}
    LATERAL VIEW explode(sequence(floor((least(edge.x1, edge.x2) - :reach) * :scale),
                                  floor((greatest(edge.x1, edge.x2) + :reach) * :scale))) AS _cell_x
    LATERAL VIEW explode(sequence(floor((edge.y1 - :reach) * :scale),
                                  floor((edge.y2 + :reach) * :scale))) AS _cell_y
"""

# The point's projection onto edge e, as a fraction of the edge's length clamped to [0, 1].
_PROJECTION_FRACTION = """least(1, greatest(0, try_divide(
    (_x - e.x1) * (e.x2 - e.x1) + (_y - e.y1) * (e.y2 - e.y1),
    pow(e.x2 - e.x1, 2) + pow(e.y2 - e.y1, 2))))"""

_DISTANCE = f"""sqrt(pow(_x - e.x1 - {_PROJECTION_FRACTION} * (e.x2 - e.x1), 2)
                     + pow(_y - e.y1 - {_PROJECTION_FRACTION} * (e.y2 - e.y1), 2))"""


class PolygonIndex:
    """A grid index of polygon features, with a cell count proportional to the number of edges.

    Containment uses ray casting: a point is inside a feature if an eastward ray from it crosses the
    feature's edges an odd number of times. Edges east of a cell contribute a single parity bit,
    ``odd``, which is constant across the cell. A point in a cell without edges (the common case) is
    therefore resolved by the lookup alone; any other is tested against the few edges in its cell.
    """

    def __init__(self, features: DataFrame, cells_per_degree: float | None = None):
        self._spark = features.sparkSession
        self._edges, metrics = materialize_with_metrics(
            self._spark.sql(_EDGES_SQL, features=features),
            edges=F.expr("count(*)"),
            area=F.expr("sum(area)"),
        )
        cell_budget = min(metrics["edges"] * _CELLS_PER_EDGE + 1, _MAX_CELLS)
        self._scale = float(
            cells_per_degree or math.sqrt(cell_budget / (metrics["area"] or 1.0))
        )
        cells = self._spark.sql(
            _CONTAINMENT_CELLS_SQL, {"scale": self._scale}, edges=self._edges
        )
        self._cells = LookupTable(cells, _CELL_KEYS)

    def locate(
        self,
        points: DataFrame,
        name_col: str,
        longitude: str = "longitude",
        latitude: str = "latitude",
        number: str | None = None,
    ) -> DataFrame:
        """Add the lowest-numbered feature that strictly contains each point. Supports streaming.

        Writes the feature name to ``name_col`` and, optionally, its number to ``number``. Points
        outside all features, in a hole, on an edge or with a null coordinate are 'unknown'.
        """
        joined = self._cells.join(
            _with_grid_cell(points, longitude, latitude, self._scale)
        )
        located = _with_feature(joined, _CONTAINING_FEATURE, name_col, number)
        return located.drop("_settled", "_candidates")

    def snap(
        self,
        points: DataFrame,
        name_col: str,
        within_degrees: float,
        number: str | None = None,
    ) -> DataFrame:
        """Add the feature with the nearest edge, or 'unknown' if none is ``within_degrees``.

        Points must have ``longitude`` and ``latitude`` columns, and distances are planar. Ties are
        broken by the lowest feature number. Input rows are deduplicated.
        """
        radius = within_degrees + 2 * TIE_TOLERANCE_DEGREES
        scale = min(self._scale, 1 / radius)
        edges = self._spark.sql(
            _NEARBY_EDGES_SQL, {"reach": radius, "scale": scale}, edges=self._edges
        )
        # Both aggregations reuse distinct()'s partitioning, so point-edge pairs are never shuffled.
        distances = (
            LookupTable(edges, _CELL_KEYS)
            .join(_with_grid_cell(points.distinct(), "longitude", "latitude", scale))
            .groupBy(*points.columns, "_near")
            .agg(F.expr(f"min({_DISTANCE}) AS distance"))
            .groupBy(*points.columns)
            .agg(
                F.expr("collect_list(struct(_near AS feature, distance)) AS _measured"),
                F.expr("min(distance) AS _least"),
            )
        )
        ties_sql = f"filter(_measured, near -> near.distance <= _least + {TIE_TOLERANCE_DEGREES!r}D)"
        nearest_sql = f"if(_least <= {float(within_degrees)!r}D, array_min({ties_sql}.feature), NULL)"
        return _with_feature(distances, nearest_sql, name_col, number).drop(
            "_measured", "_least"
        )


def _with_grid_cell(
    points: DataFrame, x_col: str, y_col: str, scale: float
) -> DataFrame:
    with_coords = points.selectExpr(
        "*", f"{x_col} AS _x", f"{y_col} AS _y", f"{scale!r}D AS _scale"
    )
    return with_coords.selectExpr(
        "*", "floor(_x * _scale) AS _cell_x", "floor(_y * _scale) AS _cell_y"
    )


def _with_feature(
    points: DataFrame, feature_sql: str, name_col: str, number: str | None
) -> DataFrame:
    number_exprs = [f"_feature.feature_no AS {number}"] if number else []
    return (
        points.selectExpr("*", f"{feature_sql} AS _feature")
        .selectExpr(
            "*", *number_exprs, f"coalesce(_feature.name, '{UNKNOWN}') AS {name_col}"
        )
        .drop("_feature", "_x", "_y", "_scale", *_CELL_KEYS)
    )
