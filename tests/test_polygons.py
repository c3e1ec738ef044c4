"""Tests comparing the grid index with exact brute-force results on synthetic lattice polygons."""

import json
import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest

from kerbflow.operators.lookup import BROADCAST_LIMIT_SETTING
from kerbflow.operators.polygons import PolygonIndex
from kerbflow.session import scoped_settings
from tests.support import make_bbox_ring

FEATURE_SCHEMA = (
    "feature_no bigint, name string, polygons array<array<array<array<double>>>>"
)
POINTS = [(x / 2, y / 2) for x in range(-19, 20) for y in range(-19, 20)]


def generate_features():
    rng = random.Random(3)

    def make_random_shape():
        vertices = [[rng.randint(-8, 8), rng.randint(-8, 8)] for _ in range(6)]
        return [[[*vertices, vertices[0]]]]

    shapes = [
        [
            [make_bbox_ring(-6, -6, 0, 0), make_bbox_ring(-5, -5, -1, -1)],
            [make_bbox_ring(5, 5, 7, 7)[::-1]],
        ],
        [[make_bbox_ring(0, -6, 3, 0)], [make_bbox_ring(-4, -4, -2, -2)]],
        *(make_random_shape() for _ in range(4)),
    ]
    float_shapes = json.loads(json.dumps(shapes), parse_int=float)
    return [
        (feature_no, f"area {feature_no % 5}", shape)
        for feature_no, shape in enumerate(float_shapes)
    ]


FEATURES = generate_features()


def get_edges(polygons):
    return [
        (*a, *b) for polygon in polygons for ring in polygon for a, b in pairwise(ring)
    ]


def strictly_contains(polygons, x, y):
    inside = False
    for x1, y1, x2, y2 in get_edges(polygons):
        is_collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        if is_collinear and (x - x1) * (x - x2) <= 0 and (y - y1) * (y - y2) <= 0:
            return False
        if (x1 > x) != (x2 > x):
            inside ^= y < Fraction(y1) + Fraction((y2 - y1) * (x - x1)) / Fraction(
                x2 - x1
            )
    return inside


def distance(polygons, x, y):
    def distance_to_edge(x1, y1, x2, y2):
        length = math.dist((x1, y1), (x2, y2))
        if length and 0 < (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) < length**2:
            return abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / length
        return min(math.dist((x, y), (x1, y1)), math.dist((x, y), (x2, y2)))

    return min(distance_to_edge(*edge) for edge in get_edges(polygons))


def assert_point_locations(spark, cells_per_degree):
    index = PolygonIndex(
        spark.createDataFrame(FEATURES, FEATURE_SCHEMA), cells_per_degree
    )
    points_df = spark.createDataFrame(POINTS, "longitude double, latitude double")
    located_df = index.locate(points_df, "area", number="no")
    assert located_df.columns == ["longitude", "latitude", "no", "area"]
    expected = []
    for x, y in POINTS:
        matches = [
            (feature_no, name)
            for feature_no, name, shape in FEATURES
            if strictly_contains(shape, x, y)
        ]
        expected.append((x, y, *min(matches, default=(None, "unknown"))))
    assert sorted(map(tuple, located_df.collect())) == expected


@pytest.mark.parametrize("cells_per_degree", [None, 0.01, 0.5, 1, 2.7, 8])
def test_locate_is_independent_of_grid_resolution(spark, cells_per_degree):
    assert_point_locations(spark, cells_per_degree)


def test_locate_handles_index_too_large_to_broadcast(spark):
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert_point_locations(spark, None)


def test_locate_returns_unknown_for_invalid_coordinates(spark):
    index = PolygonIndex(spark.createDataFrame(FEATURES, FEATURE_SCHEMA))
    invalid_points = [(None, 1.0), (1.0, None), (1e300, -1e300), (math.inf, 0.5)]
    points_df = spark.createDataFrame(
        invalid_points, "longitude double, latitude double"
    )
    assert [row.area for row in index.locate(points_df, "area").collect()] == [
        "unknown"
    ] * 4


@pytest.mark.parametrize("within", [0.3, 2.2])
def test_snap_finds_nearest_feature_and_breaks_ties_by_lowest_number(spark, within):
    index = PolygonIndex(spark.createDataFrame(FEATURES, FEATURE_SCHEMA))
    points_df = spark.createDataFrame(POINTS, "longitude double, latitude double")
    snapped_rows = index.snap(points_df, "area", within, "no").collect()
    assert len(snapped_rows) == len(POINTS)
    for x, y, feature_no, _ in snapped_rows:
        distances = [distance(shape, x, y) for _, _, shape in FEATURES]
        nearest_features = [
            i for i, dist in enumerate(distances) if dist <= min(distances) + 1e-9
        ]
        assert feature_no == (
            nearest_features[0] if min(distances) <= within else None
        ), (x, y)
