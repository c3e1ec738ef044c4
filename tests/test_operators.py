"""Tests comparing generic operators with brute-force results on synthetic data with a hot key."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kerbflow.operators.iteration import iterating_over
from kerbflow.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from kerbflow.operators.medians import compute_medians
from kerbflow.operators.proximity import join_within_distance
from kerbflow.operators.sequences import with_next_event, with_previous
from kerbflow.session import scoped_settings
from kerbflow.streaming.live_rides import deduplicate_messages
from tests.support import after, assert_same_rows, get_physical_plan


def generate_skewed_keys(rng, count):
    return [
        "hot" if rng.random() < 0.4 else str(rng.randrange(60)) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [("1000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    facts_df = spark.createDataFrame(
        [("hot",)] * 50 + [("other",), (None,)], "key string"
    )
    values = ["x" * 200]
    lookup = LookupTable(
        spark.createDataFrame([("hot", values)], "key string, v array<string>"), ["key"]
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = lookup.join(facts_df)
    assert join in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), [("hot", values)] * 50 + [("other", None), (None, None)]
    )


def test_deduplication_aggregates_before_shuffle_and_preserves_all_keys(spark):
    messages_df = spark.range(30_000, numPartitions=3).selectExpr(
        "TIMESTAMP_NTZ '2022-03-01' AS ts",
        "string(if(id % 3 = 0, -1, id)) AS payload",
        "1D AS meter_increment",
        "id AS message_id",
        "ts AS publish_time",
    )
    deduplicated_df = deduplicate_messages(messages_df)
    assert "partial_min" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert "Arrow" not in get_physical_plan(deduplicated_df)
    key_counts = Counter(int(row.payload) for row in deduplicated_df.collect())
    assert key_counts == {-1: 1, **{key: 1 for key in range(30_000) if key % 3}}


def test_iterating_over_preserves_caller_session_config(spark):
    with iterating_over(spark.range(5), "id") as edges_df:
        assert edges_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_with_previous_crosses_block_boundaries(spark):
    rng = random.Random(4)
    rows = sorted(
        {(key, rng.randrange(-200, 200)) for key in generate_skewed_keys(rng, 1500)}
    )
    position = F.col("place")
    input_df = spark.createDataFrame(rows, "key string, place int")
    result_df = with_previous(
        input_df, ["key"], [position], F.floor(position / 7), position
    )
    lagged = [None] + [a[1] if a[0] == b[0] else None for a, b in zip(rows, rows[1:])]
    assert_same_rows(
        result_df.collect(), [(*row, value) for row, value in zip(rows, lagged)]
    )


@pytest.mark.parametrize("within", [0, 7, 1000])
def test_with_next_event_returns_earliest_match_within_time_limit(spark, within):
    rng = random.Random(5)
    events = {(key, rng.randrange(300)) for key in generate_skewed_keys(rng, 800)}
    rows = [
        (key, after(second), second, rng.random() < 0.2)
        for key, second in sorted(events)
    ]
    schema = "key string, time timestamp_ntz, second int, marked boolean"
    input_df = spark.createDataFrame(rows, schema)
    result_df = with_next_event(
        input_df, ["key"], "time", F.col("marked"), F.col("second"), within
    )

    def find_next_event(key, start):
        seconds = [
            second for row_key, _, second, marked in rows if marked and row_key == key
        ]
        return min(
            (second for second in seconds if 0 <= second - start <= within),
            default=None,
        )

    assert_same_rows(
        result_df.select("key", "second", "next_event.value").collect(),
        [(key, second, find_next_event(key, second)) for key, _, second, _ in rows],
    )


def test_medians_are_exact(spark):
    rng = random.Random(6)
    keys = generate_skewed_keys(rng, 4000)
    rows = [(key, round(rng.gauss(3, 5), rng.randrange(6))) for key in keys]
    rows += [(None, 1.0), (None, 1e300), (None, None), ("one", 0.0), ("nothing", None)]
    rows += [("close", 1 + i * 1e-12) for i in range(10)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    input_df = spark.createDataFrame(rows, "key string, speed double").withColumn(
        "one", F.lit(1)
    )
    result_df = compute_medians(input_df, ["key"], "speed", sums=["one"])
    assert {key: tuple(stats) for key, *stats in result_df.collect()} == {
        key: (
            len(group),
            len(group),
            statistics.median_low(group),
            statistics.median_high(group),
        )
        for key, group in groups.items()
    }


def test_distance_join_matches_brute_force_including_pole_and_antimeridian(spark):
    rng = random.Random(7)
    centres = [(38.6, -47.3, 0.01), (0, 0, 0.01), (10, 180, 0.01), (89.995, 0, 180)]

    def jitter(centre, spread):
        return centre + rng.uniform(-spread, spread)

    def generate_points(count):
        return [
            (
                i,
                jitter(latitude, 0.005),
                (jitter(longitude, lon_spread) + 180) % 360 - 180,
            )
            for i, (latitude, longitude, lon_spread) in enumerate(centres * count)
        ]

    def to_cartesian(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    points = generate_points(100)
    sites = generate_points(20)
    coords_schema = "latitude double, longitude double"
    pairs_df = join_within_distance(
        spark.createDataFrame(
            [*points, (-1, None, 0.0)], f"point int, {coords_schema}"
        ),
        spark.createDataFrame([*sites, (-1, 0.0, None)], f"site int, {coords_schema}"),
        250,
    )
    expected = [
        (point, site)
        for point, *point_coords in points
        for site, *site_coords in sites
        if math.dist(to_cartesian(*point_coords), to_cartesian(*site_coords))
        <= 2 * math.sin(250 / 6_371_000 / 2)
    ]
    assert {point % len(centres) for point, _ in expected} == {0, 1, 2, 3}
    assert_same_rows(pairs_df.select("point", "site").collect(), expected)
