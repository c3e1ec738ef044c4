"""Test graph algorithms against closed-form solutions and synthetic graphs with known results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.operators.communities import find_communities
from kerbflow.operators.graphs import connected_components, page_rank, shortest_paths
from kerbflow.plans import station_network
from tests.support import fetch_sql_rows

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"

TRIP_EDGES_SQL = """
    SELECT start_station_id, end_station_id, count(*) FROM bike_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""


def compute_stationary_distribution(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(nodes, probabilities))


def test_flow_scores_match_stationary_distribution(spark, data_dir):
    edges = fetch_sql_rows(data_dir, TRIP_EDGES_SQL)
    rows = station_network.station_flow_rank(spark, data_dir).collect()
    arrivals = Counter()
    for _, target, trip_count in edges:
        arrivals[target] += trip_count
    scores = {row.station_id: row.score for row in rows}
    assert scores == pytest.approx(compute_stationary_distribution(edges), rel=1e-4)
    assert sum(row.score for row in rows) == pytest.approx(1, abs=1e-12)
    assert all(row.arrivals == arrivals[row.station_id] for row in rows)


def test_page_rank_handles_cycles_dangling_nodes_and_self_loops(spark):
    edges = [
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, 1),
        (4, 1, 5),
        (4, 5, 1),
        (6, 6, 3),
        (7, 6, 1),
        (7, 7, 2),
    ]
    scores = page_rank(spark.createDataFrame(edges, EDGE_SCHEMA), 0.85, 1e-4).collect()
    assert dict(scores) == pytest.approx(
        compute_stationary_distribution(edges), rel=1e-4
    )


def test_shortest_paths_prefers_cheaper_multi_hop_path_over_direct_edge(spark):
    edges = [(i, i + 1, 1) for i in range(13)] + [(0, 13, 100), (99, 0, 1)]
    distances = shortest_paths(
        spark.createDataFrame(edges, EDGE_SCHEMA), F.lit(0)
    ).collect()
    assert dict(distances) == {**{i: i for i in range(14)}, 99: None}


def test_connected_components_handles_chains_of_any_length(spark):
    nodes = random.Random(8).sample(range(400), 400)
    chains = [nodes[:300], nodes[300:399], nodes[399:] * 2]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    components = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    ).collect()
    assert dict(components) == {node: min(chain) for chain in chains for node in chain}


def test_find_communities_recovers_planted_cliques(spark):
    cliques = [
        range(start, start + size)
        for start, size in [(0, 6), (10, 9), (20, 5), (30, 2)]
    ]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, 10, 1), (11, 20, 1), (21, 1, 1), (50, 50, 4)]
    communities = find_communities(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert dict(communities) == {
        50: 50,
        **{node: clique[0] for clique in cliques for node in clique},
    }


def test_station_communities_retain_most_trips_and_have_bounded_size(spark, sample_dir):
    edges = fetch_sql_rows(sample_dir, TRIP_EDGES_SQL)
    rows = station_network.station_communities(spark, sample_dir).collect()
    area_by_station = {row.station_id: row.area for row in rows}
    area_sizes = Counter(area_by_station.values())
    intra_area_trips = sum(
        trip_count
        for source, target, trip_count in edges
        if area_by_station[source] == area_by_station[target]
    )

    assert len(rows) == len({node for edge in edges for node in edge[:2]})
    assert intra_area_trips == sum(row.departures_within for row in rows)
    assert intra_area_trips > 0.7 * sum(trip_count for *_, trip_count in edges)
    assert max(area_sizes.values()) < 0.6 * len(rows)
    assert all(
        row.area_stations == area_sizes[row.area] and row.area_retention > 0.5
        for row in rows
    )
