"""Community detection on weighted graphs using the parallel Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks" (2008), and Lu et al.,
"Parallel heuristics for scalable community detection" (2015).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.graphs import with_reverse_links, with_self_loops
from kerbflow.operators.iteration import rebind_to_session, iterating_over
from kerbflow.workspace import materialize, materialize_with_metrics

# The local moving phase stops when an iteration improves modularity by less than this.
_MIN_MODULARITY_GAIN = 1e-3

# ``pull`` is the link weight between a node and a community minus its expected value under the null
# model. Between two singleton communities, only the node with the lower (volume, community) may
# move; otherwise the two would just swap communities.
_BEST_COMMUNITY_SQL = """
    WITH options AS (
        SELECT source AS node, community, volume, alone, sum(weight) AS whole_weight,
               sum(if(source = target, 0, weight)) AS weight_to_others,
               bool_or(source = target) AS is_home,
               sum(sum(weight)) OVER (PARTITION BY source) AS degree
        FROM {ties} GROUP BY source, community, volume, alone),
    rated AS (
        SELECT *, struct(
            weight_to_others - degree / :total * if(is_home, volume - degree, volume) AS pull,
            is_home, struct(volume, community) AS standing, alone) AS rating
        FROM options)
    SELECT node, degree, modularity, home.standing.community AS community,
           if(home.alone AND best.alone AND best.standing < home.standing, home, best)
               .standing.community AS choice
    FROM (SELECT node, degree, max(rating) AS best, max(if(is_home, rating, NULL)) AS home,
                 sum(if(is_home, whole_weight - degree / :total * volume, 0)) / :total AS modularity
          FROM rated GROUP BY node, degree)
"""


def find_communities(links: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by its smallest node id.

    Links have a ``source``, a ``target`` and a positive ``weight``, and are treated as undirected.
    Nodes move to the neighbouring community with the largest gain in modularity (intra-community
    weight above that expected by chance). Once this converges, the graph is contracted and whole
    communities move in the same way. The result does not depend on partitioning or a random seed.
    """
    with iterating_over(
        _sum_link_weights(with_reverse_links(with_self_loops(links), "weight")),
        "target",
    ) as graph:
        membership, metrics = materialize_with_metrics(
            _init_singleton_communities(graph), weight=F.sum("degree")
        )
        total_weight = metrics["weight"]
        if total_weight:
            membership, modularity = _optimize_modularity(
                graph, membership, total_weight
            )
            while True:
                contracted = materialize(_contract_graph(graph, membership))
                coarse_membership, merged_modularity = _optimize_modularity(
                    contracted, _init_singleton_communities(contracted), total_weight
                )
                if merged_modularity <= modularity + 1e-12:
                    break
                merge_mapping = coarse_membership.selectExpr(
                    "node AS community", "community AS merged"
                )
                merged = membership.join(merge_mapping, "community")
                merged = merged.selectExpr("node", "degree", "merged AS community")
                membership, modularity = _optimize_modularity(
                    graph, merged, total_weight
                )
    membership = rebind_to_session(links.sparkSession, membership)
    return membership.selectExpr(
        "node", "min(node) OVER (PARTITION BY community) AS community"
    )


def _sum_link_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    degrees = graph.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", F.col("node"))


def _contract_graph(graph: DataFrame, membership: DataFrame) -> DataFrame:
    """Contract each community into a single node, summing the link weights."""
    for endpoint in ("target", "source"):
        communities = membership.select(F.col("node").alias(endpoint), "community")
        graph = (
            graph.join(communities, endpoint)
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    return _sum_link_weights(graph)


def _optimize_modularity(
    graph: DataFrame, membership: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Move nodes until convergence and return the best membership found and its modularity."""
    best_membership = membership
    best_modularity = -1.0
    while True:
        choices, metrics = materialize_with_metrics(
            _choose_communities(graph, membership, total_weight),
            modularity=F.sum("modularity"),
            moves=F.count_if(F.col("choice") != F.col("community")),
        )
        gain = metrics["modularity"] - best_modularity
        if gain > 1e-12:
            best_membership = choices.select("node", "degree", "community")
            best_modularity = metrics["modularity"]
        if gain < _MIN_MODULARITY_GAIN or not metrics["moves"]:
            return best_membership, best_modularity
        membership = choices.select(
            "node", "degree", F.col("choice").alias("community")
        )


def _choose_communities(
    graph: DataFrame, membership: DataFrame, total_weight: float
) -> DataFrame:
    """Compute each node's current ``modularity`` contribution and next community (``choice``)."""
    neighbours = membership.selectExpr(
        "node AS target",
        "community",
        "sum(degree) OVER (PARTITION BY community) AS volume",
        "count(*) OVER (PARTITION BY community) = 1 AS alone",
    )
    community_links = graph.join(neighbours.hint("shuffle_hash"), "target")
    return graph.sparkSession.sql(
        _BEST_COMMUNITY_SQL, {"total": float(total_weight)}, ties=community_links
    )
