"""Graph algorithms as joins and aggregations over *links*, edges from ``source`` to ``target``.

Each algorithm runs to convergence rather than for a fixed number of iterations, and truncates its
lineage with a reliable checkpoint every few iterations.
"""

from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.iteration import rebind_to_session, iterating_over
from kerbflow.workspace import materialize_with_metrics

_WALK_STEPS_PER_CHECKPOINT = 6
_RELAXATIONS_PER_CHECKPOINT = 4
_CONTRACTIONS_PER_CHECKPOINT = 2

_IS_SELF_LOOP = "source = target"


def with_self_loops(links: DataFrame) -> DataFrame:
    """Add a self-loop of ``weight`` 0 to every node, to carry its state between iterations."""
    nodes = links.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    return links.unionByName(
        nodes.withColumns({"target": F.col("source"), "weight": F.lit(0)})
    )


def with_reverse_links(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Return every link in both directions, keeping ``extra_cols``."""
    endpoints_sql = "stack(2, source, target, target, source) AS (source, target)"
    return links.selectExpr(endpoints_sql, *extra_cols)


def page_rank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``, which
    needs no special case for dangling nodes. If an iteration changes no node's visits by more than
    d, each has a relative error of at most d. This bound guarantees the relative ``tolerance``.

    A graph with nearly disconnected components converges slowly. Each batch of iterations therefore
    starts from an extrapolation of the previous batch, which roughly halves the iteration count.
    """
    out_weight = F.sum("weight").over(Window.partitionBy("source"))
    transitions = with_self_loops(links).withColumn(
        "weight", F.zeroifnull(F.try_divide("weight", out_weight))
    )

    # Each node stores its visits from the most recent iterations, oldest first.
    visit_cols = [f"visits_{step}" for step in range(_WALK_STEPS_PER_CHECKPOINT + 1)]
    step_exprs = [
        F.expr(f"max(if({_IS_SELF_LOOP}, {new}, NULL)) AS {old}")
        for old, new in pairwise(visit_cols)
    ]
    step_exprs.append(
        F.expr(f"1 + {damping!r}D * sum(weight * {visit_cols[-1]}) AS {visit_cols[-1]}")
    )
    deltas = [f"({new} - {old})" for old, new in pairwise(visit_cols)]
    inner_products = ", ".join(f"sum({a} * {b})" for a, b in product(deltas, deltas))
    metric_exprs = {
        "change": F.expr(f"coalesce(max(abs({deltas[-1]})), 0)"),
        "total": F.expr(f"coalesce(sum({visit_cols[-1]}), 1)"),
        "products": F.expr(f"array({inner_products})"),
    }

    with iterating_over(transitions, "source") as transitions:
        ranks, initial_sql, change_threshold = (
            transitions.filter(_IS_SELF_LOOP),
            f"{1 / (1 - damping)!r}D",
            np.inf,
        )
        while True:
            ranks = ranks.selectExpr(
                "source", *(f"{initial_sql} AS {name}" for name in visit_cols)
            )
            for _ in deltas:
                ranks = _aggregate_messages(transitions, ranks, step_exprs)
            ranks, metrics = materialize_with_metrics(ranks, **metric_exprs)
            # Normalizing by the total can double the error.
            if metrics["change"] <= tolerance / (2 + tolerance):
                score = F.col(visit_cols[-1]) / metrics["total"]
                scores = ranks.select("source", score).toDF("node", "score")
                return rebind_to_session(links.sparkSession, scores)
            # Plain iteration always converges, so extrapolate again only once the change has halved.
            initial_sql = visit_cols[-1]
            if metrics["change"] < change_threshold:
                initial_sql = _extrapolate(visit_cols[1:], metrics["products"])
                change_threshold = metrics["change"] / 2


def _extrapolate(step_cols: list[str], inner_products: list[float]) -> str:
    """Build SQL for the weighted mean of the iterates that minimizes their combined residual.

    This is reduced rank extrapolation; ``inner_products`` is the deltas' flattened Gram matrix.
    """
    gram = np.reshape(inner_products, (len(step_cols), len(step_cols)))
    ridge = np.eye(len(step_cols)) * np.trace(gram) * 1e-14
    weights = np.linalg.solve(gram + ridge, np.ones(len(step_cols)))
    coefficients = (weights / weights.sum()).tolist()
    return " + ".join(
        f"{coef!r}D * {column}" for coef, column in zip(coefficients, step_cols)
    )


def shortest_paths(links: DataFrame, origin: Column) -> DataFrame:
    """Compute each ``node``'s shortest-path ``distance`` from ``origin``, or null if unreachable.

    Weights must be non-negative.
    """
    relax_exprs = [
        F.expr("min(try_add(distance, weight)) AS distance"),
        F.expr(f"min(if({_IS_SELF_LOOP}, distance, NULL)) AS before"),
    ]
    improved_count = F.expr("count_if(distance IS DISTINCT FROM before)")
    spark = links.sparkSession
    with iterating_over(with_self_loops(links), "source") as links:
        initial_distance = F.when(F.col("source") == origin, F.col("weight"))
        distances = links.filter(_IS_SELF_LOOP).select(
            "source", initial_distance.alias("distance")
        )
        while True:
            for _ in range(_RELAXATIONS_PER_CHECKPOINT):
                distances = _aggregate_messages(links, distances, relax_exprs)
            distances, metrics = materialize_with_metrics(
                distances, improved=improved_count
            )
            if not metrics["improved"]:
                return rebind_to_session(
                    spark, distances.selectExpr("source AS node", "distance")
                )


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each ``node`` to its connected ``component``, identified by its smallest node id.

    Links are rewired until every component is a star centred on its smallest node, which takes
    about log(n) iterations even on a long chain (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014).
    """
    min_neighbour = "min(target) OVER (PARTITION BY source)"
    non_self_target = "nullif(target, source)"
    # In a star, a node with a smaller neighbour is a leaf and has no other neighbours.
    is_unconverged = f"{min_neighbour} < source AND count({non_self_target}) OVER (PARTITION BY source) > 1"
    with iterating_over(links, "source") as stars:
        while True:
            for _ in range(_CONTRACTIONS_PER_CHECKPOINT):
                stars = (
                    with_reverse_links(stars)
                    .selectExpr("*", f"least(source, {min_neighbour}) AS hub")
                    .filter("target >= source")
                    .selectExpr("target AS source", "hub AS target")
                    .selectExpr("*", f"{min_neighbour} AS hub")
                    .selectExpr(
                        "explode(array(source, target)) AS source", "hub AS target"
                    )
                    .distinct()
                )
            flagged_links = with_reverse_links(stars).selectExpr(
                "*", f"{is_unconverged} AS unsettled"
            )
            stars, metrics = materialize_with_metrics(
                flagged_links.filter("source >= target"),
                unsettled=F.count_if("unsettled"),
            )
            if not metrics["unsettled"]:
                nodes = rebind_to_session(links.sparkSession, stars).groupBy("source")
                return nodes.agg(F.min("target")).toDF("node", "component")


def _aggregate_messages(
    links: DataFrame, nodes: DataFrame, agg_exprs: list[Column]
) -> DataFrame:
    """Send each node's columns along its outgoing links and aggregate them by target node."""
    aggregated = (
        links.join(nodes.hint("shuffle_hash"), "source")
        .groupBy("target")
        .agg(*agg_exprs)
    )
    return aggregated.withColumnRenamed("target", "source")
