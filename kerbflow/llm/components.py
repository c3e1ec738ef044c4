"""Connected components of a document graph, computed without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.execution import checkpoint_with_metrics


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``node`` to a smaller ``parent`` until each component is a star graph.

    Returns one row per non-root node, with the component's smallest node as its ``parent``. Each
    iteration points a node at its minimum parent's own minimum parent, if any (pointer jumping),
    and links the node's other parents to its minimum parent. Path lengths halve, so even long
    chains converge quickly. An iteration costs one aggregation and two joins; adaptive query
    execution splits the skewed partitions caused by large stars.
    """
    while True:
        min_edges = edges.groupBy("node").agg(F.min("parent").alias("least"))
        shortcuts = min_edges.join(
            min_edges.toDF("least", "beyond"), "least", "left"
        ).selectExpr(
            "node", "coalesce(beyond, least) AS parent", "beyond IS NOT NULL AS changed"
        )
        other_edges = edges.join(min_edges, "node").filter("parent > least")
        reparented = other_edges.selectExpr(
            "parent AS node", "least AS parent", "true AS changed"
        )
        edges, metrics = checkpoint_with_metrics(
            shortcuts.union(reparented.distinct()), changes=F.count_if("changed")
        )
        if not metrics["changes"]:
            return edges.drop("changed")
