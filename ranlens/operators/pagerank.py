"""Weighted PageRank (Brin and Page, 1998)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ranlens.workspace import IterationState, materialize, materialize_measuring


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute node ``score`` and ``in_degree`` from edges (``source``, ``target``, ``weight``).

    Scores start uniform and always sum to 1. Dangling nodes distribute their score evenly across
    all nodes. The dangling and teleport contributions are the same for every node, so they are
    tracked as one scalar, and each iteration needs only one join with the edges and one sum.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0, target, 0 * weight, 1) AS (node, out, into)"
    )
    nodes, graph_metrics = materialize_measuring(
        endpoints.groupBy("node").agg(
            F.sum("out").alias("out"), F.sum("into").alias("in_degree")
        ),
        size=count("*"),
    )
    num_nodes = max(graph_metrics["size"], 1)
    # Cache the edges partitioned and sorted by join key to avoid reshuffling them.
    # Lost cache blocks are recomputed from storage.
    transitions = (
        edges.join(nodes.selectExpr("node AS source", "out"), "source")
        .selectExpr("source", "target", f"{damping!r}D * weight / out AS share")
        .repartition("source")
        .sortWithinPartitions("source")
        .persist()
    )
    contribs = nodes.selectExpr("node", "0D AS received")
    base_score = 1 / num_nodes
    iteration_state = IterationState()
    try:
        for _ in range(iterations if graph_metrics["size"] else 0):
            contrib_sum = expr(
                f"sum(share * (coalesce(received, 0) + {base_score!r}D)) AS received"
            )
            joined = transitions.join(
                contribs.withColumnRenamed("node", "source"), "source", "left"
            )
            contribs, metrics = iteration_state.store(
                joined.groupBy(col("target").alias("node")).agg(contrib_sum),
                passed=F.sum("received"),
            )
            base_score = (1 - metrics["passed"]) / num_nodes
    finally:
        transitions.unpersist()
    return nodes.join(contribs, "node", "left").selectExpr(
        "node", f"coalesce(received, 0) + {base_score!r}D AS score", "in_degree"
    )
