"""Connected components, computed within a single task or distributed across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ranlens.llm.tasks import Batches, Columns, map_partitions
from ranlens.operators.components import merge_connected_labels
from ranlens.workspace import materialize_measuring

EDGE_SCHEMA = "a long, b long"

# Maximum number of edges to process in a single task (16 MB of ids).
EDGES_PER_TASK = 1_000_000


def merge_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union components along edges (``a``, ``b``); a label is its component's smallest member."""
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def find_spanning_edges(a: np.ndarray, b: np.ndarray) -> Columns:
    """Return a spanning forest that connects each id to the smallest id in its component."""
    ids, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    root_ids = ids[
        merge_components(np.arange(len(ids)), indices[: len(a)], indices[len(a) :])
    ]
    return {"a": ids[ids != root_ids], "b": root_ids[ids != root_ids]}


def find_connected_components(
    edges: DataFrame, key: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root node ``key`` to its ``component_id``, the smallest id in its component.

    The edges (``a``, ``b``) are counted first. Up to ``edges_per_task`` are processed in a single
    task; larger graphs use iterative distributed contraction, which gives the same result.
    """

    def find_local_components(batches: Batches) -> Iterator[Columns]:
        if batch_list := list(batches):
            combined = pa.concat_batches(batch_list)
            yield find_spanning_edges(
                combined["a"].to_numpy(), combined["b"].to_numpy()
            )

    edges, metrics = materialize_measuring(edges.filter("a != b"), size=count("*"))
    if metrics["size"] <= edges_per_task:
        components = map_partitions(
            edges.coalesce(1), find_local_components, EDGE_SCHEMA
        )
    else:
        ids = edges.selectExpr("explode(array(a, b)) AS id").distinct()
        components = merge_connected_labels(
            ids.selectExpr("id", "id AS label"), "label", edges, []
        )
    return components.toDF(key, "component_id").filter(col(key) != col("component_id"))
