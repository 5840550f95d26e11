"""Cluster near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated first. The rest are hash-partitioned into shards, so even a
cluster containing most rows causes no skew. Every vector is then queried against every shard, with
one task per shard pair. Edges are counted and merged into components inside those tasks and are
never materialized as pairs.

Two recall audits set the beam width. After building, each graph is tested with synthetic queries
whose similarity to its nodes is exactly the threshold. After searching, the edges found for a
sample of real rows are compared with brute force. Each audit doubles the beam until it passes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, shiftright

from ranlens.llm.arrays import find_group_offsets, mix64
from ranlens.llm.components import find_connected_components, merge_components
from ranlens.llm.corpus import deduplicate_by_key
from ranlens.llm.hnsw import HnswIndex
from ranlens.llm.tasks import Columns, map_groups
from ranlens.operators.lookup import join_lookup
from ranlens.workspace import materialize, materialize_measuring

log = logging.getLogger(__name__)

# Search cost is rows times shards, so use the largest size at which two shards fit in one task.
SHARD_VALUES = 4_000_000
MIN_SHARDS = 4

# The graphs use single precision, so hits within this tolerance of the threshold are verified too.
_ROUNDING_TOLERANCE = 1e-4
_COSINES_PER_BATCH = 2_000_000
_GRAPH_SCHEMA = (
    "shard int, dimension int, ids binary, copies binary, vectors binary, "
    "layers array<binary>, beam int"
)
_SEARCH_RESULT_SCHEMA = (
    "vec_id long, n_links long, smallest long, recall double, beam int"
)


@dataclass(frozen=True)
class SearchConfig:
    """HNSW parameters and the target ``recall``, measured on ``audit_rows`` rows per shard."""

    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    recall: float = 0.99
    audit_rows: int = 1000


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    search: SearchConfig = SearchConfig(),
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if their ``embedding`` cosine similarity, in double precision, is at least
    ``threshold``. Each component is identified by its smallest id, and that row is kept.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked,
    nor are vectors of different dimensions. Identical vectors are all linked to one another. Rows
    with a null id are dropped, and duplicate ids keep the greatest vector. Other columns are not
    read, and an empty table produces an empty result.
    """
    vectors = deduplicate_by_key(embeddings, "vec_id", "embedding").selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    hashed = vectors.selectExpr(
        "*",
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0) AS usable",
        "if(usable, struct(xxhash64(vector) AS a, xxhash64(1, vector) AS b), NULL) AS digest",
    )
    grouped = hashed.filter("usable").groupBy("digest", "vector")
    distinct, metrics = materialize_measuring(
        grouped.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies")),
        values=F.sum(F.size("vector")),
    )
    num_shards = max(MIN_SHARDS, math.ceil((metrics["values"] or 0) / shard_values))
    graphs = materialize(_build_graphs(distinct, num_shards, threshold, search))
    results, audit_metrics = materialize_measuring(
        _search_graphs(graphs, num_shards, threshold, search),
        recall=F.min("recall"),
        beam=F.max("beam"),
    )
    log.info(
        "Least audited recall %(recall)s with beams of up to %(beam)s.", audit_metrics
    )

    counts = results.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = find_connected_components(
        results.selectExpr("vec_id AS a", "smallest AS b"), "vec_id"
    )
    clusters = (
        distinct.join(counts, "vec_id", "left").join(components, "vec_id", "left")
    ).selectExpr(
        "digest",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    joined = join_lookup(
        hashed.select("vec_id", "digest"), clusters.filter("n_links > 0"), ["digest"]
    )
    labeled = joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return labeled.withColumn("kept", col("vec_id") == col("component_id"))


@dataclass(frozen=True)
class _Shard:
    ids: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    graph: HnswIndex
    beam: int

    @classmethod
    def from_row(cls, row: dict, search: SearchConfig) -> _Shard:
        ids, copies = (np.frombuffer(row[name], np.int64) for name in ("ids", "copies"))
        unit_vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        layers = [
            np.frombuffer(b, np.int32).reshape(-1, 2 * search.degree)
            for b in row["layers"]
        ]
        return cls(
            ids, copies, unit_vectors, HnswIndex(unit_vectors, layers), row["beam"]
        )


def _build_graphs(
    vectors: DataFrame, num_shards: int, threshold: float, search: SearchConfig
) -> DataFrame:
    """Build one HNSW graph per shard and vector dimension, each serialized as a row."""

    def build_shard(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch = batch.take(
            np.argsort(mix64(batch["vec_id"].to_numpy().view(np.uint64)))
        )
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            unit_vectors = _l2_normalize(
                rows["vector"].flatten().to_numpy().reshape(-1, dimension)
            )
            graph = HnswIndex.build(unit_vectors, search.degree, search.build_beam)
            yield {
                "shard": rows["shard"][:1],
                "dimension": [dimension],
                "ids": [rows["vec_id"].to_numpy().tobytes()],
                "copies": [rows["copies"].to_numpy().tobytes()],
                "vectors": [unit_vectors.tobytes()],
                "layers": [[layer.tobytes() for layer in graph.layers]],
                "beam": [_tune_beam_width(graph, threshold, search)],
            }

    shard = pmod(F.hash("vec_id"), lit(num_shards)).alias("shard")
    sharded = vectors.select(shard, "vec_id", "copies", "vector")
    return map_groups(sharded, "shard", num_shards, build_shard, _GRAPH_SCHEMA)


def _tune_beam_width(graph: HnswIndex, threshold: float, search: SearchConfig) -> int:
    """Return the smallest beam width that meets the target recall for edges at the threshold.

    Each edge is searched from both endpoints, so the miss rate is squared.
    """
    size = len(graph.vectors)
    targets = np.arange(size)[-search.audit_rows :]
    unit_vectors = graph.vectors[targets]
    orthogonal = np.random.default_rng(0).normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-9)
    queries = threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal
    beam = search.first_beam
    while beam < size:
        nodes = np.vstack([nodes for _, nodes, _ in graph.search(queries, beam)])
        miss_rate = (nodes != targets[:, None]).all(axis=1).mean()
        if 1 - miss_rate**2 >= search.recall:
            break
        beam *= 2
    return beam


def _search_graphs(
    graphs: DataFrame, num_shards: int, threshold: float, search: SearchConfig
) -> DataFrame:
    """Return each vector's edge count and smallest connected id for every shard pair."""

    def search_shard_pair(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows = {(row["dimension"], row["shard"]): row for row in batch.to_pylist()}
        for (dimension, shard), row in rows.items():
            if shard <= row["other"] and (other := rows.get((dimension, row["other"]))):
                left = _Shard.from_row(row, search)
                right = left if other is row else _Shard.from_row(other, search)
                yield _ShardPair(left, right, threshold).audited_findings(search)

    replicated = graphs.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS other"
    )
    low = least("shard", "other")
    high = greatest("shard", "other").cast("long")
    paired = replicated.withColumn("pair", shiftright(high * (high + 1), 1) + low)
    return map_groups(
        paired,
        "pair",
        num_shards * (num_shards + 1) // 2,
        search_shard_pair,
        _SEARCH_RESULT_SCHEMA,
    )


class _ShardPair:
    """Finds edges between two shards, or within one. Right node indices follow the left ones."""

    def __init__(self, left: _Shard, right: _Shard, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self._shift = 0 if left is right else len(left.ids)
        self._ids = np.concatenate([left.ids[: self._shift], right.ids])

    def audited_findings(self, search: SearchConfig) -> Columns:
        """Search the shards, doubling the beam width until the sample meets the target recall."""
        left, right = self._left, self._right
        sample = np.arange(len(left.ids))[-search.audit_rows :]
        brute_force = self._verify(sample, np.arange(len(right.ids)))
        expected = np.concatenate(
            [adjacency @ right.copies for _, adjacency in brute_force]
        )
        beam = max(left.beam, right.beam)
        while True:
            n_links, labels = self._links(self._groups(beam))
            recall = (
                (n_links[sample][expected > 0] / expected[expected > 0]).mean()
                if expected.any()
                else 1.0
            )
            if recall >= search.recall or beam >= len(right.ids):
                break
            beam *= 2
        linked_nodes = np.flatnonzero(n_links)
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, labels, self._ids)
        return {
            "vec_id": self._ids[linked_nodes],
            "n_links": n_links[linked_nodes],
            "smallest": min_ids[labels[linked_nodes]],
            "recall": np.full(len(linked_nodes), recall),
            "beam": np.full(len(linked_nodes), beam),
        }

    def _groups(self, beam: int) -> np.ndarray:
        """Label each node with its candidate group, formed from the search hits in both graphs."""
        labels = np.arange(len(self._ids))
        directions = [(self._left, 0, self._right, self._shift)]
        directions += [(self._right, self._shift, self._left, 0)] if self._shift else []
        for query_shard, query_offset, index_shard, node_offset in directions:
            for start, nodes, cosines in index_shard.graph.search(
                query_shard.units, beam
            ):
                is_hit = cosines >= self._threshold - _ROUNDING_TOLERANCE
                queries = query_offset + start + is_hit.nonzero()[0]
                labels = merge_components(labels, queries, node_offset + nodes[is_hit])
        return labels

    def _links(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Verify each candidate group and return every node's edge count and component label.

        A cluster far larger than the beam still forms one group, so all its edges are counted.
        """
        n_links = np.zeros(len(groups), np.int64)
        labels = np.arange(len(groups))
        order = np.argsort(groups, kind="stable")
        offsets = find_group_offsets(groups[order])
        for group in np.flatnonzero(np.diff(offsets) > 1):
            members = order[offsets[group] : offsets[group + 1]]
            left_idx = members[members < len(self._left.ids)]
            right_idx = members[members >= self._shift]
            right_offset = len(members) - len(right_idx)
            local_labels = np.arange(len(members))
            for chunk, adjacency in self._verify(left_idx, right_idx - self._shift):
                n_links[left_idx[chunk]] += (
                    adjacency @ self._right.copies[right_idx - self._shift]
                )
                if self._shift:
                    n_links[right_idx] += self._left.copies[left_idx[chunk]] @ adjacency
                a, b = (
                    adjacency
                    & (local_labels[chunk, None] != local_labels[right_offset:])
                ).nonzero()
                local_labels = merge_components(
                    local_labels, chunk[a], right_offset + b
                )
            labels[members] = members[local_labels]
        return n_links, labels

    def _verify(
        self, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of positions in ``left_idx`` with their exact adjacency to ``right_idx``."""
        right_vectors = self._right.units[right_idx].T
        chunk_size = max(1, _COSINES_PER_BATCH // len(right_idx))
        for chunk in np.split(
            np.arange(len(left_idx)), range(chunk_size, len(left_idx), chunk_size)
        ):
            is_similar = (
                self._left.units[left_idx[chunk]] @ right_vectors >= self._threshold
            )
            yield chunk, is_similar & (left_idx[chunk, None] != right_idx + self._shift)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
