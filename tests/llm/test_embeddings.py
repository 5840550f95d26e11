"""Tests for near-duplicate embedding detection, checked against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ranlens.llm.embeddings import SearchConfig, find_embedding_duplicates
from ranlens.llm.hnsw import HnswIndex
from tests.llm.brute_force import smallest_reachable
from tests.support import assert_same_rows


def create_embeddings_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    clashing_columns = (
        "vector",
        "usable",
        "digest",
        "n_links",
        "component_id",
        "kept",
        "shard",
    )
    columns |= {
        name: pa.array(["mine"] * len(rows), pa.string()) for name in clashing_columns
    }
    return spark.createDataFrame(pa.table(columns))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_test_vectors():
    """Generate near-threshold pairs, a cluster far larger than the beam, and exact duplicates."""
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(900, 32))
    perturbed = base_vectors[:300] + rng.normal(size=(300, 32)) * 0.48
    cluster = base_vectors[0] + rng.normal(size=(500, 32)) * rng.uniform(
        0.1, 0.45, (500, 1)
    )
    return rng.permutation(
        np.vstack([base_vectors, perturbed, cluster, np.tile(perturbed[1], (300, 1))])
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(recall=1),
        SearchConfig(degree=3, build_beam=4, first_beam=1, recall=1),
    ],
)
def test_beam_widens_until_links_and_components_match_brute_force(spark, search):
    vectors = generate_test_vectors()
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = smallest_reachable(range(len(vectors)), zip(*adjacency.nonzero()))

    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), search=search
    )

    link_counts = adjacency.sum(axis=1).tolist()
    assert_same_rows(
        result_df,
        [
            (vec_id, link_counts[vec_id], root, vec_id == root)
            for vec_id, root in component_ids.items()
        ],
    )


def test_small_audit_sample_gives_high_recall_without_false_positives(spark):
    rng = np.random.default_rng(6)
    base_vectors = rng.normal(size=(3000, 48))
    vectors = np.vstack(
        [base_vectors, base_vectors + rng.normal(size=base_vectors.shape) * 0.45]
    )
    expected_counts = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ).sum(axis=1) - 1

    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    actual = (
        find_embedding_duplicates(embeddings_df, search=SearchConfig(audit_rows=100))
        .toArrow()
        .sort_by("vec_id")
    )

    assert (actual["n_links"].to_numpy() <= expected_counts).all()
    assert actual["n_links"].to_numpy().sum() >= 0.98 * expected_counts.sum()


def test_narrow_beam_finds_near_duplicates_across_hnsw_layers():
    rng = np.random.default_rng(7)
    vectors = normalize_vectors(rng.normal(size=(4000, 24)))
    index = HnswIndex.build(vectors, degree=8, beam=32)

    results = index.search(
        normalize_vectors(vectors + rng.normal(size=vectors.shape) * 0.04), beam=24
    )

    assert [len(layer) for layer in index.layers] == [7, 62, 500, 4000]
    neighbour_ids = np.vstack([nodes for _, nodes, _ in results])
    assert (neighbour_ids == np.arange(4000)[:, None]).any(axis=1).mean() > 0.95


def test_invalid_vectors_have_no_links_and_ids_are_deduplicated(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
    ]
    rows += [
        (20, [1.0, 0.0]),
        (21, None),
        (None, [1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [2.0]),
    ]

    result_df = find_embedding_duplicates(create_embeddings_df(spark, rows))

    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 23, 24)
    ]
    assert_same_rows(
        result_df,
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)],
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_embedding_duplicates(create_embeddings_df(spark, []))

    assert (result_df.columns, result_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
