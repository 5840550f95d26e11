"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from ranlens.llm.minhash import LshForest
from ranlens.llm.near_duplicates import near_duplicates
from tests.llm.brute_force import compute_near_duplicate_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    make_word,
)
from tests.support import assert_same_rows


def build_corpus():
    """Build a corpus with pairs above and below the similarity threshold, a chain of edits, large
    near- and exact-duplicate clusters, and templated pages, two of which are near-duplicates.
    """
    rng = random.Random(4)
    originals = [generate_words(rng, rng.randrange(30, 200)) for _ in range(80)]
    variants = [
        apply_random_edits(rng, words, rng.randrange(1, len(words) // 8))
        for words in originals
    ]
    chain = [generate_words(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    cluster = [
        apply_random_edits(rng, chain[0], rng.choice((1, 2, 3, 4, 8, 11)))
        for _ in range(200)
    ]
    template = generate_words(rng, 100)
    pages = [template + generate_words(rng, rng.randrange(14, 36)) for _ in range(120)]
    word_lists = [
        *originals,
        *variants,
        *chain,
        *cluster,
        *[originals[0]] * 150,
        *pages,
        pages[0][:-1],
    ]
    return assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", *map(" ".join, word_lists)]
    )


@pytest.mark.parametrize(
    ("width", "block_weight"), [(2, 500_000), (2, 20_000), (5, 20_000)]
)
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, width, block_weight
):
    texts = build_corpus()

    result_df = near_duplicates(
        create_documents_df(spark, texts),
        shingle_words=width,
        block_weight=block_weight,
    )

    assert_same_rows(result_df, compute_near_duplicate_rows(texts, width))


def test_similarity_threshold_is_inclusive(spark):
    words = [make_word(number) for number in range(300)]
    words_by_doc = {1: words[:100], 2: words[:80], 3: words[200:], 4: words[221:]}

    result_df = near_duplicates(
        create_documents_df(
            spark,
            {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc.items()},
        ),
        shingle_words=1,
    )

    assert_same_rows(
        result_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_lsh_forest_splits_only_oversized_regions():
    dense = [[0, 5, branch, leaf] for branch in (1, 2) for leaf in range(3)]
    sparse = [[0, 6, branch, 0] for branch in range(3)]
    labels = np.array([*dense, *sparse, [1, 6, 2, 0]])

    candidates = LshForest(depth=3, region_size=3, reach=1).neighbours(labels)

    within_region_pairs = {
        (a + s, b + s) for s in (0, 3, 6) for a, b in ((0, 1), (0, 2), (1, 2))
    }
    assert {
        pair for a, b in candidates for pair in zip(a, b)
    } == within_region_pairs | {(2, 3)}
