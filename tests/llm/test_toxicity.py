"""Tests for the toxicity classifier on held-out documents. The insults are invented words."""

import random

import numpy as np
import pytest

from ranlens.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity
from tests.llm.corpora import create_documents_df, generate_words, make_word
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def build_corpus():
    """Return texts and labels where a unigram, bigram or skip-gram determines toxicity."""
    rng, texts, labels = random.Random(12), {}, {}
    for doc_id in range(2400):
        gap_word = make_word(rng.randrange(10**6))
        toxic_phrases = ["Snorkwad!", "mud bucket", f"you {gap_word} turnip"]
        benign_phrases = ["snork", "bucket mud", f"turnip {gap_word} you"]
        labels[doc_id] = int(rng.random() < 0.2)
        words = generate_words(rng, rng.randrange(5, 200))
        words.insert(
            rng.randrange(len(words)),
            rng.choice(toxic_phrases if labels[doc_id] else benign_phrases),
        )
        texts[doc_id] = " ".join(words)
    return texts, labels


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 500_000, "max_examples": 1700}]
)
def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, options):
    texts, labels = build_corpus()
    texts |= {9000: "ba " * 100_000 + "snorkwad", 9001: None, 9002: ""}
    docs_df = create_documents_df(spark, texts)
    labels_df = create_df(spark, list(labels.items())[:2000], LABELS_SCHEMA)

    model = train_toxicity(docs_df, labels_df, **options)
    scored_rows = score_toxicity(docs_df, model).collect()

    predictions = {row.doc_id: row.predicted for row in scored_rows}
    assert (
        np.mean([predictions[doc_id] == labels[doc_id] for doc_id in range(2000, 2400)])
        >= 0.99
    )
    assert [predictions[doc_id] for doc_id in (9000, 9001, 9002)] == [1, 0, 0]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len(model.weights) < 300


def test_first_ftrl_update_matches_published_formula():
    optimizer = FtrlConfig(alpha=0.5, beta=1, l1=0.6, l2=0.1, epochs=1)

    weights = optimizer.fit(
        [np.array([0, 1])], np.array([1]), np.array([1.0, 4.0, 1.0]), 0.0
    )

    assert weights == pytest.approx([0, (2 - 0.6) / ((1 + 2) / 0.5 + 0.1), 0])


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (77, 1)], [(1, 0), (2, 0)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = create_documents_df(spark, {1: "some text", 2: None})

    model = train_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))

    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [0, 0]
