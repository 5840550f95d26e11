"""Tests for suffix tree probabilities and language model document scoring."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from ranlens.llm.bundles import pack_bundles, unpack_bundles
from ranlens.llm.language_model import (
    TreeGrowthConfig,
    score_documents,
    train_language_model,
)
from ranlens.llm.suffix_tree import END, SuffixTree, iter_ngram_keys
from ranlens.llm.tasks import map_partitions
from tests.llm.brute_force import compute_suffix_tree_gains, compute_unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_words,
    make_word,
)
from tests.support import assert_same_rows, settings


def fit_suffix_tree(spark, symbols, alphabet_size):
    """Return a fitted depth-3 suffix tree, its log gain function and its root distribution."""
    unigram_counts = np.bincount(symbols, minlength=alphabet_size)
    root_probs = unigram_counts / unigram_counts.sum()
    root = pa.table(
        {
            "symbol": np.arange(alphabet_size),
            "count": unigram_counts,
            "chance": root_probs,
        }
    )
    levels = []
    for (prefix_keys, _), (keys, valid_mask) in pairwise(iter_ngram_keys(symbols, 4)):
        ngrams = pd.DataFrame(
            {"key": keys, "prefix": np.roll(prefix_keys, 1), "symbol": symbols}
        )[valid_mask]
        counts = ngrams[
            ngrams.groupby("prefix")["key"].transform("size") >= 20
        ].value_counts()
        levels.append(spark.createDataFrame(counts[counts >= 10].reset_index()))
    tree = SuffixTree(spark.createDataFrame(root), levels, divergence=2)
    gains = tree.gains().toPandas().set_index("key")

    def compute_log_gains(symbols):
        ngrams = iter_ngram_keys(symbols, 4)
        matches = [
            (gains.reindex(keys, fill_value=0), valid_mask)
            for keys, valid_mask in ngrams
        ]
        return sum(
            rows.own_gain.to_numpy() * valid_mask
            + np.roll(rows.next_gain.to_numpy() * valid_mask, 1)
            for rows, valid_mask in matches
        )

    return tree, compute_log_gains, root_probs


def generate_markov_sequence():
    """Generate independent symbols, except that the bigram (1, 2) is always followed by 3."""
    rng, symbols = random.Random(9), []
    for _ in range(40_000):
        matches_context = symbols[-2:] == [1, 2]
        symbols.append(
            3 if matches_context else rng.choices(range(6), [2, 30, 30, 10, 10, 1])[0]
        )
    return np.array([*symbols, END])


def test_next_symbol_probabilities_sum_to_one(spark):
    _, compute_log_gains, root_probs = fit_suffix_tree(
        spark, generate_markov_sequence(), 6
    )

    for history in product(range(6), repeat=3):
        gains = [
            compute_log_gains(np.array([*history, symbol, END]))[3]
            for symbol in range(6)
        ]
        assert root_probs @ 10 ** np.array(gains) == pytest.approx(1)


def test_retains_only_informative_contexts_and_scores_with_longest_match(spark):
    tree, compute_log_gains, root_probs = fit_suffix_tree(
        spark, generate_markov_sequence(), 6
    )

    def compute_prob_of_three(*history):
        return (
            root_probs[3]
            * 10 ** compute_log_gains(np.array([*history, 3, END]))[len(history)]
        )

    assert tree.retained[1].count() <= 6 and tree.retained[2].count() == 0
    assert compute_prob_of_three(4, 1, 2) > 0.99
    assert compute_prob_of_three(1, 4, 2) == pytest.approx(10 / 83, abs=0.03)
    assert compute_prob_of_three(1, END, 2) == compute_prob_of_three(2)


@pytest.mark.parametrize(
    "growth", [TreeGrowthConfig(), TreeGrowthConfig(run_share=0.02)]
)
def test_base_scores_are_exact_regardless_of_rare_word_threshold(spark, growth):
    rng = random.Random(10)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(generate_words(rng, 80)).title() for _ in range(150)),
        ]
    )
    train_texts = dict(list(texts.items())[3::2])

    model = train_language_model(create_documents_df(spark, train_texts), growth)
    scored_df = score_documents(create_documents_df(spark, texts), model)

    assert_same_rows(
        scored_df.drop("score"), compute_unigram_scores(texts, train_texts)
    )
    assert scored_df.where("NOT score < 0 OR score = double('-inf')").isEmpty()


@pytest.mark.parametrize(
    "growth", [TreeGrowthConfig(), TreeGrowthConfig(run_share=0.05)]
)
def test_includes_ngrams_seen_five_times_regardless_of_relative_frequency(
    spark, growth
):
    rng = random.Random(12)
    phrases = [
        [make_word(rng.randrange(400)) for _ in range(rng.randint(1, 6))]
        for _ in range(120)
    ]
    weights = [1 / rank for rank in range(1, 121)]
    word_lists = [
        sum(rng.choices(phrases, weights, k=rng.randrange(12)), []) for _ in range(400)
    ]
    texts = dict(enumerate(map(" ".join, word_lists)))
    docs_df = create_documents_df(spark, texts)

    model = train_language_model(docs_df.where("doc_id < 350"), growth)
    scored_rows = score_documents(docs_df, model).collect()

    gains = {row.doc_id: row.score - row.base_score for row in scored_rows}
    assert gains == pytest.approx(compute_suffix_tree_gains(texts, range(350)))


def test_held_out_texts_score_above_base_and_shuffled_texts_below(spark):
    rng = random.Random(11)
    phrases = [[make_word(rng.randrange(60)) for _ in range(4)] for _ in range(50)]
    word_lists = [sum(rng.choices(phrases, k=20), []) for _ in range(220)]
    shuffled = [rng.sample(words, len(words)) for words in word_lists[200:]]
    docs_df = create_documents_df(
        spark, dict(enumerate(map(" ".join, word_lists + shuffled)))
    )

    model = train_language_model(docs_df.where("doc_id < 200"))
    scored_rows = score_documents(docs_df.where("doc_id >= 200"), model).collect()

    assert all(
        row.score > 0.5 * row.base_score for row in scored_rows if row.doc_id < 220
    )
    assert all(row.score < row.base_score for row in scored_rows if row.doc_id >= 220)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(create_documents_df(spark, {}))

    assert_same_rows(
        score_documents(create_documents_df(spark, {1: "a b"}), model),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_counting_and_lookup_avoid_shuffling_one_row_per_ngram(spark, written_plans):
    texts = {doc_id: "a b c d a b e " * (doc_id % 5) for doc_id in range(-20, 20)}
    docs_df = create_documents_df(spark, texts)

    scored_rows = score_documents(
        docs_df, train_language_model(docs_df, TreeGrowthConfig(run_share=0.1))
    ).collect()

    gains = {row.doc_id: row.score - row.base_score for row in scored_rows}
    assert gains == pytest.approx(compute_suffix_tree_gains(texts, list(texts)))
    assert not re.search(
        r"hashpartitioning\(prefix#\w+, symbol|explode", " ".join(written_plans)
    )
    assert "base_score" in written_plans[-1] and "Join" not in written_plans[-1]


def test_scores_are_independent_of_bucket_count(spark, monkeypatch):
    for name in ("_BUCKET_TOKENS", "_BUCKET_ENTRIES"):
        monkeypatch.setattr(f"ranlens.llm.language_model.{name}", (1, 1000))
    rng = random.Random(13)
    phrases = [
        " ".join(make_word(rng.randrange(90)) for _ in range(3)) for _ in range(60)
    ]
    texts = {
        doc_id: " ".join(rng.choices(phrases, k=doc_id % 7)) for doc_id in range(150)
    }
    train_texts = {doc_id: texts[doc_id] for doc_id in range(120)}
    docs_df = create_documents_df(spark, texts)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        model = train_language_model(
            create_documents_df(spark, train_texts), TreeGrowthConfig(run_share=0.05)
        )
        scored_df = score_documents(docs_df, model)

    assert_same_rows(
        scored_df.drop("score"), compute_unigram_scores(texts, train_texts)
    )
    gains = {row.doc_id: row.score - row.base_score for row in scored_df.collect()}
    assert gains == pytest.approx(compute_suffix_tree_gains(texts, list(train_texts)))


def test_scoring_emits_one_row_per_document_as_corpus_and_bucket_count_grow(
    spark, monkeypatch
):
    rng, observations = random.Random(14), []
    docs_df = create_documents_df(
        spark,
        {doc_id: " ".join(generate_words(rng, 60, 200)) for doc_id in range(1000)},
    )
    model = train_language_model(docs_df, TreeGrowthConfig(depth=2, run_share=0.1))

    def map_and_count_rows(*args):
        observations.append(Observation())
        return map_partitions(*args).observe(observations[-1], count("*").alias("rows"))

    monkeypatch.setattr("ranlens.llm.language_model.map_partitions", map_and_count_rows)
    monkeypatch.setattr(
        "ranlens.llm.language_model._BUCKET_TEXT_BYTES", (30_000, 30_000)
    )
    for num_docs in (200, 1000):
        observations.clear()
        score_documents(docs_df.where(f"doc_id < {num_docs}"), model)
        assert max(observation.get["rows"] for observation in observations) == num_docs


def test_scores_are_correct_when_partial_scores_are_summed_in_batches(
    spark, monkeypatch
):
    monkeypatch.setattr("ranlens.llm.language_model._SHARES_AT_ONCE", 7)
    monkeypatch.setattr("ranlens.llm.language_model._BUCKET_TEXT_BYTES", (4000, 4000))
    rng = random.Random(15)
    texts = assign_doc_ids(
        [None, "", *(" ".join(generate_words(rng, 40, 200)) for _ in range(120))]
    )
    docs_df = create_documents_df(spark, texts)
    model = train_language_model(docs_df, TreeGrowthConfig(run_share=0.1))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        scored_df = score_documents(docs_df, model)

    assert_same_rows(scored_df.drop("score"), compute_unigram_scores(texts, texts))
    gains = {row.doc_id: row.score - row.base_score for row in scored_df.collect()}
    assert gains == pytest.approx(compute_suffix_tree_gains(texts, list(texts)))


def test_bundle_round_trip_preserves_bits_and_row_order_within_buckets():
    keys = np.array([5, -(2**63), 3, 2**63 - 2])
    values = np.array([0.1, -2.5, np.inf, 0.0])

    bundles = pa.record_batch(
        dict(pack_bundles([keys, values], keys, buckets=2, kind=1))
    )

    unpacked_keys, value_bits = unpack_bundles(bundles, 2, kind=1)
    assert unpacked_keys.tolist() == [-(2**63), 2**63 - 2, 5, 3]
    assert value_bits.view(float).tolist() == [-2.5, 0.0, 0.1, np.inf]
    assert unpack_bundles(bundles, 3, kind=0).shape == (3, 0)
