"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
Features are binary indicators for unigrams, bigrams and 1-skip bigrams, each identified by a
64-bit hash. L1 regularisation keeps the model sparse, so it can be broadcast and scoring needs
no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, octet_length, pmod, xxhash64

from ranlens.llm.arrays import (
    segments_to_binary_array,
    to_bytes_and_offsets,
    mix64,
    lengths_to_segment_ids,
)
from ranlens.llm.corpus import broadcast_if_small, get_document_texts, exclude_documents
from ranlens.llm.tasks import Columns, map_groups, map_texts
from ranlens.llm.words import hash_ngrams, split_terms
from ranlens.workspace import materialize_measuring, temporary_steps

MAX_EXAMPLES = 50_000
MAX_FEATURES = 1_000_000

# Bytes of text per training shard. One model is fitted per shard, and the models are averaged.
SHARD_BYTES = 64 << 20

_BIAS = -1


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters and training loop.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01
    epochs: int = 8

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_values: np.ndarray,
        offset: float,
    ) -> np.ndarray:
        """Fit one weight per feature.

        Each example lists its active feature indices; ``feature_values`` holds the value each
        feature takes when active.
        """
        z = np.zeros(len(feature_values))
        sum_sq_grads = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices = examples[i].astype(np.intp)
                values = feature_values[indices]
                grad_norms = np.sqrt(sum_sq_grads[indices])
                weights = self._weights(z[indices], grad_norms)
                gradient = (_sigmoid(offset + weights @ values) - labels[i]) * values
                sum_sq_grads[indices] = new_sum_sq = (
                    grad_norms * grad_norms + gradient * gradient
                )
                z[indices] += (
                    gradient - (np.sqrt(new_sum_sq) - grad_norms) / self.alpha * weights
                )
        return self._weights(z, np.sqrt(sum_sq_grads))

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model holding only the features with non-zero weights."""

    features: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, feature_indices = _find_feature_indices(texts, self.features)
        return _sigmoid(
            self.bias
            + np.bincount(text_indices, self.weights[feature_indices], len(texts))
        )


@temporary_steps()
def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    optimiser: FtrlConfig = FtrlConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to ``max_examples`` labelled documents are sampled by a hash of their ids. A feature must
    occur in at least two toxic examples, and only the ``max_features`` most frequent are used,
    which bounds the model size. Null labels are ignored and conflicting labels resolve to 1.
    With no training examples, the model predicts every text as non-toxic.
    """
    examples, metrics = materialize_measuring(
        _sample_examples(get_document_texts(documents), labels, max_examples),
        size=count("*"),
        text_bytes=F.sum(octet_length("text")),
    )
    features = _select_frequent_features(examples.where("toxic"), max_features)
    if not metrics["size"]:
        return ToxicityModel(
            features, np.zeros(0), _compute_prior_log_odds(np.zeros(0, bool))
        )
    features_bc = documents.sparkSession.sparkContext.broadcast(features)

    def encode(batch: pa.RecordBatch) -> Columns:
        text_indices, feature_indices = _find_feature_indices(
            batch["text"], features_bc.value
        )
        offsets = np.searchsorted(text_indices, np.arange(batch.num_rows + 1))
        active_features = segments_to_binary_array(
            feature_indices.astype(np.int32), offsets
        )
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "present": active_features,
        }

    def fit_shard(shard: pa.RecordBatch) -> Iterator[Columns]:
        weights = (
            _fit_shard(shard, len(features_bc.value), optimiser)
            * shard.num_rows
            / metrics["size"]
        )
        indices = np.append(np.flatnonzero(weights[:_BIAS]), _BIAS)
        yield {"feature": indices, "weight": weights[indices]}

    num_shards = max(1, math.ceil(metrics["text_bytes"] / shard_bytes))
    encoded_df = map_texts(
        examples, encode, "doc_id long, toxic boolean, present binary"
    )
    sharded_df = encoded_df.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    shard_weights = map_groups(
        sharded_df, "shard", num_shards, fit_shard, "feature long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    indices, weights = (
        column.to_numpy() for column in mean_weights.sort_by("feature").columns
    )
    return ToxicityModel(features[indices[1:]], weights[1:], float(weights[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5).

    Only the text is used; an empty or null text is scored from the bias alone. See
    :mod:`ranlens.llm.corpus` for how null ids, duplicate ids, very long texts, extra columns and
    empty tables are handled.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": model_bc.value.scores(batch["text"]),
        }

    scored_df = map_texts(
        get_document_texts(documents), score_batch, "doc_id long, score double"
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the documents predicted to be toxic, preserving all columns."""
    return exclude_documents(
        documents, score_toxicity(documents, model).where("predicted = 1")
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    doc_labels, metrics = materialize_measuring(
        doc_labels.join(texts, "doc_id", "semi"), size=count("*")
    )
    # Pre-filter so that the single task selecting the lowest sample keys reads few extra rows.
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    candidates = doc_labels.where(sample_key * metrics["size"] < 2 * max_examples + 100)
    return texts.join(
        broadcast_if_small(candidates.orderBy(sample_key).limit(max_examples)), "doc_id"
    )


def _select_frequent_features(texts: DataFrame, max_features: int) -> pd.Index:
    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        text_indices, hashes = _extract_features(batch["text"])
        codes, features = pd.factorize(hashes)
        _, feature_indices = _distinct_pairs(text_indices, codes)
        return {"feature": features, "texts": np.bincount(feature_indices)}

    partial_counts = map_texts(
        texts.select("text"), count_doc_frequencies, "feature long, texts long"
    )
    frequent_features = (
        partial_counts.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .where("texts > 1")
    )
    top_features = frequent_features.orderBy(desc("texts"), "feature").limit(
        max_features
    )
    return pd.Index(top_features.toArrow()["feature"].to_numpy())


def _fit_shard(
    shard: pa.RecordBatch, num_features: int, optimiser: FtrlConfig
) -> np.ndarray:
    """Fit a model on one shard and return the feature weights followed by the bias.

    Features are scaled by their absolute log-count ratio between the two classes, as in Wang and
    Manning, "Baselines and bigrams" (2012), so the few discriminative words in a long text
    outweigh the rest.
    """
    data, offsets = to_bytes_and_offsets(shard["present"])
    order = np.argsort(shard["doc_id"].to_numpy())
    active_features = np.split(data.view(np.int32), offsets[1:-1] // 4)
    examples = [np.append(active_features[row], np.int32(_BIAS)) for row in order]
    is_toxic = shard["toxic"].to_numpy(zero_copy_only=False)[order]

    feature_counts = np.zeros((2, num_features + 1))
    for example, label in zip(examples, is_toxic):
        feature_counts[int(label), example] += 1
    class_fractions = (feature_counts.sum(axis=1, keepdims=True) + 1) / (
        feature_counts.sum() + 2
    )
    clean_log_counts, toxic_log_counts = np.log(feature_counts / class_fractions + 10)
    feature_values = np.abs(toxic_log_counts - clean_log_counts)
    feature_values[_BIAS] = 1

    weights = (
        optimiser.fit(
            examples, is_toxic, feature_values, _compute_prior_log_odds(is_toxic)
        )
        * feature_values
    )
    weights[_BIAS] += _compute_prior_log_odds(is_toxic)
    return weights


def _compute_prior_log_odds(is_toxic: np.ndarray) -> float:
    """Return the prior log-odds of toxicity, smoothed towards non-toxic for small samples."""
    return math.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 2))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every unigram, bigram and skip-gram."""
    terms = split_terms(texts)
    unigrams = terms.hashes()
    remaining = terms.remaining()
    text_indices = lengths_to_segment_ids(terms.counts)
    bigrams = hash_ngrams(unigrams, 2)[remaining > 1]
    skip_grams = mix64(mix64(unigrams) + np.roll(unigrams, -2))[remaining > 2]
    all_text_indices = np.concatenate(
        [text_indices, text_indices[remaining > 1], text_indices[remaining > 2]]
    )
    return all_text_indices, np.concatenate([unigrams, bigrams, skip_grams]).view(
        np.int64
    )


def _find_feature_indices(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) matches against ``features``, sorted by text."""
    text_indices, hashes = _extract_features(texts)
    feature_indices = features.get_indexer(hashes)
    return _distinct_pairs(
        text_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
