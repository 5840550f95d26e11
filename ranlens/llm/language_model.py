"""Score documents with a word-level variable-length Markov model.

A text is tokenized into its ASCII-lowercased words plus an end token, and Spark counts every token.
Tokens that meet a minimum count become symbols of a :class:`~ranlens.llm.suffix_tree.SuffixTree`.
The rest share one rare-token symbol, whose probability is split according to their counts.

The vocabulary and the tree grow with the corpus, so both remain DataFrames. Their most frequent
rows are broadcast and the rest are looked up through a shuffle, which avoids hot keys. Each token
has at most one n-gram per length to count or look up, shuffled in :mod:`~ranlens.llm.bundles`.
Lookup results never outnumber the lookups, and are bundled to the task that sums a text's scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit, zeroifnull

from ranlens.llm.arrays import find_group_offsets, mix64, sum_segments
from ranlens.llm.bundles import BUNDLE_SCHEMA, pack_bundles, unpack_bundles
from ranlens.llm.corpus import get_document_texts, count_text_bytes
from ranlens.llm.sieve import BloomFilter
from ranlens.llm.suffix_tree import END, SuffixTree, iter_ngram_keys, compute_ngram_keys
from ranlens.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    compute_num_tasks,
    text_batches,
)
from ranlens.llm.words import split_words
from ranlens.workspace import (
    keeping_only_result,
    materialize,
    materialize_measuring,
    temporary_shuffles,
)

# Additive smoothing, applied to every token and to one extra entry for all unknown tokens.
PSEUDO_COUNT = 0.1

_END_TOKEN = 0
_KEYS_PER_BATCH = 6_000_000
_NGRAMS_PER_BATCH = 2_000_000
_SHARES_AT_ONCE = 500_000

# Minimum and maximum size of a bucket.
_BUCKET_TOKENS = 100_000, _NGRAMS_PER_BATCH
_BUCKET_ENTRIES = 100_000, 1_000_000
_BUCKET_TEXTS = 100_000, 250_000
_BUCKET_TEXT_BYTES = 1 << 20, 32 << 20

# Bundle kinds shuffled during scoring: model entries, lookup keys and per-document partial scores.
_ENTRIES, _WANTED, _SUMS = range(3)


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Limits on the growth of the suffix tree.

    A context has at most ``depth`` tokens. A symbol, alone or after a context, needs at least
    ``least_count`` occurrences regardless of corpus size, and ``divergence`` controls pruning.

    The 1 / ``run_share`` most frequent words, and as many n-grams, are broadcast instead of
    shuffled. This does not affect the scores.
    """

    depth: int = 4
    run_share: float = 1e-6
    least_count: int = 5
    divergence: float = 2.0


@dataclass(frozen=True)
class Alphabet:
    """The most frequent ``tokens``, starting with the end token. A token's symbol is its index.

    The index after the last is shared by all tokens too rare to have their own symbol.
    """

    tokens: pd.Index
    counts: np.ndarray

    def positions(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index of each token, or the alphabet size for tokens outside the alphabet."""
        return self.tokens.get_indexer(tokens) % (len(self.tokens) + 1)

    def symbols(self, tokens: np.ndarray, further: pa.Array) -> np.ndarray:
        """Map tokens to symbols. Overflow words, listed in ``further``, map to their own hash."""
        is_overflow = pd.Index(tokens).isin(further.flatten().to_numpy())
        return np.where(is_overflow, tokens, self.positions(tokens))


@dataclass(frozen=True)
class LanguageModel:
    """A trained variable-length Markov model.

    ``vocabulary`` holds the ``count`` of every token, with its 64-bit hash as ``key``.
    ``further_words`` holds any overflow words: symbols that do not fit in the alphabet.
    ``gains`` holds the ``gain`` in log10 probability that each n-gram of the tree adds to a text.
    """

    vocabulary: DataFrame
    train_tokens: int
    smoothed_total: float
    alphabet: Alphabet
    further_words: DataFrame | None
    gains: DataFrame
    growth: TreeGrowthConfig


def train_language_model(
    documents: DataFrame, growth: TreeGrowthConfig = TreeGrowthConfig()
) -> LanguageModel:
    """Train on all ``documents``, with one pass for the vocabulary and one per context length.

    A model trained on no documents scores every text as 0.
    """
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    with temporary_shuffles(spark):
        vocabulary, metrics = materialize_measuring(
            _count_tokens(texts), tokens=F.sum("count"), distinct=F.count("*")
        )
    total = metrics["tokens"] or 0
    smoothed_total = total + PSEUDO_COUNT * (metrics["distinct"] + 1)

    min_count = max(growth.least_count, _get_broadcast_min_count(vocabulary, growth))
    in_alphabet = expr(f"count >= {min_count} OR key = {_END_TOKEN}")
    tokens, counts = _collect_keys_and_counts(vocabulary.where(in_alphabet))
    is_word = tokens != _END_TOKEN
    counts = np.append(counts[~is_word].sum(), counts[is_word])
    alphabet = Alphabet(pd.Index(np.append(_END_TOKEN, tokens[is_word])), counts)
    words = vocabulary.where(in_alphabet | (col("count") >= growth.least_count))
    overflow_words = words.where(~in_alphabet)

    root = _build_unigram_distribution(words, alphabet, total, smoothed_total)
    overflow_words = None if overflow_words.isEmpty() else overflow_words
    buckets = compute_num_tasks(spark, total, *_BUCKET_TOKENS)
    with temporary_shuffles(spark):
        gains = _build_tree(texts, alphabet, overflow_words, root, growth, buckets)
    return LanguageModel(
        vocabulary, total, smoothed_total, alphabet, overflow_words, gains, growth
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with ``n_tokens``, ``n_known`` (tokens seen in training) and two log10
    probabilities of its text: ``base_score`` from unigram counts and ``score`` from the tree.

    An empty or null text contains only the end token. See :mod:`ranlens.llm.corpus` for null and
    duplicate ids, very long texts, extra columns and empty tables.
    """
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    is_frequent = col("count") >= _get_broadcast_min_count(model.gains, model.growth)
    rare_ngrams = model.gains.where(~is_frequent)
    ngram_index = _FrequentNgramIndex(model.gains.where(is_frequent), rare_ngrams)
    broadcast = spark.sparkContext.broadcast((model.alphabet, ngram_index))
    smoothed_total = model.smoothed_total
    max_length = model.growth.depth + 1

    # Invert the bits of each word key, which could otherwise collide with its unigram's key.
    words = model.vocabulary.selectExpr("~key AS key", "count", "0D AS gain")
    entries = words.union(rare_ngrams.selectExpr("key", "0L", "gain"))
    buckets = max(
        compute_num_tasks(spark, entries.count(), *_BUCKET_ENTRIES),
        compute_num_tasks(spark, texts.count(), *_BUCKET_TEXTS),
        compute_num_tasks(spark, count_text_bytes(texts), *_BUCKET_TEXT_BYTES),
    )

    def score_partition(batches: Batches) -> Iterator[Columns]:
        """Score texts against the broadcast data and emit lookups for other words and n-grams."""
        alphabet, ngram_index = broadcast.value
        counts = np.append(alphabet.counts, 0)
        is_known = counts > 0
        log_probs = np.log10((counts + PSEUDO_COUNT) / smoothed_total)
        for batch in text_batches(batches):
            ids, (tokens, offsets) = batch["doc_id"].to_numpy(), _tokenize(
                batch["text"]
            )
            positions = alphabet.positions(tokens)
            rare_indices = np.flatnonzero(positions == len(alphabet.tokens))
            symbols = alphabet.symbols(tokens, batch["further"])
            gains, lookup_indices, ngram_keys = ngram_index.gains_of(
                symbols, max_length
            )
            lookup_indices = np.append(rare_indices, lookup_indices)
            # Keep a document's keys contiguous so that a bucket returns one partial score for them.
            order = np.argsort(lookup_indices, kind="stable")
            lookup_keys = np.append(~tokens[rare_indices], ngram_keys)[order]
            lookup_doc_ids = np.repeat(ids, np.diff(offsets))[lookup_indices[order]]
            yield pack_bundles(
                [lookup_doc_ids, lookup_keys], lookup_keys, buckets, _WANTED
            )
            sums = (
                sum_segments(values, offsets)
                for values in (is_known[positions], log_probs[positions], gains)
            )
            yield _flush_partial_scores(
                [_shares(ids, np.diff(offsets), *sums)], buckets
            )

    def flush_entries(buffer: list[np.ndarray]) -> Columns:
        columns = np.concatenate(buffer).T
        buffer.clear()
        return pack_bundles(columns, columns[0], buckets, _ENTRIES)

    with temporary_shuffles(spark):
        texts = _with_overflow_words(texts, model.alphabet, model.further_words)
        bundles = map_partitions(
            entries,
            _make_combiner(_bits, flush_entries, _NGRAMS_PER_BATCH, cut=iter),
            BUNDLE_SCHEMA,
        )
        bundles = bundles.union(map_partitions(texts, score_partition, BUNDLE_SCHEMA))
        bucket = col("bucket").cast("int")
        partitioned = bundles.repartitionById(buckets, bucket).sortWithinPartitions(
            "kind"
        )
        score_bucket = partial(
            _compute_partial_scores, buckets=buckets, at_once=_SHARES_AT_ONCE
        )
        partial_scores = map_partitions(
            partitioned, score_bucket, BUNDLE_SCHEMA
        ).repartitionById(buckets, bucket)
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = map_partitions(
            partial_scores, partial(_aggregate_scores, at_once=_SHARES_AT_ONCE), schema
        )
        return materialize(scores)


class _FrequentNgramIndex:
    """In-memory gains of a tree's frequent n-grams, with a Bloom filter for the rare ones."""

    def __init__(self, frequent_ngrams: DataFrame, rare_ngrams: DataFrame):
        table = frequent_ngrams.select("key", "gain").toArrow()
        self._keys = pd.Index(table["key"].to_numpy())
        self._gains = np.append(table["gain"].to_numpy(), 0)
        self._sieve = BloomFilter(rare_ngrams, rare_ngrams.count())

    def gains_of(self, symbols: np.ndarray, max_length: int) -> tuple[np.ndarray, ...]:
        """Return per-token gains of frequent n-grams, and the indices and keys of rare candidates.

        An n-gram can be in the tree only if its prefix or suffix is a retained context.
        """
        gains = np.zeros(len(symbols))
        is_candidate = np.ones(len(symbols), bool)
        lookup_indices, lookup_keys = [], []
        for keys, in_bounds in iter_ngram_keys(symbols, max_length):
            candidates = np.flatnonzero(is_candidate & in_bounds)
            matches = self._keys.get_indexer(keys[candidates])
            gains[candidates] += self._gains[matches]
            missing = candidates[matches < 0]
            lookup_indices.append(missing[self._sieve.passes(keys[missing])])
            lookup_keys.append(keys[lookup_indices[-1]])
            present = np.zeros_like(is_candidate)
            present[candidates], present[lookup_indices[-1]] = matches >= 0, True
            is_candidate = present | np.roll(present, 1)
        return gains, np.concatenate(lookup_indices), np.concatenate(lookup_keys)


def _compute_partial_scores(
    batches: Batches, buckets: int, at_once: int
) -> Iterator[Columns]:
    """Yield the partial scores from one model bucket, bundled by document bucket."""
    buffer: list[np.ndarray] = []
    for partial_scores in _lookup_bucket_scores(batches):
        buffer.append(partial_scores)
        if sum(map(len, buffer)) >= at_once:
            yield _flush_partial_scores(buffer, buckets)
    if buffer:
        yield _flush_partial_scores(buffer, buckets)


def _lookup_bucket_scores(batches: Batches) -> Iterator[np.ndarray]:
    """Yield a bucket's partial scores. Only its model entries, which sort first, are buffered."""
    buffer, entries = [], None
    for batch in batches:
        yield unpack_bundles(batch, 5, _SUMS).T
        if entries is None:
            buffer.append(unpack_bundles(batch, 3, _ENTRIES))
        doc_ids, lookup_keys = unpack_bundles(batch, 2, _WANTED)
        if not len(lookup_keys):
            continue
        if entries is None:
            keys, counts, gains = np.hstack(buffer)
            raw_entries = pd.DataFrame({"count": counts, "gain": gains.view(float)})
            entries = raw_entries.groupby(keys, sort=False).sum()
        matches = entries.index.get_indexer(lookup_keys)
        doc_ids, matches = doc_ids[matches >= 0], matches[matches >= 0]
        counts, gains = (
            entries[name].to_numpy()[matches] for name in ("count", "gain")
        )
        offsets = find_group_offsets(doc_ids)
        increments = (
            np.zeros_like(counts),
            counts > 0,
            np.log10(counts / PSEUDO_COUNT + 1),
            gains,
        )
        yield _shares(
            doc_ids[offsets[:-1]],
            *(sum_segments(values, offsets) for values in increments),
        )


def _aggregate_scores(batches: Batches, at_once: int) -> Iterator[Columns]:
    """Yield a bucket's document scores, buffering running totals and about ``at_once`` new rows."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        if sum(map(len, buffer[1:])) >= at_once:
            buffer = [_shares(*_sum_partial_scores(buffer))]
        buffer.append(unpack_bundles(batch, 5, _SUMS).T)
    if buffer:
        ids, n_tokens, n_known, base_score, gain = _sum_partial_scores(buffer)
        counts = {"doc_id": ids, "n_tokens": n_tokens, "n_known": n_known}
        yield {**counts, "base_score": base_score, "score": base_score + gain}


def _shares(*columns: np.ndarray) -> np.ndarray:
    """Stack partial scores (doc_id, n_tokens, n_known, base_score, gain) as raw int64 bits."""
    return np.column_stack([column.view(np.int64) for column in columns])


def _flush_partial_scores(held: list[np.ndarray], buckets: int) -> Columns:
    columns = np.concatenate(held).T
    held.clear()
    return pack_bundles(columns, mix64(columns[0].view(np.uint64)), buckets, _SUMS)


def _sum_partial_scores(held: list[np.ndarray]) -> list[np.ndarray]:
    """Sum the buffered partial scores by document and return the five columns."""
    ids, n_tokens, n_known, base_score, gain = np.concatenate(held).T
    order = np.argsort(ids, kind="stable")
    offsets = find_group_offsets(ids[order])
    columns = n_tokens, n_known, base_score.view(float), gain.view(float)
    return [
        ids[order[offsets[:-1]]],
        *(sum_segments(column[order], offsets) for column in columns),
    ]


def _bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy().view(np.int64) for column in batch.columns]
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _get_broadcast_min_count(df: DataFrame, growth: TreeGrowthConfig) -> int:
    """Return the lowest ``count`` threshold that leaves few enough rows to broadcast."""
    total_rows = 0
    for count, num_rows in sorted(
        df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows * growth.run_share > 1:
            return count + 1
    return 0


def _build_unigram_distribution(
    words: DataFrame, alphabet: Alphabet, total: int, smoothed_total: float
) -> DataFrame:
    """Return the ``count`` and smoothed probability (``chance``) of each ``symbol``.

    The rare-token symbol gets the count and probability mass not covered by ``words``.
    """
    broadcast = words.sparkSession.sparkContext.broadcast(alphabet)

    def map_to_symbols(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            tokens = batch["key"].to_numpy()
            positions = broadcast.value.tokens.get_indexer(tokens)
            yield {
                "symbol": np.where(positions < 0, tokens, positions),
                "count": batch["count"],
            }

    symbol_counts = map_partitions(words, map_to_symbols, "symbol long, count long")
    covered_count = zeroifnull(F.sum("count"))
    rare_weight = smoothed_total - covered_count - PSEUDO_COUNT * F.count("*")
    rare_symbol = words.agg(
        lit(len(alphabet.tokens)), total - covered_count, rare_weight
    )
    root = symbol_counts.withColumn("weight", col("count") + PSEUDO_COUNT).union(
        rare_symbol
    )
    return root.select(
        "symbol", "count", (col("weight") / smoothed_total).alias("chance")
    )


def _with_overflow_words(
    texts: DataFrame, alphabet: Alphabet, words: DataFrame | None
) -> DataFrame:
    """Add a ``further`` column listing the tokens of each text that appear in ``words``."""
    if words is None:
        return texts.withColumn("further", array().cast("array<long>"))
    broadcast = texts.sparkSession.sparkContext.broadcast(alphabet)

    def extract_rare_tokens(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = _tokenize(batch["text"])
        is_rare = broadcast.value.positions(tokens) == len(broadcast.value.tokens)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        return {"doc_id": doc_ids[is_rare], "key": tokens[is_rare]}

    matches = map_texts(texts, extract_rare_tokens, "doc_id long, key long").join(
        words, "key", "left_semi"
    )
    words_by_doc = matches.groupBy("doc_id").agg(collect_set("key").alias("further"))
    return materialize(texts.join(words_by_doc, "doc_id", "left"))


@keeping_only_result
def _build_tree(
    texts: DataFrame,
    alphabet: Alphabet,
    further: DataFrame | None,
    root: DataFrame,
    growth: TreeGrowthConfig,
    buckets: int,
) -> DataFrame:
    """Build the suffix tree and return the ``key``, ``count`` and ``gain`` of its n-grams."""
    texts = _with_overflow_words(texts, alphabet, further).drop("doc_id")
    levels: list[DataFrame] = []
    while len(levels) < growth.depth and not (levels and levels[-1].isEmpty()):
        levels.append(
            _count_next_level(texts, alphabet, levels, growth.least_count, buckets)
        )
    tree = SuffixTree(materialize(root), levels, growth.divergence)
    return tree.gains().selectExpr("key", "count", "own_gain + next_gain AS gain")


def _count_next_level(
    texts: DataFrame,
    alphabet: Alphabet,
    levels: list[DataFrame],
    min_count: int,
    buckets: int,
) -> DataFrame:
    """Count n-grams one symbol longer than the last level, keeping those that reach ``min_count``.

    An n-gram's prefix and suffix occur at least as often as it does, so it can be skipped if
    either is infrequent.
    """
    context_length = len(levels) + 1
    bloom_filter = BloomFilter(levels[-1], levels[-1].count()) if levels else None
    broadcast = texts.sparkSession.sparkContext.broadcast((alphabet, bloom_filter))

    def extract_candidates(batch: pa.RecordBatch) -> np.ndarray:
        alphabet, bloom_filter = broadcast.value
        symbols = alphabet.symbols(_tokenize(batch["text"])[0], batch["further"])
        *_, (keys, is_candidate) = iter_ngram_keys(symbols, context_length)
        if bloom_filter is not None:
            is_candidate = is_candidate & bloom_filter.passes(keys)
            is_candidate &= np.roll(is_candidate & (symbols != END), 1)
        return np.column_stack([np.roll(keys, 1)[is_candidate], symbols[is_candidate]])

    def count_frequent_ngrams(bundles: pa.RecordBatch) -> Iterator[Columns]:
        ngrams = _sum_ngram_counts(*unpack_bundles(bundles, 3))
        prefixes, symbols, counts = (
            column[ngrams[-1] >= min_count] for column in ngrams
        )
        keys = compute_ngram_keys(prefixes, symbols)
        yield {"key": keys, "prefix": prefixes, "symbol": symbols, "count": counts}

    combiner = _make_combiner(
        extract_candidates,
        partial(_flush_ngram_counts, buckets=buckets),
        _NGRAMS_PER_BATCH,
    )
    partial_counts = map_partitions(texts, combiner, BUNDLE_SCHEMA)
    schema = "key long, prefix long, symbol long, count long"
    level = materialize(
        map_groups(partial_counts, "bucket", buckets, count_frequent_ngrams, schema)
    )
    broadcast.destroy()
    return level


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of every token, with its hash as ``key``."""
    combiner = _make_combiner(
        lambda batch: _tokenize(batch["text"])[0], _flush_token_counts, _KEYS_PER_BATCH
    )
    partial_counts = map_partitions(
        texts.select("text"), combiner, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _make_combiner(
    extract_items: Callable[[pa.RecordBatch], np.ndarray],
    flush: Callable[[list[np.ndarray]], Columns],
    at_once: int,
    cut: Callable[[Batches], Batches] = text_batches,
) -> Callable[[Batches], Iterator[Columns]]:
    """Build a map-side combiner that buffers and combines a partition's items before a shuffle."""

    def combine(batches: Batches) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for batch in cut(batches):
            if sum(map(len, buffer)) >= at_once:
                yield flush(buffer)
            buffer.append(extract_items(batch))
        if buffer:
            yield flush(buffer)

    return combine


def _flush_token_counts(held: list[np.ndarray]) -> Columns:
    keys = np.concatenate(held)
    held.clear()
    return dict(zip(("key", "count"), np.unique(keys, return_counts=True)))


def _flush_ngram_counts(held: list[np.ndarray], buckets: int) -> Columns:
    prefixes, symbols = np.concatenate(held).T
    held.clear()
    ngrams = _sum_ngram_counts(prefixes, symbols, np.ones_like(symbols))
    return pack_bundles(ngrams, compute_ngram_keys(*ngrams[:2]), buckets)


def _sum_ngram_counts(
    prefixes: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts by n-gram and return the same three columns."""
    # This sort order keeps n-grams with the same prefix adjacent, improving shuffle compression.
    keys = mix64(prefixes.view(np.uint64)).view(np.int64) + symbols
    order = np.argsort(keys)
    offsets = find_group_offsets(keys[order])
    first_rows = order[offsets[:-1]]
    return [
        prefixes[first_rows],
        symbols[first_rows],
        sum_segments(counts[order], offsets),
    ]


def _collect_keys_and_counts(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = df.toArrow().sort_by([("count", "descending"), ("key", "ascending")])
    return table["key"].to_numpy(), table["count"].to_numpy()
