"""Detect benchmark contamination in documents using approximate string matching.

Texts are compared as sequences of terms: lowercased runs of letters and digits. An item may differ
from a passage by an edit budget of k term insertions, deletions or substitutions. If the item is
split into k + 1 pieces, at least one must match exactly (the pigeonhole principle). Only windows
around exact piece hits therefore need verification, and no match within the budget is missed.

A common phrase can be a piece of thousands of items, so a bigram count filter (Ukkonen, 1992) runs
on each window first. It prunes spurious hits in bulk and has no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from ranlens.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    iter_batch_slices,
    concat_ranges,
    sum_segments,
)
from ranlens.llm.corpus import (
    valid_utf8_text,
    get_document_texts,
    count_text_bytes,
    exclude_documents,
)
from ranlens.llm.tasks import Columns, map_texts
from ranlens.llm.words import Words, hash_ngrams, split_terms

ERROR_RATE = 0.25

# Larger benchmarks are broadcast in blocks of about this size, with one matching pass per block.
BLOCK_BYTES = 32 << 20

# Maximum number of terms in a piece's lookup key, which bounds the passes over a batch.
_LOOKUP_TERMS = 8
_HITS_PER_BATCH = 1 << 18
_TERMS_PER_BATCH = 1 << 18
_MATCH_SCHEMA = "doc_id long, item_id long, item_terms int, distance int, end_term long"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each pair of document and item (``item_id``, ``text``) matching within the budget.

    The edit budget is ``error_rate`` times ``item_terms``, rounded down. ``distance`` is the edit
    distance to the closest passage and ``end_term`` is that passage's exclusive end offset in the
    document's terms. Ties go to the first passage. The documents are not shuffled.

    Texts without terms, including nulls, never match on either side. Items are deduplicated, and
    an item without an id is reported with a null id. For null and duplicate document ids, very
    long texts, other columns and empty tables, see :mod:`ranlens.llm.corpus`.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    texts = get_document_texts(documents)
    items = benchmark.select(col("item_id").cast("long"), valid_utf8_text()).distinct()
    num_blocks = max(1, math.ceil(count_text_bytes(items) / block_bytes))

    def match_block(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        table = block_items.filter("text != ''").toArrow()
        index = documents.sparkSession.sparkContext.broadcast(
            PieceIndex(table, error_rate)
        )
        return map_texts(texts, lambda batch: index.value.match(batch), _MATCH_SCHEMA)

    return reduce(DataFrame.union, map(match_block, range(num_blocks)))


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items``, ``closest_item`` and that item's
    ``distance``. The last two are null for clean documents. Ties go to the smaller item id.
    """
    match_stats = (
        find_benchmark_matches(documents, benchmark, **options).groupBy("doc_id")
    ).agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return (
        get_document_texts(documents).join(match_stats, "doc_id", "left")
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id AS closest_item",
        "closest.distance",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents that match any benchmark item, keeping all columns."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, **options)
    )


class _BitFilter:
    """A single-hash Bloom filter with a false positive rate of about ``2 ** -spare_bits``."""

    def __init__(self, hashes: np.ndarray, spare_bits: int):
        self._mask = (8 << min(len(hashes).bit_length() + spare_bits - 3, 24)) - 1
        self._bits = np.zeros(self._mask // 8 + 1, np.uint8)
        np.bitwise_or.at(self._bits, *self._places(hashes))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        byte_idx, bit_mask = self._places(hashes)
        return self._bits[byte_idx] & bit_mask > 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes.view(np.int64) & self._mask) >> 3, 1 << (
            hashes.astype(np.uint8) & 7
        )


class PieceIndex:
    """An index of the item pieces in one benchmark block, sorted by hash, with a Bloom filter."""

    def __init__(self, items: pa.Table, error_rate: float):
        terms = split_terms(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._terms = terms.hashes()
        self._bounds = terms.bounds
        self._lengths = terms.counts
        self._budgets = (self._lengths * error_rate).astype(np.int64)

        num_pieces = np.minimum(self._budgets + 1, self._lengths)
        item = lengths_to_segment_ids(num_pieces)
        piece = concat_ranges(0, num_pieces)
        start, end = (
            n * self._lengths[item] // num_pieces[item] for n in (piece, piece + 1)
        )
        widths = np.minimum(end - start, _LOOKUP_TERMS)
        self._widths = np.unique(widths).tolist()
        keys = np.zeros(len(item), np.uint64)
        for width in self._widths:
            mask = widths == width
            keys[mask] = hash_ngrams(self._terms, width)[
                (self._bounds[item] + start)[mask]
            ]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item[order]
        self._starts = start[order]
        self._pieces = _BitFilter(keys, spare_bits=6)
        bigrams = hash_ngrams(self._terms, 2) + _compute_item_salts(
            np.arange(len(items)), self._lengths
        )
        self._pairs = _BitFilter(bigrams, spare_bits=4)

    def match(self, batch: pa.RecordBatch) -> Columns:
        """Return the benchmark matches for a batch of ``doc_id`` and ``text``."""
        terms = split_terms(batch["text"])
        hashes, best = terms.hashes(), {}
        for doc, item, start, end in self._surroundings(terms, hashes):
            pattern = self._terms[self._bounds[item] : self._bounds[item + 1]].tolist()
            distance, match_end = closest_passage(pattern, hashes[start:end].tolist())
            if distance <= self._budgets[item]:
                result = distance, start + match_end - terms.bounds[doc]
                best[doc, item] = min(result, best.get((doc, item), result))
        rows = np.array([(*pair, *result) for pair, result in best.items()], np.int64)
        doc, item, distance, end_term = rows.reshape(-1, 4).T
        return {
            "doc_id": batch["doc_id"].take(doc),
            "item_id": self._item_ids.take(item),
            "item_terms": self._lengths[item],
            "distance": distance,
            "end_term": end_term,
        }

    def _surroundings(self, terms: Words, hashes: np.ndarray) -> Iterator[list[int]]:
        """Yield candidate windows around hits as (document, item, start, end), merging overlaps."""
        bigrams = hash_ngrams(hashes, 2)
        for positions, pieces in self._hits(hashes):
            doc = np.searchsorted(terms.bounds, positions, "right") - 1
            item = self._items[pieces]
            aligned_start = positions - self._starts[pieces]
            budget = self._budgets[item]
            start = np.maximum(aligned_start - budget, terms.bounds[doc])
            end = np.minimum(
                aligned_start + self._lengths[item] + budget, terms.bounds[doc + 1]
            )
            order = np.lexsort((aligned_start, item, doc))
            doc = doc[order]
            item = item[order]
            start = start[order]
            end = end[order]
            is_boundary = (
                (np.diff(doc) != 0) | (np.diff(item) != 0) | (start[1:] > end[:-1])
            )
            is_first = np.append(True, is_boundary)
            is_last = np.append(is_boundary, True)
            merged = np.column_stack(
                [doc[is_first], item[is_first], start[is_first], end[is_last]]
            )
            for chunk in iter_batch_slices(
                end[is_last] - start[is_first], _TERMS_PER_BATCH
            ):
                yield from merged[chunk][
                    self._may_hold(bigrams, *merged[chunk, 1:].T)
                ].tolist()

    def _may_hold(
        self, bigrams: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Flag windows that share enough bigrams with their item; each edit removes at most two."""
        sizes = end - start
        is_shared = self._pairs.passes(
            bigrams[concat_ranges(start, sizes)] + _compute_item_salts(item, sizes)
        )
        min_shared = self._lengths[item] - 1 - 2 * self._budgets[item]
        return sum_segments(is_shared, lengths_to_offsets(sizes)) >= min_shared

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the term positions and piece indices of lookup hits in bounded batches."""
        positions = np.zeros(0, np.int64)
        keys = np.zeros(0, np.uint64)
        for width in self._widths:
            ngrams = hash_ngrams(hashes, width)
            candidates = np.flatnonzero(self._pieces.passes(ngrams))
            positions = np.append(positions, candidates)
            keys = np.append(keys, ngrams[candidates])
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - starts
        for chunk in iter_batch_slices(counts, _HITS_PER_BATCH):
            if counts[chunk].any():
                yield np.repeat(positions[chunk], counts[chunk]), concat_ranges(
                    starts[chunk], counts[chunk]
                )


def _compute_item_salts(items: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Return per-item hash salts that distinguish the same bigram in different items."""
    return np.repeat(mix64(items.astype(np.uint64)), repeats)


def closest_passage(
    wanted: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``wanted`` in ``text``.

    Uses the bit-vector algorithm of Myers (1999): each column of the edit distance matrix is
    encoded as two integers whose bits mark the positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(wanted):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(wanted)) - 1
    high_bit = 1 << len(wanted) >> 1
    v_pos, v_neg, distance = full_mask, 0, len(wanted)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
