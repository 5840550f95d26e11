"""Exact substring deduplication by partitioning sliding word windows as super-k-mers.

A window's *minimiser* is the minimum hash of its short word n-grams, so equal windows have equal
minimisers. Consecutive windows usually share a minimiser and are shuffled to its bucket as one
string, a *super-k-mer*, so a word is shuffled about three times instead of once per window. Buckets
sort windows by their actual words, so hashes affect only partitioning, never the result.

Two measures limit bucket skew: super-k-mers are deduplicated within each batch before the shuffle,
and windows with a hot minimiser are partitioned individually by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from ranlens.llm.arrays import (
    segments_to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    find_group_offsets,
    mix64,
    lengths_to_segment_ids,
    iter_batch_slices,
    concat_ranges,
    sum_segments,
)
from ranlens.llm.corpus import get_document_texts, count_text_bytes
from ranlens.llm.tasks import Columns, map_groups, map_texts, compute_num_tasks
from ranlens.llm.words import Words, hash_ngrams, split_words
from ranlens.workspace import materialize

WINDOW_WORDS = 20
MINIMISER_WORDS = 4

# Target bytes of input text per bucket of super-k-mers.
BUCKET_BYTES = 12 << 20

# A minimiser is a hot key if its window count, estimated from a sample, reaches this threshold.
# Sampling affects only how windows are partitioned, never which duplicates are found.
HOT_WINDOWS = 100_000
SAMPLE_FRACTION = 0.02

_MAX_HOT_MINIMISERS = 1_000_000
_MAX_RUN_LENGTH = 256
_PACKING_BYTES = 2 << 20
_SORT_BATCH_SIZE = 200_000

# Header shuffled with each string. A span known to be a duplicate has a header but no string.
_HEADER_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("words", "<i4"),
        ("size", "<i4"),
    ]
)


def find_repeated_spans(
    documents: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    hot_windows: int = HOT_WINDOWS,
    sample_share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Return word ranges (``doc_id``, ``start``, ``end``) that cover all duplicate windows.

    A window of ``window`` words is a duplicate if the same words occur earlier, either in a
    document with a smaller id or at a lower offset in the same document. The ranges may overlap.
    """
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    buckets = compute_num_tasks(spark, count_text_bytes(texts), 1 << 20, bucket_bytes)
    sample = texts.sample(fraction=sample_share, seed=0)
    hot_keys = _find_hot_minimisers(
        sample, _MinimiserPartitioner(window), hot_windows * sample_share
    )
    broadcast_partitioner = spark.sparkContext.broadcast(
        _MinimiserPartitioner(window, hot_keys)
    )

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        return _pack_super_kmers(
            batch.sort_by("doc_id"), broadcast_partitioner.value, buckets
        )

    def find_repeats(blocks: pa.RecordBatch) -> Iterator[Columns]:
        return _find_repeats_in_bucket(blocks, window)

    blocks = map_texts(
        texts, pack_batch, "bucket int, heads binary, strings binary", _PACKING_BYTES
    )
    return map_groups(
        blocks, "bucket", buckets, find_repeats, "doc_id long, start int, end int"
    )


def remove_repeated_spans(documents: DataFrame, **options) -> DataFrame:
    """Remove duplicate windows, returning ``doc_id``, ``n_words``, ``n_removed`` and the remaining
    ``text``. Words are split on ASCII whitespace, which is preserved outside the removed spans.

    Duplicates are detected on the original input, so the first occurrence is kept. Texts shorter
    than a window are unchanged, and null texts become empty. For null and duplicate ids, very long
    texts, extra columns and empty tables, see :mod:`ranlens.llm.corpus`.
    """
    spans = find_repeated_spans(documents, **options).groupBy("doc_id")
    spans = materialize(spans.agg(collect_list(struct("start", "end")).alias("spans")))
    texts_with_spans = get_document_texts(documents).join(spans, "doc_id", "left")
    return map_texts(
        texts_with_spans,
        _remove_covered_words,
        "doc_id long, n_words long, n_removed long, text string",
    )


@dataclass(frozen=True)
class _MinimiserPartitioner:
    window: int
    hot: pd.Index = field(default_factory=lambda: pd.Index(np.zeros(0, np.uint64)))

    def super_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the partition key, first word index and window count of each super-k-mer."""
        hashes = words.hashes()
        width = min(MINIMISER_WORDS, self.window)
        window_starts = np.flatnonzero(words.remaining() >= self.window)
        keys = _sliding_minimum(hash_ngrams(hashes, width), self.window - width + 1)[
            window_starts
        ]
        if len(self.hot) and (is_hot := self.hot.get_indexer(keys) >= 0).any():
            keys[is_hot] = hash_ngrams(hashes, self.window)[window_starts[is_hot]]
        run_offsets = find_group_offsets(
            keys, lengths_to_segment_ids(words.counts)[window_starts]
        )
        chunks_per_run = -(-np.diff(run_offsets) // _MAX_RUN_LENGTH)
        chunk_starts = (
            np.repeat(run_offsets[:-1], chunks_per_run)
            + concat_ranges(0, chunks_per_run) * _MAX_RUN_LENGTH
        )
        return (
            keys[chunk_starts],
            window_starts[chunk_starts],
            np.diff(chunk_starts, append=len(window_starts)),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_hot_minimisers(
    sample: DataFrame, partitioner: _MinimiserPartitioner, min_windows: float
) -> pd.Index:
    def count_windows(batch: pa.RecordBatch) -> Columns:
        keys, _, window_counts = partitioner.super_kmers(split_words(batch["text"]))
        return {"key": keys.view(np.int64), "windows": window_counts}

    counts_by_key = map_texts(sample, count_windows, "key long, windows long").groupBy(
        "key"
    )
    hot_keys = counts_by_key.agg(F.sum("windows").alias("windows")).where(
        col("windows") >= min_windows
    )
    top_keys = hot_keys.orderBy(desc("windows")).limit(_MAX_HOT_MINIMISERS).toArrow()
    return pd.Index(top_keys["key"].to_numpy().view(np.uint64))


def _pack_super_kmers(
    batch: pa.RecordBatch, partitioner: _MinimiserPartitioner, buckets: int
) -> Columns:
    """Pack the super-k-mers of a batch sorted by ``doc_id`` into one compressed row per bucket."""
    words = split_words(batch["text"])
    keys, starts, window_counts = partitioner.super_kmers(words)
    keys, ends = mix64(keys), starts + window_counts + partitioner.window - 1
    normalized, word_offsets = words.spaced()
    content = normalized.tobytes()
    strings = [
        content[a:b]
        for a, b in zip(word_offsets[starts].tolist(), word_offsets[ends].tolist())
    ]
    is_duplicate = pd.Index(strings, object).duplicated()

    duplicate_starts, duplicate_ends = _merge_ranges(
        starts[is_duplicate], ends[is_duplicate]
    )
    starts, ends = np.append(starts[~is_duplicate], duplicate_starts), np.append(
        ends[~is_duplicate], duplicate_ends
    )
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    doc_ids = batch["doc_id"].to_numpy()[doc_indices]
    unique_indices = np.flatnonzero(~is_duplicate)
    keys = np.append(
        keys[unique_indices], mix64(doc_ids[len(unique_indices) :].view(np.uint64))
    )
    string_indices = np.append(
        unique_indices, np.full(len(duplicate_starts), len(strings))
    )

    bucket_ids = (keys >> 32) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    packed, byte_offsets = to_bytes_and_offsets(
        pa.array([*strings, b""], pa.large_binary()).take(string_indices[order])
    )
    columns = (
        keys.astype(np.uint32),
        doc_ids,
        starts - words.bounds[doc_indices],
        ends - starts,
    )
    headers = np.rec.fromarrays(
        [*(column[order] for column in columns), np.diff(byte_offsets)], _HEADER_DTYPE
    )
    bucket_offsets = find_group_offsets(bucket_ids[order])
    compress = zstandard.ZstdCompressor(3).compress
    return {
        "bucket": bucket_ids[order][bucket_offsets[:-1]],
        "heads": [
            compress(headers[a:b].tobytes())
            for a, b in zip(bucket_offsets[:-1], bucket_offsets[1:])
        ],
        "strings": [
            compress(packed[a:b])
            for a, b in zip(
                byte_offsets[bucket_offsets[:-1]], byte_offsets[bucket_offsets[1:]]
            )
        ],
    }


def _find_repeats_in_bucket(blocks: pa.RecordBatch, window: int) -> Iterator[Columns]:
    headers = _unpack_bytes(blocks["heads"]).view(_HEADER_DTYPE)
    strings = segments_to_binary_array(
        _unpack_bytes(blocks["strings"]), lengths_to_offsets(headers["size"])
    )
    known_duplicates = headers[headers["size"] == 0]
    starts = known_duplicates["start"]
    ends = known_duplicates["start"] + known_duplicates["words"]
    yield {"doc_id": known_duplicates["doc_id"], "start": starts, "end": ends}

    # A window's duplicates can only be in the same string or in one with the same minimiser.
    rows = np.flatnonzero(headers["size"])
    rows = rows[
        np.lexsort([headers[name][rows] for name in ("start", "doc_id", "key")])
    ]
    group_offsets = find_group_offsets(headers["key"][rows])
    window_counts = sum_segments(headers["words"][rows] - window + 1, group_offsets)
    for group_slice in iter_batch_slices(window_counts, _SORT_BATCH_SIZE):
        batch_rows = rows[
            group_offsets[group_slice.start] : group_offsets[group_slice.stop]
        ]
        yield _find_duplicate_windows(
            headers[batch_rows], strings.take(batch_rows), window
        )


def _find_duplicate_windows(
    headers: np.ndarray, strings: pa.Array, window: int
) -> Columns:
    """Sort windows to find all but their first occurrences. ``strings`` must be in corpus order."""
    data, _ = to_bytes_and_offsets(strings)
    words = segments_to_binary_array(
        data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    )
    word_ids = words.dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(headers["words"])
    window_starts = concat_ranges(offsets[:-1], headers["words"] - window + 1)
    windows = sliding_window_view(word_ids, window)[window_starts]
    order = np.argsort(
        windows.view(f"V{window * word_ids.itemsize}").ravel(), kind="stable"
    )
    windows = windows[order]
    duplicate_starts = window_starts[
        np.sort(order[1:][(windows[1:] == windows[:-1]).all(axis=1)])
    ]
    starts, ends = _merge_ranges(duplicate_starts, duplicate_starts + window)
    string_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = headers["start"][string_indices] - offsets[string_indices]
    return {
        "doc_id": headers["doc_id"][string_indices],
        "start": starts + shift,
        "end": ends + shift,
    }


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges. Both ``starts`` and ``ends`` must be in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _unpack_bytes(blocks: pa.Array) -> np.ndarray:
    content = bytearray()
    decompress = zstandard.ZstdDecompressor().decompress
    for block in blocks:
        content += decompress(block.as_buffer())
    return np.frombuffer(content, np.uint8)


def _remove_covered_words(batch: pa.RecordBatch) -> Columns:
    """Remove the words covered by ``spans`` from each text, along with their trailing whitespace."""
    words = split_words(batch["text"])
    spans = batch["spans"].flatten()
    shift = np.repeat(
        words.bounds[:-1], pc.list_value_length(batch["spans"]).fill_null(0)
    )
    start_counts, end_counts = (
        np.bincount(shift + endpoints.to_numpy(), minlength=len(words.starts) + 1)
        for endpoints in spans.flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    # Split each text into its leading whitespace and one segment per word plus trailing whitespace.
    data, text_offsets = to_bytes_and_offsets(batch["text"])
    starts = words.starts - lengths_to_segment_ids(words.counts)
    segments = segments_to_binary_array(
        data, np.insert(starts, words.bounds, text_offsets)
    )
    output_bytes, output_offsets = to_bytes_and_offsets(
        segments.filter(np.insert(~is_removed, words.bounds[:-1], True))
    )
    n_removed = sum_segments(is_removed, words.bounds)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": segments_to_binary_array(
            output_bytes,
            output_offsets[lengths_to_offsets(words.counts - n_removed + 1)],
        ),
    }
