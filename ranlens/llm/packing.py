"""Pack documents into fixed-length training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991).
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ranlens.llm.arrays import (
    segments_to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from ranlens.llm.corpus import get_document_texts
from ranlens.llm.tasks import Batches, Columns, map_groups, map_partitions, text_batches
from ranlens.llm.tokens import ENCODING_BYTES, Vocabulary
from ranlens.workspace import materialize, materialize_measuring

SEQUENCE_LENGTH = 2048

# Chunks are hash-partitioned into pools of about this size, and each pool is packed independently.
# Such a pool has many chunks of every length, so larger pools would not pack more efficiently.
CHUNKS_PER_POOL = 100_000


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, splitting those over ``capacity`` into full chunks plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). An empty or null
    text yields one chunk containing only the end token. See :mod:`ranlens.llm.corpus` for null and
    duplicate ids, extra columns and empty tables.
    """

    def chunk_partition(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches, ENCODING_BYTES):
            token_ids, offsets = vocabulary.encode(batch["text"])
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_index = lengths_to_segment_ids(chunk_counts)
            chunk_index = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                offsets[doc_index] + chunk_index * capacity, len(token_ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index,
                "start": chunk_index * capacity,
                "length": np.diff(chunk_offsets),
                "ids": segments_to_binary_array(token_ids, chunk_offsets),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(get_document_texts(documents), chunk_partition, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and contiguous ``offset``.

    Existing columns with those two names are replaced. All others are shuffled too, so keep them
    narrow. Chunks of equal length are assigned in id order, which makes the result deterministic.
    """

    def pack_pool(pool: pa.RecordBatch) -> Iterator[Columns]:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        sequences = best_two_fit(pool["length"].to_numpy(), capacity)
        counts = [len(sequence) for sequence in sequences]
        lengths = np.concatenate(sequences)
        sequence_index = lengths_to_segment_ids(counts)
        chunk_offsets = lengths_to_offsets(lengths)
        offset = (
            chunk_offsets[:-1]
            - chunk_offsets[lengths_to_offsets(counts)[sequence_index]]
        )
        order = np.argsort(lengths, kind="stable")
        assignments = {
            "sequence_id": sequence_index[order] * num_pools + pool["_pool"][0].as_py()
        }
        yield {
            **dict(zip(pool.schema.names, pool.columns)),
            **assignments,
            "offset": offset[order],
        }

    chunks = chunks.drop("sequence_id", "offset")
    chunks, metrics = materialize_measuring(chunks, size=count("*"))
    num_pools = max(1, math.ceil(metrics["size"] / pool_pieces))
    pooled = chunks.withColumn(
        "_pool", pmod(xxhash64("doc_id", "piece"), lit(num_pools))
    )
    schema = f"{chunks.schema.toDDL()}, sequence_id long, offset long"
    return map_groups(pooled, "_pool", num_pools, pack_pool, schema)


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the chunks from :func:`chunk_documents` with their ``sequence_id`` and ``offset``.

    Packing uses only the chunk lengths; token ids are joined back once chunks are assigned.
    """
    chunks = materialize(chunk_documents(documents, vocabulary, capacity))
    assignments = assign_chunks_to_sequences(chunks.drop("ids"), capacity)
    return assignments.join(
        chunks.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Assemble packed chunks into training sequences: ``sequence_id``, the ordered ``doc_ids`` and
    ``lengths`` of the chunks (for attention masks), and their concatenated, unpadded ``ids``.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack chunks into bins and return the chunk lengths in each bin.

    Each bin is filled greedily with the longest chunks that fit. If space remains, its smallest
    chunk is swapped for the best-fitting pair of unpacked chunks, provided they fill it better.
    A bin's only chunk is never swapped out, since it would need its own bin later.
    """
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    pool, bins = _ChunkPool(lengths), []
    while pool.lengths:
        remaining, current_bin = capacity, []
        while length := pool.longest_within(remaining):
            current_bin.append(pool.take(length))
            remaining -= length
        if (
            remaining
            and len(current_bin) > 1
            and sum(pair := pool.best_pair(remaining + current_bin[-1]))
            > current_bin[-1]
        ):
            pool.put_back(current_bin.pop())
            current_bin.extend(map(pool.take, pair))
        bins.append(current_bin)
    return bins


class _ChunkPool:
    """Counts of unpacked chunks by length, so search cost is independent of the chunk count."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths)
        self.lengths: list[int] = np.flatnonzero(self._counts).tolist()

    def longest_within(self, capacity: int) -> int:
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the two lengths that best fill ``capacity``; ties go to the most balanced pair."""
        lengths = np.flatnonzero(self._counts[:capacity])
        short = lengths[lengths <= capacity // 2]
        long = lengths[np.searchsorted(lengths, capacity - short, "right") - 1]
        is_available = (long > short) | (self._counts[short] > 1)
        scores = np.where(is_available, (long + short) * capacity + short, 0)
        return (
            (int(long[scores.argmax()]), int(short[scores.argmax()]))
            if scores.any()
            else ()
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self.lengths.remove(length)
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1
