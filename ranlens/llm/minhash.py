"""Shingle sets, MinHash signatures and candidate pair generation with an LSH forest.

The forest follows Bawa, Condie and Ganesan (2005). Each tree labels a set with a few of its
min-hashes. Sorting by label makes the sets under any node contiguous, so the sort order
represents the tree implicitly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    find_group_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from ranlens.llm.words import hash_ngrams, split_words

# Allowed false negative rate of the signature filter for a pair at the similarity threshold.
_MISS_RATE = 1e-6

_LOW_BIT_OF_EACH_NIBBLE = np.uint64(0x1111111111111111)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, and text offsets.

    Texts are ASCII-lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    shingles = hash_ngrams(padded, width)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        shingles[start:stop].sort()
    distinct_indices = find_group_offsets(lengths_to_segment_ids(counts), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` sort orders, whose labels have ``depth`` 16-bit min-hashes.

    A set's region is its shallowest ancestor node with at most ``region_size`` sets. Each set is
    paired with its whole region and, even in dense nodes, the ``reach`` nearest sets on each side.
    """

    trees: int = 16
    depth: int = 8
    region_size: int = 32
    reach: int = 4

    @property
    def label_bytes(self) -> int:
        """Size in bytes of a label, which holds the tree index and the min-hashes."""
        return 2 * (1 + self.depth)

    def sign(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's labels for all trees, and a summary with four bits per min-hash."""
        num_sets = len(offsets) - 1
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = mix64(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((num_sets, len(seeds)), np.uint64)
        for column, (mask, factor) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                (values ^ mask) * (factor | 1), starts
            )
        min_hashes = mix64(min_hashes + seeds)

        digits = min_hashes.astype(np.uint16).reshape(num_sets, self.trees, self.depth)
        labels = np.insert(digits, 0, np.arange(self.trees), axis=2).reshape(
            num_sets, -1
        )
        nibbles = np.pad(
            (min_hashes >> 60).astype(np.uint8), ((0, 0), (0, -len(seeds) % 16))
        )
        return labels, nibbles[:, ::2] << 4 | nibbles[:, 1::2]

    def neighbours(self, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs from sorted ``labels``, in batches of at most one per row."""
        # Number of leading min-hashes each row shares with the next; -1 at a tree boundary.
        prefix_lengths = (
            np.cumprod(labels[1:] == labels[:-1], axis=1, dtype=np.int8).sum(axis=1) - 1
        )
        region_depth = np.ones(len(labels), np.int64)
        for depth in range(1, self.depth + 1):
            node_ids = np.append(0, np.cumsum(prefix_lengths < depth))
            region_depth += np.bincount(node_ids)[node_ids] > self.region_size
        common_depth = prefix_lengths
        for step in range(1, min(max(self.region_size, self.reach + 1), len(labels))):
            rows = np.flatnonzero(
                common_depth >= (1 if step <= self.reach else region_depth[:-step])
            )
            yield rows, rows + step
            common_depth = np.minimum(common_depth[:-1], prefix_lengths[step:])

    def may_reach(
        self, threshold: Fraction, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the summary pairs close enough that their sets may meet ``threshold``."""
        diff_bits = a ^ b
        diff_bits |= diff_bits >> 1
        diff_bits |= diff_bits >> 2
        mismatches = np.bitwise_count(diff_bits & _LOW_BIT_OF_EACH_NIBBLE).sum(axis=1)
        n = self.trees * self.depth
        p = (1 - float(threshold)) * 15 / 16
        binomial_cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return mismatches <= np.searchsorted(binomial_cdf, 1 - _MISS_RATE)


def find_similarity_edges(
    sets: list[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the set pairs with Jaccard similarity of at least ``threshold``.

    Each set is compared only with unvisited sets, so a group of near-duplicates costs about one
    pass over its shingles.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = lengths_to_offsets(sizes)
    in_current = np.zeros(len(distinct), bool)
    unvisited, unvisited_codes, stack = np.arange(len(sets)), codes, []
    while len(unvisited):
        if not stack:
            stack.append(unvisited[0])
            unvisited, unvisited_codes = (
                unvisited[1:],
                unvisited_codes[sizes[stack[0]] :],
            )
        current, unvisited_sizes = stack.pop(), sizes[unvisited]
        current_codes = codes[offsets[current] : offsets[current + 1]]
        in_current[current_codes] = True
        intersection = np.add.reduceat(
            in_current[unvisited_codes],
            lengths_to_offsets(unvisited_sizes)[:-1],
            dtype=np.int64,
        )
        in_current[current_codes] = False
        union = sizes[current] + unvisited_sizes - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        if is_similar.any():
            yield from ((current, other) for other in unvisited[is_similar])
            stack.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
            unvisited_codes = unvisited_codes[np.repeat(~is_similar, unvisited_sizes)]
