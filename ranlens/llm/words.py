"""Vectorised word splitting and hashing for batches of texts, with no Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_bytes_and_offsets,
    mix64,
    concat_ranges,
)

# Matches a character from a script written without spaces, or non-ASCII punctuation or whitespace.
_STANDALONE_CHAR_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pN\pM\x00-\x7F]"
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    ``data`` holds the concatenated texts, each followed by one space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, deterministic across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_word_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by exactly one space, and their offsets."""
        mask_deltas = np.zeros(len(self.data) + 1, np.int8)
        mask_deltas[self.starts] = 1
        mask_deltas[self.ends + 1] -= 1
        word_bytes = self.data[np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        word_bytes[offsets[1:] - 1] = ord(" ")
        return word_bytes, offsets


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: spaces, tabs, line breaks and form feeds."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalising the words."""
    return _split(texts, lambda data: ~is_whitespace(data))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, ignoring whitespace and punctuation.

    Each Chinese, Japanese or Thai character is a separate term.
    """

    def is_term_byte(data: np.ndarray) -> np.ndarray:
        return (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )

    delimited_texts = pc.replace_substring_regex(
        texts, _STANDALONE_CHAR_PATTERN, r" \1 "
    )
    return _split(pc.utf8_lower(delimited_texts), is_term_byte)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word.

    Callers must discard positions with fewer than ``ngram_size`` words left in the text, as those
    hashes are invalid.
    """
    ngram_hashes = word_hashes.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-shift] += word_hashes[shift:]
    return mix64(ngram_hashes)


def _split(texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]) -> Words:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts, empty, space)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
