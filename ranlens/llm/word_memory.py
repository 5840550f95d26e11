"""Cache the token ids of words without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranlens.llm.arrays import to_bytes_and_offsets
from ranlens.llm.words import Words

# An entry is not cached if either the word or its packed ids exceed this size.
MAX_ENTRY_BYTES = 64

_SLOTS_PER_WORD = 4


class WordCache:
    """A cache of packed token ids for up to ``capacity`` words, in fixed, preallocated buffers.

    Lookups hash the word and then compare it, so a collision causes a miss, never a wrong result.
    Words seen earlier are more likely to be frequent, so they keep their slot on a collision and
    the newest entries are evicted when the cache is full.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        # Row 0 holds the empty word and is the sentinel for a free slot.
        self._rows = np.zeros(_SLOTS_PER_WORD * capacity + 1, np.int32)
        self._size = 1
        self._words = _ByteStringBuffer(capacity + 1)
        self._ids = _ByteStringBuffer(capacity + 1)

    def recall(self, words: pa.Array) -> pa.Array:
        """Return the cached ids for each word, or null on a cache miss."""
        rows = self._rows[self._slots(words)]
        is_hit = pc.equal(self._words.first(self._size).take(rows), words)
        return self._ids.first(self._size).take(pc.if_else(is_hit, rows, None))

    def note(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the ``ids`` of as many ``words`` as will fit."""
        if self._size > self._capacity:
            self._size = 1 + self._capacity * 9 // 10
            self._rows[self._rows >= self._size] = 0
        slots = self._slots(words)
        is_cacheable = (
            np.maximum(pc.binary_length(words), pc.binary_length(ids))
            <= MAX_ENTRY_BYTES
        )
        new_indices = np.flatnonzero(is_cacheable & (self._rows[slots] == 0))[
            : self._capacity + 1 - self._size
        ]
        self._words.put(self._size, words.take(new_indices))
        self._ids.put(self._size, ids.take(new_indices))
        self._size += len(new_indices)
        self._rows[slots[new_indices]] = np.arange(
            self._size - len(new_indices), self._size
        )

    def _slots(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(words)
        hashes = Words(
            data, offsets[:-1], offsets[1:], np.array([0, len(words)])
        ).hashes()
        return hashes % np.uint64(len(self._rows))


class _ByteStringBuffer:
    """A contiguous buffer of byte strings. Only the written portion uses physical memory."""

    def __init__(self, capacity: int):
        self._data = np.empty(capacity * MAX_ENTRY_BYTES, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int64)

    def first(self, num_rows: int) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), num_rows, buffers)

    def put(self, start_row: int, values: pa.Array) -> None:
        (data, offsets), start_byte = (
            to_bytes_and_offsets(values),
            self._bounds[start_row],
        )
        self._data[start_byte : start_byte + len(data)] = data
        self._bounds[start_row : start_row + len(offsets)] = start_byte + offsets
