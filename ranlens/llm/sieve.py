"""A Bloom filter to avoid shuffling keys that are definitely absent from a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_KEYS_PER_CELL = 3
_MAX_CELLS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Bloom filter over a table's ``key`` column of 64-bit hashes, sized for ``size`` rows.

    Memory is capped at 32 MB. Larger tables get more false positives, but never false negatives.
    """

    def __init__(self, table: DataFrame, size: int):
        num_cells = min(1 << (size // _KEYS_PER_CELL).bit_length(), _MAX_CELLS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_cell = table.groupBy(expr(f"key & {num_cells - 1} AS cell"))
        cell_bits = by_cell.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        self._cells = np.zeros(num_cells, np.int64)
        self._cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed ``keys`` that the table might contain."""
        bitmasks = np.zeros(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            bitmasks |= 1 << (keys >> shift & 63)
        return self._cells[keys & len(self._cells) - 1] & bitmasks == bitmasks
