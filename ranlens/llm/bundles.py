"""Pack many small numeric rows into a few binary rows to reduce shuffle overhead.

A bundle holds the rows of one ``kind`` that a task sends to one ``bucket``. Spark then copies bytes
instead of serializing, hashing and comparing each row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ranlens.llm.arrays import to_bytes_and_offsets, find_group_offsets
from ranlens.llm.tasks import Columns

BUNDLE_SCHEMA = "bucket long, kind long, content binary"


def pack_bundles(
    columns: Sequence[np.ndarray], keys: np.ndarray, buckets: int, kind: int = 0
) -> Columns:
    """Partition rows of 64-bit numbers by their hashed ``keys`` into one bundle per bucket."""
    bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_group_offsets(bucket_ids[order])
    rows = np.column_stack([column.view(np.int64)[order] for column in columns]).view(
        np.uint8
    )
    return {
        "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
        "kind": np.full(len(offsets) - 1, kind),
        # Transpose into byte planes so that the zero bytes of small numbers compress well.
        "content": [rows[start:stop].T.tobytes() for start, stop in pairwise(offsets)],
    }


def unpack_bundles(
    bundles: pa.RecordBatch, num_columns: int, kind: int = 0
) -> np.ndarray:
    """Unpack all bundles of one ``kind`` into int64 columns, preserving the original bits."""
    data, offsets = to_bytes_and_offsets(bundles["content"])
    indices = np.flatnonzero(bundles["kind"].to_numpy() == kind)
    planes = [
        data[offsets[i] : offsets[i + 1]].reshape(num_columns, 8, -1) for i in indices
    ]
    combined = np.concatenate(
        [np.empty((num_columns, 8, 0), np.uint8), *planes], axis=2
    )
    return np.ascontiguousarray(combined.transpose(0, 2, 1)).view(np.int64)[:, :, 0]
