"""Store tokenised corpora as ORC files.

``<path>/documents`` is range-partitioned and sorted by document id, with one file per shard. ORC
run-length encodes the token ids, in stripes that can be read in parallel. Row indexes and Bloom
filters on ``doc_id`` let a lookup skip non-matching files, stripes and row groups.
``<path>/shards`` is written last and records each shard's offset in the global token stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ranlens.llm.arrays import segments_to_list_array
from ranlens.llm.corpus import get_document_texts, count_text_bytes
from ranlens.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    compute_num_tasks,
    text_batches,
)
from ranlens.llm.tokens import ENCODING_BYTES, TOKEN_ID_DTYPE, Vocabulary

SHARD_BYTES = 256 << 20
STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000

# Past this limit shards get larger instead, so the shard index stays small enough to broadcast.
MAX_SHARDS = 1_000_000

_DOCUMENT_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, n_tokens long, start long"
)


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    shard_bytes: int = SHARD_BYTES,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenise documents into a new store at ``path``, with one file per ``shard_bytes`` of text.

    Each document is one row regardless of length. An empty or null text is stored as just the end
    token id, and an empty table produces an empty store. See :mod:`ranlens.llm.corpus` for how
    null ids, duplicate ids and extra columns are handled. Fails if the store already exists.
    """

    def encode_shard(batches: Batches) -> Iterator[Columns]:
        shard_id = TaskContext.get().partitionId()
        offset = 0
        for batch in text_batches(batches, ENCODING_BYTES):
            ids, batch_offsets = vocabulary.encode(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "shard": np.full(batch.num_rows, shard_id, np.int32),
                "offset": offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": segments_to_list_array(ids.astype(np.int32), batch_offsets),
            }
            offset += len(ids)

    spark = documents.sparkSession
    texts = get_document_texts(documents)
    num_shards = min(
        MAX_SHARDS,
        compute_num_tasks(spark, count_text_bytes(texts), ENCODING_BYTES, shard_bytes),
    )
    sorted_texts = texts.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df = map_partitions(sorted_texts, encode_shard, _DOCUMENT_SCHEMA)
    encoded_df.write.options(**orc_options).orc(f"{path}/documents", compression="zstd")
    _build_shard_index(_read_stored_documents(spark, path)).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids``.

    No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shard_offsets = (
        spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards").select("shard", "start")
    )
    joined_df = _read_stored_documents(spark, path).join(
        broadcast(shard_offsets), "shard"
    )
    return joined_df.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def with_checksums(store_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy(),
                batch["ids"].offsets.to_numpy(),
            )
            checksums = [
                zlib.crc32(ids[a:b].astype(TOKEN_ID_DTYPE))
                for a, b in zip(offsets[:-1], offsets[1:])
            ]
            yield {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": checksums,
            }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_partitions(
        store_df.select("doc_id", "start", "ids"), compute_checksums, schema
    )


def _read_stored_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).orc(f"{path}/documents")


def _build_shard_index(store_df: DataFrame) -> DataFrame:
    shards = store_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", cumulative_tokens - col("n_tokens"))
