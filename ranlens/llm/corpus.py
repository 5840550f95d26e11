"""Shared input handling for document tables.

All document operators and stages handle edge cases the same way:

* Rows with a null ``doc_id`` are dropped, since results could not refer to them.
* Rows are deduplicated by ``doc_id``, keeping the row with the greatest text.
* Null text is read as empty, and invalid UTF-8 bytes as the replacement character.
* Text is never truncated, regardless of length.
* Other columns are never read, whatever their names. Stages pass them through unchanged.
* An empty table produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

from ranlens.operators.lookup import MAX_BROADCAST_ROWS
from ranlens.workspace import materialize_measuring


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest ``order_by`` value for each ``key``.

    The keys are counted first, so full rows are shuffled only if there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    max_count = df.groupBy(key).count().agg(F.max("count")).first()[0]
    if (max_count or 0) <= 1:
        return df
    row = struct("*")
    ranked = df.select(
        key, row.alias("row"), struct(order_by, to_json(row)).alias("rank")
    )
    return ranked.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with a non-null ``doc_id`` and ``text``."""
    return deduplicate_by_key(documents).select(
        col("doc_id").cast("long"), valid_utf8_text()
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate the documents and anti-join ``rejected`` on ``doc_id``, keeping all columns."""
    documents = deduplicate_by_key(documents)
    ids = broadcast_if_small(rejected.select("doc_id"))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if the row count is small enough."""
    materialized, metrics = materialize_measuring(df, size=count("*"))
    return (
        broadcast(materialized)
        if metrics["size"] <= MAX_BROADCAST_ROWS
        else materialized
    )


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0
