"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input
columns. See :mod:`ranlens.llm.corpus` for the handling of null and duplicate ids; null, empty and
very long texts; extra columns; and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from ranlens.llm.decontamination import drop_contaminated
from ranlens.llm.near_duplicates import drop_near_duplicates
from ranlens.llm.packing import pack_documents
from ranlens.llm.personal_data import mask_pii
from ranlens.llm.queries import read_table, load_word_vocabulary
from ranlens.llm.toxicity import drop_toxic, train_toxicity
from ranlens.workspace import keeping_only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each cluster of exact or near duplicates. Texts without words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars`` where the text changes. No documents are dropped."""
    return mask_pii(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2048-token sequence."""
    return pack_documents(docs, load_word_vocabulary(spark)).select(
        *("doc_id", "piece", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeping_only_result(stage)(spark, docs, sf_dir)
    return docs
