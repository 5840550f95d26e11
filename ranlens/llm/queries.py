"""Queries that run each operator on a full table and return compact results for comparing runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
    zeroifnull,
)

from ranlens.llm import packing, personal_data, token_store
from ranlens.llm.corpus import is_held_out, get_document_texts
from ranlens.llm.decontamination import detect_contamination
from ranlens.llm.embeddings import find_embedding_duplicates
from ranlens.llm.identifiers import VALIDATED_KINDS
from ranlens.llm.language_model import score_documents, train_language_model
from ranlens.llm.near_duplicates import near_duplicates
from ranlens.llm.substrings import remove_repeated_spans
from ranlens.llm.tokens import Vocabulary, resolve_tokenizer_file
from ranlens.llm.toxicity import score_toxicity, train_toxicity
from ranlens.workspace import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the tokenizer used for sequence packing."""
    return Vocabulary(spark, resolve_tokenizer_file("word_bpe_49k.json"), end_id=0)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate cluster at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store and return each one's stored location and checksum."""
    path = new_folder(spark, "tokens")
    vocabulary = Vocabulary(
        spark, resolve_tokenizer_file("byte_bpe_50k.json"), end_id=2
    )
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, vocabulary
    )
    return token_store.with_checksums(token_store.read_token_store(spark, path))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and position in a training sequence."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), load_word_vocabulary(spark)
    )
    return packing.assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return detect_contamination(read_table(spark, data_dir, "documents"), benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted on the 90% training split."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out(10)))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return each document's word counts and remaining text hash."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.withColumn("kept_sha256", sha2(normalized_text, 256)).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the 80% training split of labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    )
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its validated spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    def count_validated_spans(kind: str) -> Column:
        num_spans = array_size(
            F.filter(validated_spans, lambda span: span.kind == kind)
        )
        return zeroifnull(num_spans).cast("long").alias(f"n_{kind}")

    documents = read_table(spark, data_dir, "documents")
    spans = personal_data.group_spans_by_document(
        personal_data.find_pii_spans(documents)
    )
    validated_spans = F.filter("spans", lambda span: span.proven)
    return (get_document_texts(documents).join(spans, "doc_id", "left")).select(
        "doc_id",
        *map(count_validated_spans, VALIDATED_KINDS),
        sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 0.8 similarity over two-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )
