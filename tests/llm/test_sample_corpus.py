"""End-to-end tests for the built-in queries and the pipeline on the sample tables."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import accumulate, batched

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ranlens.llm import queries
from ranlens.llm.identifiers import VALIDATED_KINDS
from ranlens.workspace import materialize
from tests.llm import brute_force
from tests.support import assert_same_rows, get_sample_dir


def column(table, key_column, value_column):
    columns = pq.read_table(f"{get_sample_dir('sf0.01')}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_column], columns[value_column]))


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts():
    return column("documents", "doc_id", "text")


def test_embedding_classes(spark, folder):
    vectors = column("embeddings", "vec_id", "embedding")
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    src_ids, dst_ids = (
        ids[indices].tolist() for indices in (matrix @ matrix.T >= 0.9).nonzero()
    )
    roots = brute_force.smallest_reachable(vectors, zip(src_ids, dst_ids))
    counts = Counter(src_ids)

    expected = [
        (vec_id, counts[vec_id] - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert_same_rows(queries.embedding_classes(spark, folder), expected)


def test_stored_tokens(spark, folder, texts):
    tokens_by_doc = brute_force.tokenize_texts(texts, "byte_bpe_50k.json", 2)

    starts = zip(
        sorted(tokens_by_doc),
        accumulate(
            (len(tokens_by_doc[doc_id]) for doc_id in sorted(tokens_by_doc)), initial=0
        ),
    )
    expected = [
        (
            doc_id,
            start,
            len(tokens_by_doc[doc_id]),
            brute_force.compute_checksum(tokens_by_doc[doc_id]),
        )
        for doc_id, start in starts
    ]
    assert_same_rows(queries.stored_tokens(spark, folder), expected)


def test_packed_pieces(spark, folder, texts):
    expected = [
        (
            doc_id,
            chunk_index,
            chunk_index * 2048,
            len(chunk),
            brute_force.compute_checksum(chunk),
        )
        for doc_id, tokens in brute_force.tokenize_texts(
            texts, "word_bpe_49k.json", 0
        ).items()
        for chunk_index, chunk in enumerate(batched(tokens, 2048))
    ]

    packed = queries.packed_pieces(spark, folder).toArrow()

    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    sequence_lengths = Counter()
    for row in packed.sort_by("offset").to_pylist():
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 2048)


def test_benchmark_contamination(spark, folder, texts):
    def extract_8grams(text):
        terms = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(terms[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(
        *map(extract_8grams, column("benchmark", "item_id", "text").values())
    )
    expected = [
        (doc_id, bool(benchmark_ngrams & extract_8grams(text)))
        for doc_id, text in texts.items()
    ]

    result_df = queries.benchmark_contamination(spark, folder)

    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_language_model_scores(spark, folder, texts):
    train_ids = [doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10]

    scored = queries.language_model_scores(spark, folder).toArrow()

    expected = brute_force.compute_unigram_scores(texts, train_ids)
    assert_same_rows(
        scored.select(["doc_id", "n_tokens", "n_known", "base_score"]), expected
    )
    held_out = scored.filter(scored["held_out"]).to_pandas()
    assert len(held_out) == len(texts) - len(train_ids)
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_repeated_passages(spark, folder, texts):
    deduplicated = brute_force.remove_duplicate_substrings(texts, 20)

    result_df = queries.repeated_passages(spark, folder).select("doc_id", "kept_sha256")

    assert_same_rows(
        result_df,
        [
            (doc_id, sha256_hex(" ".join(words)))
            for doc_id, words in deduplicated.items()
        ],
    )


def test_toxicity_scores(spark, folder):
    labels = column("labels", "doc_id", "toxic")

    held_out = queries.toxicity_scores(spark, folder).where("held_out").collect()

    non_toxic_scores, toxic_scores = (
        [r.score for r in held_out if labels.get(r.doc_id) == label] for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, non_toxic_scores).mean() > 0.9


def test_personal_data_spans(spark, folder, texts):
    def summarize_spans(text):
        spans = sorted(brute_force.proven_spans(text or ""), key=lambda span: span[1])
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return *(counts[kind] for kind in VALIDATED_KINDS), sha256_hex(serialized)

    result_df = queries.personal_data_spans(spark, folder)

    assert_same_rows(
        result_df.drop("spans"),
        [(doc_id, *summarize_spans(text)) for doc_id, text in texts.items()],
    )


def test_near_duplicate_classes(spark, folder, texts):
    result_df = queries.near_duplicate_classes(spark, folder)

    assert_same_rows(result_df, brute_force.compute_near_duplicate_rows(texts, 2))


def test_each_pipeline_stage_transforms_previous_stage_output(spark, folder, texts):
    docs_df, stage_outputs = queries.read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    non_toxic, deduplicated, decontaminated, masked = stage_outputs
    labels = column("labels", "doc_id", "toxic")
    benchmark_items = column("benchmark", "item_id", "text")

    packed_df = corpus_pipeline.run(spark, folder)

    assert (
        np.mean([(doc_id in non_toxic) != label for doc_id, label in labels.items()])
        > 0.95
    )
    assert set(deduplicated) == {
        row[0]
        for row in brute_force.compute_near_duplicate_rows(non_toxic, 5)
        if row[3]
    }
    leaked_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in benchmark_items.values())
    }
    assert (
        leaked_ids
        and not leaked_ids & set(decontaminated)
        and len(decontaminated) >= len(deduplicated) - 1.2 * len(leaked_ids)
    )
    assert set(masked) == set(decontaminated) and masked != decontaminated
    assert not any(map(brute_force.proven_spans, masked.values()))
    tokens_by_doc = brute_force.tokenize_texts(masked, "word_bpe_49k.json", 0)
    token_counts_df = packed_df.groupBy("doc_id").sum("length")
    assert_same_rows(
        token_counts_df,
        [(doc_id, len(tokens)) for doc_id, tokens in tokens_by_doc.items()],
    )
