"""Tests for tokenization, the ORC token store and sequence packing."""

import math
import random
import struct
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ranlens.llm.packing import (
    best_two_fit,
    chunk_documents,
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from ranlens.llm.token_store import read_token_store, with_checksums, write_token_store
from ranlens.llm.tokens import Encoder, Vocabulary, resolve_tokenizer_file
from ranlens.llm.word_memory import MAX_ENTRY_BYTES, WordCache
from tests.llm.brute_force import compute_checksum, tokenize_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_words,
)
from tests.support import assert_same_rows, get_physical_plan

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [*"aB1.~é日🙂 \n\r\t\x0b\x1c\x85  　́", " ", " the", "'s", "<|endoftext|>"]

RNG = random.Random(2)
TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(RNG, RNG.randrange(90))) for _ in range(300)),
    ]
)


def load(name):
    return Tokenizer.from_file(resolve_tokenizer_file(name))


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def encoders(request):
    return Encoder(load(request.param), remembered_words=50), load(request.param)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(*encoders, texts)


def to_binary_array(values):
    return pa.array(values, pa.large_binary())


@given(
    st.integers(0, 6),
    st.lists(st.lists(st.binary(min_size=1, max_size=2), unique=True)),
)
@settings(deadline=None)
def test_full_cache_may_miss_but_never_returns_wrong_ids(capacity, batches):
    cache, seen_words = WordCache(capacity), []
    for words in batches:
        cache.note(
            to_binary_array(words), to_binary_array([word * 4 for word in words])
        )
        seen_words += words

        cached_ids = cache.recall(to_binary_array(seen_words)).to_pylist()

        assert all(ids in (None, word * 4) for word, ids in zip(seen_words, cached_ids))


def test_full_cache_retains_earliest_entries_and_skips_oversized_entries():
    cache = WordCache(20)
    oversized = b"x" * (MAX_ENTRY_BYTES + 1)
    cache.note(
        to_binary_array([b" the", oversized, b" rare"]),
        to_binary_array([b"1234", b"5678", oversized]),
    )
    for batch in range(10):
        words = to_binary_array([f" {batch}w{number}".encode() for number in range(30)])
        cache.note(words, words)

    assert cache.recall(
        to_binary_array([b" the", oversized, b" rare"])
    ).to_pylist() == [b"1234", None, None]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load(BYTE_LEVEL)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)

    assert_same_ids(Encoder(tokenizer), tokenizer, ["first line\nsecond line", ""])


def test_sharded_store_reads_back_as_one_stream_ordered_by_doc_id(spark, tmp_path):
    vocabulary = Vocabulary(spark, resolve_tokenizer_file(BYTE_LEVEL), end_id=2)
    write_token_store(
        create_documents_df(spark, TEXTS), str(tmp_path), vocabulary, shard_bytes=30_000
    )
    tokens_by_doc = dict(sorted(tokenize_texts(TEXTS, BYTE_LEVEL, 2).items()))
    starts = dict(
        zip(tokens_by_doc, accumulate(map(len, tokens_by_doc.values()), initial=0))
    )

    stored_df = read_token_store(spark, str(tmp_path))

    assert len(list(tmp_path.glob("documents/*.orc"))) > 3
    assert_same_rows(
        stored_df,
        [
            (doc_id, starts[doc_id], len(tokens), tokens)
            for doc_id, tokens in tokens_by_doc.items()
        ],
    )
    expected = [
        (doc_id, starts[doc_id], len(tokens), compute_checksum(tokens))
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert_same_rows(with_checksums(stored_df), expected)


def test_orc_stripes_have_indexes_for_doc_id_lookup(spark, tmp_path):
    docs_df = spark.range(6000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 256) AS text"
    )
    vocabulary = Vocabulary(spark, resolve_tokenizer_file(BYTE_LEVEL), end_id=2)
    write_token_store(docs_df, str(tmp_path), vocabulary, stripe_bytes=65_536)
    (orc_file,) = tmp_path.glob("documents/*.orc")
    apache = spark.sparkContext._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(orc_file)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    doc_id_column, token_column = 1, 6
    streams = {
        s.getKind().name()
        for s in footer.getStreamsList()
        if s.getColumn() == doc_id_column
    }

    lookup_df = read_token_store(spark, str(tmp_path)).filter("doc_id = 9000")

    assert len(reader.getStripes()) > 1
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= streams
    assert footer.getColumns(token_column).getKind().name() == "DIRECT_V2"
    assert "EqualTo(doc_id,9000)" in get_physical_plan(lookup_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(lookup_df)
    assert lookup_df.count() == 1


def test_existing_store_is_not_overwritten(spark, tmp_path):
    vocabulary = Vocabulary(spark, resolve_tokenizer_file(BYTE_LEVEL), end_id=2)
    write_token_store(
        create_documents_df(spark, {1: "first"}), str(tmp_path), vocabulary
    )

    with pytest.raises(Exception, match="already exists"):
        write_token_store(
            create_documents_df(spark, {2: "second"}), str(tmp_path), vocabulary
        )


def test_best_two_fit_swaps_smallest_chunk_for_pair_to_save_a_bin():
    assert best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10) == [[4, 3, 3], [4, 3, 3]]


def test_best_two_fit_skips_pair_that_does_not_improve_fit():
    assert best_two_fit(np.array([5, 4, 2, 2]), 10) == [[5, 4], [2, 2]]


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None)
def test_every_chunk_is_packed_once_and_no_bin_overflows(lengths):
    bins = best_two_fit(np.array(lengths, np.int64), 30)

    assert sorted(length for bin_lengths in bins for length in bin_lengths) == sorted(
        lengths
    )
    assert all(sum(bin_lengths) <= 30 for bin_lengths in bins)


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 10"):
        best_two_fit(np.array([11]), 10)


def test_packing_with_multiple_pools_is_contiguous_and_near_optimal(spark):
    vocabulary = Vocabulary(spark, resolve_tokenizer_file(WORD_LEVEL), end_id=0)
    chunks_df = chunk_documents(
        create_documents_df(spark, TEXTS), vocabulary, 128
    ).selectExpr("* EXCEPT (ids)", "crc32(ids) AS checksum", "'stale' AS offset")
    expected = [
        (
            doc_id,
            start // 128,
            start,
            len(tokens[start:][:128]),
            compute_checksum(tokens[start:][:128]),
        )
        for doc_id, tokens in tokenize_texts(TEXTS, WORD_LEVEL, 0).items()
        for start in range(0, len(tokens), 128)
    ]

    assignments = (
        assign_chunks_to_sequences(chunks_df, 128, pool_pieces=250)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    assert_same_rows([row[:5] for row in assignments], expected)
    sequences = [
        list(rows) for _, rows in groupby(assignments, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, size = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and size <= 128
    assert len(sequences) <= 1.02 * math.ceil(
        sum(row.length for row in assignments) / 128
    )


def test_sequences_contain_document_token_ids_in_order(spark):
    texts = {doc_id: text for doc_id, text in TEXTS.items() if len(text or "") < 1000}
    tokens_by_doc = tokenize_texts(texts, WORD_LEVEL, 0)
    vocabulary = Vocabulary(spark, resolve_tokenizer_file(WORD_LEVEL), end_id=0)

    sequences = assemble_sequences(
        pack_documents(create_documents_df(spark, texts), vocabulary)
    ).collect()

    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == sorted(
        texts
    )
    for row in sequences:
        expected = [token for doc_id in row.doc_ids for token in tokens_by_doc[doc_id]]
        assert row.ids == struct.pack(f"<{sum(row.lengths)}I", *expected)
