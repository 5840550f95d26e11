"""Tests for benchmark contamination detection, checked against brute-force edit distance."""

import random
import re
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranlens.llm import decontamination
from ranlens.llm.decontamination import (
    find_benchmark_matches,
    closest_passage,
    detect_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
)
from tests.support import assert_same_rows, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


@given(st.text("abc", max_size=90), st.text("abc", max_size=120))
@settings(deadline=None)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert closest_passage(pattern, text) == brute_force.closest_passage(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.25, 1 << 20), (0.1, 300), (0, 1 << 20)]
)
def test_finds_exactly_the_items_within_error_rate(spark, error_rate, block_bytes):
    rng = random.Random(3)
    items = {
        item_id: generate_words(rng, length, 12)
        for item_id, length in enumerate((3, 8, 13, 21, 70))
    }
    documents = (
        generate_words(rng, rng.randrange(3) * 9, 12)
        + apply_random_edits(rng, item, edits)
        + generate_words(rng, edits % 5, 12)
        for item in items.values()
        for edits in range(len(item) // 2)
    )
    texts = assign_doc_ids(" ".join(words) for words in documents)
    expected = [
        (doc_id, item_id, len(item), *best_match)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if (best_match := brute_force.closest_passage(item, text.split()))[0]
        <= error_rate * len(item)
    ]
    benchmark_df = create_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in items.items()],
        ITEMS_SCHEMA,
    )

    result_df = find_benchmark_matches(
        create_documents_df(spark, texts),
        benchmark_df,
        error_rate=error_rate,
        block_bytes=block_bytes,
    )

    assert_same_rows(result_df, expected)


def find_matching_pairs(items, texts, error_rate):
    items_table = pa.table(
        {"item_id": range(len(items)), "text": list(map(" ".join, items))}
    )
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": list(map(" ".join, texts))}
    )
    matches = decontamination.PieceIndex(items_table, error_rate).match(batch)
    return sorted(zip(matches["doc_id"].to_pylist(), matches["item_id"].to_pylist()))


@given(
    items=st.lists(st.text("abc", max_size=14), min_size=1, max_size=4),
    texts=st.lists(st.text("abc", max_size=40), min_size=1, max_size=4),
    error_rate=st.sampled_from([0, 0.2, 0.25, 0.4, 0.7]),
)
@settings(deadline=None, max_examples=300)
def test_candidate_filters_have_no_false_negatives(items, texts, error_rate):
    assert find_matching_pairs(items, texts, error_rate) == [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item and brute_force.closest_passage(item, text)[0] <= error_rate * len(item)
    ]


def test_matches_with_worst_case_bigram_overlap():
    item = [f"w{i}" for i in range(40)]
    text = ["other" if i in range(1, 20, 2) else term for i, term in enumerate(item)]

    assert find_matching_pairs([item], [text, ["other", *text[1:]]], 0.25) == [(0, 0)]


def test_common_prefix_does_not_trigger_verification_of_every_item(monkeypatch):
    rng = random.Random(5)
    prefix = "which of the following statements".split()
    items = [prefix + generate_words(rng, 25) for _ in range(300)]
    texts = [
        items[7],
        *(
            generate_words(rng, 40) + prefix + generate_words(rng, 40)
            for _ in range(100)
        ),
    ]
    monkeypatch.setattr(
        decontamination, "closest_passage", verify_spy := Mock(wraps=closest_passage)
    )

    assert find_matching_pairs(items, texts, 0.25) == [(0, 7)]
    assert verify_spy.call_count < len(items)


def test_matching_ignores_formatting_and_respects_document_boundaries(spark):
    item = "Which river flows through the old town of the northern kingdom in spring?"
    texts = {
        1: "Which river flows through the old",
        2: "town of the northern kingdom in spring?",
        3: "filler " * 50_000 + re.sub(" ", "**\n", item.upper()),
    }
    benchmark_df = create_df(
        spark, [(9, item), (7, item), (7, item), (8, "?!"), (6, None)], ITEMS_SCHEMA
    )

    result_df = detect_contamination(
        create_documents_df(spark, texts).orderBy("doc_id").coalesce(1), benchmark_df
    )

    assert_same_rows(
        result_df,
        [(1, False, 0, None, None), (2, False, 0, None, None), (3, True, 2, 7, 0)],
    )
