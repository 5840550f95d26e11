"""Tests for substring deduplication, checked against a brute-force set of all word windows."""

import random

import pytest

from ranlens.llm.substrings import remove_repeated_spans
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    words_of,
)
from tests.support import assert_same_rows

SMALL_BUCKET_OPTIONS = {"bucket_bytes": 20_000, "hot_windows": 30, "sample_share": 1.0}


def build_corpus():
    """Build texts with passages around the window size, duplicates, cycles and a binary vocabulary."""
    rng = random.Random(8)
    passages = [generate_words(rng, length) for length in (8, 19, 20, 21, 60, 700)]
    docs_with_passages = [
        generate_words(rng, rng.randrange(30))
        + rng.choice(passages)
        + generate_words(rng, rng.randrange(30))
        for _ in range(90)
    ]
    word_lists = [
        *docs_with_passages,
        *docs_with_passages[:10],
        *(apply_random_edits(rng, passages[-1], 25) for _ in range(5)),
        *(generate_words(rng, period) * (60 // period + 1) for period in (1, 2, 7, 30)),
        *(rng.choices("01", k=3000) for _ in range(2)),
    ]
    texts = (
        "".join(word + rng.choice("    \n\t") for word in words) for words in word_lists
    )
    return assign_doc_ids([*EDGE_CASE_TEXTS, *texts])


@pytest.mark.parametrize(
    ("window", "options"),
    [(20, {}), (20, SMALL_BUCKET_OPTIONS), (3, SMALL_BUCKET_OPTIONS)],
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, options):
    texts = build_corpus()
    word_counts = {doc_id: len(words_of(text)) for doc_id, text in texts.items()}

    result_rows = remove_repeated_spans(
        create_documents_df(spark, texts), window=window, **options
    ).collect()

    assert_same_rows(
        [(*row[:3], words_of(row.text)) for row in result_rows],
        [
            (doc_id, word_counts[doc_id], word_counts[doc_id] - len(words), words)
            for doc_id, words in remove_duplicate_substrings(texts, window).items()
        ],
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {1: " a b  c\n", 2: "\tTitle\n\na\nb c  end\n", 3: "a b c"}

    result_df = remove_repeated_spans(
        create_documents_df(spark, texts), window=3
    ).select("doc_id", "text")

    assert_same_rows(result_df, [(1, texts[1]), (2, "\tTitle\n\nend\n"), (3, "")])
