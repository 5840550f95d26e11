"""Tests for batch word splitting, word hashing and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranlens.llm.components import find_connected_components
from ranlens.llm.words import split_terms, split_words
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpora import words_of
from tests.support import assert_same_rows, create_df

TEXTS = st.lists(st.text("aaaab\x00é日 \n\t\x0b\x1c ", max_size=60), max_size=6)


def to_word_lists(words):
    flat_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.bounds[:-1], words.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hash_consistently(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    flat_words = [word for text in texts for word in words_of(text)]

    assert to_word_lists(words) == [words_of(text) for text in texts]
    assert words.spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in flat_words
    )
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]

    assert len(np.unique(split_words(pa.array(words)).hashes())) == 100


def test_terms_ignore_case_and_punctuation_in_any_script():
    terms = split_terms(pa.array(["“Élan”—VITAL, no. 7!", "", "漢字 ok"]))

    assert to_word_lists(terms) == [
        ["élan", "vital", "no", "7"],
        [],
        ["漢", "字", "ok"],
    ]


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_match_brute_force_with_and_without_contraction(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    roots = smallest_reachable(range(200), edges)

    result_df = find_connected_components(
        create_df(spark, edges, "a bigint, b bigint"), "id", links_per_task
    )

    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
