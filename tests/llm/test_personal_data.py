"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranlens.llm.identifiers import find_code_spans, find_validated_spans
from ranlens.llm.personal_data import mask_pii, find_pii_spans
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_word
from tests.support import assert_same_rows

FRAGMENTS = [*"@.-+ (_é\n01", "a@b.c", "x.y", "1.2.3.4", "256", "4111 1111 1111 1111"]
FRAGMENTS += ["+1 555 0100 22"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
@settings(deadline=None, max_examples=1500)
def test_linear_scans_match_reference_regexes(text):
    assert list(find_validated_spans(text)) == brute_force.proven_spans(text)


@pytest.mark.parametrize("piece", ["a", "7", "1 ", "@a", "+1("])
def test_long_repetitive_input_avoids_catastrophic_backtracking(piece):
    text = piece * 300_000

    assert (
        not list(find_validated_spans(text)) and len(list(find_code_spans(text))) <= 1
    )


def detect_unproven_values(spark, texts, known_df=None, **options):
    rows = find_pii_spans(
        create_documents_df(spark, dict(enumerate(texts))), known_df, **options
    ).collect()
    return {
        (row.kind, texts[row.doc_id][row.start : row.end])
        for row in rows
        if not row.proven
    }


def test_bootstrapping_from_seeds_finds_new_values_and_patterns(spark):
    local_numbers = [f"555-01{n:02}" for n in range(20)]
    texts = [
        *(f"{make_word(n)} call me on +1 202 555 {n:04}" for n in range(150)),
        *(f"🙂 Call me on {number}\nFax: {number}" for number in local_numbers),
        "Fax: 555-0199",
        *(f"order {700_000 + n} has shipped" for n in range(600)),
        *["order +1 202 555 0001 has shipped"] * 700,
    ]

    first_pass_values = detect_unproven_values(spark, texts, iterations=1)
    final_values = detect_unproven_values(spark, texts)

    assert first_pass_values == {("phone", number) for number in local_numbers}
    assert final_values == first_pass_values | {("phone", "555-0199")}


def test_uninformative_context_word_is_not_learned_as_pattern(spark):
    texts = [
        f"{prefix} user{n}.{prefix}@example.org"
        for prefix in ("the", "and")
        for n in range(100)
    ]

    assert detect_unproven_values(spark, [*texts, "the 2024-01-31"]) == set()


def test_detects_custom_seeds_and_secrets_in_context_but_not_checksums(spark):
    rng = random.Random(13)
    keys, checksums = (
        [rng.randbytes(20).hex() for _ in range(size)] for size in (30, 5)
    )
    members = [f"M-{n:05}" for n in range(12)]
    texts = [
        *(f'token = "{key}"' for key in [*keys, "Zq81-kX99-p0"]),
        *(f"{make_word(n)} {checksum}" for n, checksum in enumerate(checksums)),
        *(f"member no. {member}" for member in members),
    ]
    known_df = spark.createDataFrame(
        [(m, "member") for m in members[1:]], "value string, kind string"
    )

    assert detect_unproven_values(spark, texts, known_df) == {
        *(("secret", key) for key in [*keys, "Zq81-kX99-p0"]),
        *(("member", member) for member in members),
    }


def test_high_confidence_pattern_matches_full_values_of_any_format_but_not_common_words(
    spark,
):
    # The phone numbers and handles are synthetic.
    values = ["020 7946 0958", "(202) 555-0143", "@ann_lee", "kx7", "zorblat"]
    texts = [
        *(f"call me on +1 202 555 {n:04}" for n in range(150)),
        *(f"é Call me on {value}, please" for value in [*values, "Monday"]),
        *(f"it rained on {make_word(n)} last Monday" for n in range(600)),
        "who is ZORBLAT?",
    ]

    assert detect_unproven_values(spark, texts) == {
        ("phone", value) for value in [*values, "ZORBLAT"]
    }


def test_known_values_of_any_format_are_masked_and_seed_patterns(spark):
    # The names are synthetic.
    names = ["Ann Lee", *(f"user_{letter}" for letter in "abcdefghijklmnopqrst")]
    texts = [
        *(f"signed by {name}" for name in [*names, "new_one"]),
        "ask ANN LEE, not Ann Leeds",
    ]
    known_df = spark.createDataFrame(
        [(name, "name") for name in names], "value string, kind string"
    )

    masked_df = mask_pii(
        create_documents_df(spark, dict(enumerate(texts))), known=known_df
    )

    assert_same_rows(
        masked_df, enumerate([*["signed by [NAME]"] * 22, "ask [NAME], not Ann Leeds"])
    )


def test_masks_overlapping_spans_once_and_updates_length_column(spark):
    texts = {
        1: "é ann@10.0.0.1, 4111-1111-1111-1111 or 4111-1111-1111-1112",
        2: "clean",
        3: None,
    }
    docs_df = create_documents_df(spark, texts).selectExpr("*", "-1L AS n_chars")

    masked_df = mask_pii(docs_df, length_column="n_chars")

    expected = "é [EMAIL], [CARD] or 4111-1111-1111-1112"
    assert_same_rows(
        masked_df, [(1, expected, len(expected)), (2, "clean", -1), (3, None, -1)]
    )
    assert masked_df.dtypes == docs_df.dtypes
