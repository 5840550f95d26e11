"""Synthetic test documents. All names, addresses and numbers are fictitious."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Edge cases for word tokenization, including deliberately corrupted text.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and TRAILING blanks  ",
    "no break spaces\u0085here 　 and  \n there\x1c\x1f too",
    "É combining é ́alone 日本語のテキスト 🙂🙂 ΣΟΦΟΣ İstanbul",
    "nul\x00byte \x00 ~ ~~ it's  we'll <|endoftext|> 's",
    "x" * 70_000,
    "again " * 5_000,
)

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "score",
    "kept",
    "component_id",
    "count",
    "row",
    "rank",
    "spans",
    "start",
    "end",
    "length",
    "ids",
    "toxic",
    "digest",
    "family",
    "key",
    "shard",
    "kind",
    "item_id",
    "new",
    "offset",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 3000
) -> list[str]:
    """Generate synthetic words with a Zipf-like distribution, as in natural language."""
    return [make_word(int(vocab_size ** rng.random())) for _ in range(num_words)]


def make_word(word_id: int) -> str:
    return "".join("bdfgklmnpr"[int(d)] + "aeiou"[int(d) % 5] for d in str(word_id))


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Copy ``words`` and apply ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_removed] = [
            make_word(rng.randrange(10**6, 10**7))
        ] * num_added
    return words


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign random IDs to the texts, including negative and very large values."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-len(texts), 4 * len(texts)), len(texts))
    return {
        doc_id << 40 if doc_id % 7 == 0 else doc_id: text
        for doc_id, text in zip(ids, texts)
    }


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return create_df(spark, texts.items(), "doc_id bigint, text string").repartition(3)


def create_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame, adding duplicates, null texts and IDs, and clashing columns."""
    rows = list(texts.items())
    rows += [*rows[::3], *((doc_id, None) for doc_id in list(texts)[::4])]
    rows += [(None, text) for text in list(texts.values())[::5]]
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    columns |= {name: pa.array(["mine"] * len(rows)) for name in CLASHING_COLUMNS}
    return spark.createDataFrame(pa.table(columns)).repartition(3)
