"""Case-insensitive, token-based matching of a phrase table against full texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ranlens.llm.arrays import GOLDEN_RATIO_64, mix64
from ranlens.llm.identifiers import TOKEN_PATTERN
from ranlens.llm.sieve import BloomFilter
from ranlens.llm.tasks import Columns
from ranlens.llm.words import split_words

PHRASE_KEY_SCHEMA = "key long, opening long, width long"

# Phrases with more tokens than this are checked only at positions where their prefix matches.
_PREFIX_TOKENS = 2

# Every token is probed, so size the Bloom filter for this many keys per phrase.
_BLOOM_FILTER_HEADROOM = 64

_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def compute_phrase_keys(phrases: Sequence[str]) -> Columns:
    """Return each phrase's hash (``key``), prefix hash (``opening``) and ``width`` in tokens."""
    tokens = _HashedTokens(phrases)
    starts = tokens.bounds[:-1]
    widths = np.diff(tokens.bounds)
    prefix_keys = ~tokens.keys(starts, widths.clip(max=_PREFIX_TOKENS))
    return {"key": tokens.keys(starts, widths), "opening": prefix_keys, "width": widths}


class PhraseFinder:
    """Finds all phrases in a :func:`compute_phrase_keys` table, with a few false positives."""

    def __init__(self, phrases: DataFrame):
        counts_by_width = dict(
            phrases.filter("width > 0").groupBy("width").count().collect()
        )
        keys = phrases.selectExpr("explode(array(key, opening)) AS key")
        self.widths = sorted(counts_by_width)
        self._sieve = BloomFilter(
            keys, _BLOOM_FILTER_HEADROOM * sum(counts_by_width.values())
        )

    def spans(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield the index of each matching text with its (start, end) spans in code points."""
        tokens = _HashedTokens(texts)
        spans_by_row = defaultdict(list)
        positions = np.arange(tokens.bounds[-1])
        prefix_starts = positions[positions + _PREFIX_TOKENS <= len(positions)]
        prefix_starts = prefix_starts[
            self._sieve.passes(~tokens.keys(prefix_starts, _PREFIX_TOKENS))
        ]
        for width in self.widths:
            starts = positions if width <= _PREFIX_TOKENS else prefix_starts
            starts = starts[starts + width <= len(positions)]
            starts = starts[self._sieve.passes(tokens.keys(starts, width))]
            rows = np.searchsorted(tokens.bounds, starts, "right") - 1
            within_text = starts + width <= tokens.bounds[rows + 1]
            local_starts = starts - tokens.bounds[rows]
            for row, first in zip(
                rows[within_text].tolist(), local_starts[within_text].tolist()
            ):
                spans_by_row[row].append((first, first + width - 1))
        for row, token_spans in spans_by_row.items():
            matches = list(TOKEN_PATTERN.finditer(texts[row]))
            yield row, [
                (matches[first].start(), matches[last].end())
                for first, last in token_spans
            ]


class _HashedTokens:
    """Concatenated tokens of a batch of texts, with a rolling hash for O(1) n-gram hashing."""

    def __init__(self, texts: Sequence[str]):
        normalized = [" ".join(TOKEN_PATTERN.findall(text)).lower() for text in texts]
        words = split_words(pa.array(normalized, pa.large_string()))
        hashes, self.bounds = words.hashes(), words.bounds
        powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        self._inverses = np.cumprod(np.full(len(hashes) + 1, _HASH_BASE_INVERSE))

    def keys(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + widths] - self._sums[starts]
        return mix64(sums * self._inverses[starts]).view(np.int64)
