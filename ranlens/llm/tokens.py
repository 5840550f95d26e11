"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most tokenizers never merge tokens across the whitespace before a word. For those, texts are split
at word boundaries and each worker tokenises only the words missing from its cache, which is about
ten times faster and gives the same ids. Other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ranlens.llm.arrays import segments_to_binary_array, to_bytes_and_offsets
from ranlens.llm.word_memory import WordCache
from ranlens.llm.words import is_whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger batches contain more duplicate words, which only need to be encoded once.
ENCODING_BYTES = 2 << 20

# Maximum number of words cached per worker (about 60 MB).
WORD_CACHE_SIZE = 1_000_000

_BOUNDARY_MARKER = " ~"
_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's 2024:  \"naïve\" costs $1,000.\n\n\tNew,   lines.Or,not.\r\nend_of 's  a ́b ; \n"


def resolve_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer broadcast to the executors. Its file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending the end id to each text."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Wraps a tokenizer to encode texts without added special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer, remembered_words: int = WORD_CACHE_SIZE):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory = WordCache(remembered_words)
        self._marker = self._each([_BOUNDARY_MARKER])[0]
        expected_ids = self._each([_PROBE_TEXT])[0]
        self._word_by_word = np.array_equal(
            self._by_words(pa.array([_PROBE_TEXT]))[0], expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        return (
            self._by_words(texts)
            if self._word_by_word
            else self._each(texts.to_pylist())
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = segments_to_binary_array(data, word_offsets).dictionary_encode()
        cached_ids = self._memory.recall(words.dictionary)
        new_ids = self._learn(words.dictionary.filter(cached_ids.is_null()))
        packed_ids = pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)
        ids, offsets = to_bytes_and_offsets(packed_ids.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, add them to the cache and return their packed token ids."""
        strings = _to_object_array(words.cast(pa.large_string()))
        is_batchable = np.fromiter(
            map(_is_context_independent, strings), bool, len(strings)
        )
        chunks = [
            self._in_company(strings[is_batchable].tolist()),
            self._alone(strings[~is_batchable].tolist()),
        ]
        indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                is_batchable.sum() + np.cumsum(~is_batchable),
            )
            - 1
        )
        packed_ids = pa.concat_arrays(chunks).take(indices)
        self._memory.note(words, packed_ids)
        return packed_ids

    def _in_company(self, words: list[str]) -> pa.Array:
        """Encode words in marker-delimited batches, or individually on a marker count mismatch."""
        if len(self._marker) != 1:
            return self._alone(words)
        ids, _ = self._each(
            [
                _BOUNDARY_MARKER.join((*batch, ""))
                for batch in batched(words, _WORDS_PER_CALL)
            ]
        )
        marker_indices = np.flatnonzero(ids == self._marker[0])
        if len(marker_indices) != len(words):
            return self._alone(words)
        return segments_to_binary_array(
            np.delete(ids, marker_indices),
            np.append(0, marker_indices - np.arange(len(words))),
        )

    def _alone(self, words: list[str]) -> pa.Array:
        return segments_to_binary_array(*self._each(words))

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, np.cumsum([0, *map(len, encodings)])


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the encoder cached in this worker process, which Spark reuses across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets to split at: text boundaries, ASCII whitespace known to follow
    non-whitespace, and commas or full stops that follow a lowercase ASCII letter.
    """
    is_space = is_whitespace(data)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    two_back = data.take(space_starts - 2, mode="clip")
    three_back = data.take(space_starts - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    after_letter = data[:-1] - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = after_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[
        space_starts[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_context_independent(word: str) -> bool:
    """Return whether a word encodes to the same ids between boundary markers as in isolation."""
    return word[0] in " \n" and not word[-1].isspace() and _BOUNDARY_MARKER not in word


def _to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_pandas(deduplicate_objects=False).to_numpy(object)
