"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from tokenizers import Tokenizer

from ranlens.llm.tokens import resolve_tokenizer_file
from tests.llm.corpora import words_of

Texts = Mapping[int, str | None]


def tokenize_texts(texts: Texts, tokenizer: str, eos_id: int) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(resolve_tokenizer_file(tokenizer)).encode_batch
    encodings = encode(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, eos_id] for doc_id, encoding in zip(texts, encodings)
    }


def compute_checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def compute_near_duplicate_rows(texts: Texts, shingle_size: int) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        return bool(a) and 5 * (overlap := len(a & b)) >= 4 * (
            len(a) + len(b) - overlap
        )

    shingles = {
        doc_id: build_shingles(words_of(text, lower=True))
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    component_ids = smallest_reachable(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def remove_duplicate_substrings(texts: Texts, window_size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = words_of(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def compute_unigram_scores(texts: Texts, train_ids: Iterable[int]) -> list[tuple]:
    tokens = {
        doc_id: [*words_of(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    ]


def compute_suffix_tree_gains(
    texts: Texts, train_ids: Sequence[int]
) -> dict[int, float]:
    tokens = {
        doc_id: [*words_of(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    root_probs = {
        token: (n + 0.1) / smoothed_total
        for token, n in counts.items()
        if n >= 5 or token is None
    }
    root_probs[" "] = 1 - sum(root_probs.values())

    def iter_transitions(doc_id: int) -> Iterable[tuple]:
        symbols = [
            None,
            *(token if token in root_probs else " " for token in tokens[doc_id]),
        ]
        for end in range(1, len(symbols)):
            yield from (
                (tuple(symbols[start:end]), symbols[end])
                for start in range(max(0, end - 4), end)
            )

    transition_counts = defaultdict(Counter)
    for context, symbol in (
        transition for doc_id in train_ids for transition in iter_transitions(doc_id)
    ):
        transition_counts[context][symbol] += 1
    probs_by_context = {(): root_probs}
    ratios = {}
    backoff_weights = {}
    retained_contexts = set()
    for context in sorted(transition_counts, key=len):
        context_count, parent_probs = (
            transition_counts[context].total(),
            probs_by_context[context[1:]],
        )
        frequent = {
            symbol: n for symbol, n in transition_counts[context].items() if n >= 5
        }
        discount_mass = 0.75 * len(frequent) / context_count
        probs = {
            s: (n - 0.75) / context_count + discount_mass * parent_probs[s]
            for s, n in frequent.items()
        }
        residual_mass = max(1 - sum(parent_probs[s] for s in frequent), 1e-12)
        backoff = backoff_weights[context] = (
            discount_mass + (1 - sum(frequent.values()) / context_count) / residual_mass
        )
        probs_by_context[context], ratios[context] = probs, {
            s: probs[s] / parent_probs[s] for s in probs
        }
        kl_nats = sum(
            probs[s] * math.log(ratio) for s, ratio in ratios[context].items()
        )
        if context_count * (
            kl_nats + backoff * residual_mass * math.log(backoff)
        ) > 2 * len(frequent):
            retained_contexts.update(context[start:] for start in range(len(context)))
    return {
        doc_id: sum(
            math.log10(ratios[context].get(symbol, backoff_weights[context]))
            for context, symbol in iter_transitions(doc_id)
            if context in retained_contexts
        )
        for doc_id in texts
    }


def closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def proven_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
