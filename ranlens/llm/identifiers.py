"""Detect identifiers and their surrounding context in a text. Every scan runs in linear time."""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

# Kinds that can be validated by format alone, in priority order for matches at the same position.
VALIDATED_KINDS = ("email", "ip", "card", "phone")

# A phrase token is a word or any other single non-whitespace character.
TOKEN_PATTERN = re.compile(r"\w+|\S")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CODE_SEPARATORS = "._/+-"
_CODE_CHARACTERS = string.ascii_letters + string.digits + _CODE_SEPARATORS
_CODE_FROM_DIGIT_PATTERN = re.compile(r"[0-9][A-Za-z0-9._/+-]*")
_DIGIT_GROUPS_PATTERN = re.compile(
    r"[+(0-9](?<!\w.)(?:(?<=\()\+?[0-9]++\)|(?<!\()[0-9]*+(?<=[0-9])(?!\w))"
    r"(?:[ \xa0./-]?(?:\([0-9]++\)|[0-9]++(?!\w)))++"
)
_WORD_PATTERN = re.compile(r"\w++(?:[./+-]\w++)*+")
_GENERATED_KEY_PATTERN = re.compile(r"(?=.*[a-f])[0-9a-f]{32,}")

_CONTEXT_CHARACTERS = 80
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)


def find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each email address, IP address, card number and phone number.

    Each kind is matched independently, leftmost first; matches failing validation are not retried.
    """
    scan_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        scan_start = domain.start()
        if start < domain.start():
            scan_start = domain.end()
            yield "email", start, domain.end()
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_code_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of candidate identifiers: 6+ letters, digits or separators, with 3+ digits."""
    scan_start = 0
    for match in _CODE_FROM_DIGIT_PATTERN.finditer(text):
        raw_code = text[
            scan_start
            + len(
                text[scan_start : match.start()].rstrip(_CODE_CHARACTERS)
            ) : match.end()
        ]
        scan_start = match.end()
        code = raw_code.strip(_CODE_SEPARATORS)
        if len(code) >= 6 and len(_extract_digits(code)) >= 3:
            start = match.end() - len(raw_code.lstrip(_CODE_SEPARATORS))
            yield start, start + len(code)


def find_number_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of numbers whose digit groups are separated by spaces or parentheses."""
    for match in _DIGIT_GROUPS_PATTERN.finditer(text):
        if match[0].strip(_CODE_CHARACTERS):
            yield match.span()


def find_adjacent_words(
    text: str, spans: Iterable[tuple[int, int]]
) -> set[tuple[int, int]]:
    """Return the word spans next to each span, with and without any leading ``@`` or ``#``."""
    words = list(_WORD_PATTERN.finditer(text))
    adjacent = set()
    for start, end in spans:
        prev_idx = bisect_right(words, start, key=re.Match.end) - 1
        next_idx = bisect_left(words, end, key=re.Match.start)
        adjacent.update(
            words[i].span() for i in (prev_idx, next_idx) if 0 <= i < len(words)
        )
    return adjacent | {
        (start - 1, end) for start, end in adjacent if start and text[start - 1] in "@#"
    }


def normalize_digits(text: str) -> str:
    """Replace every ASCII digit with zero."""
    return text.encode().translate(_DIGITS_TO_ZERO).decode()


def looks_like_generated_key(code: str) -> bool:
    """Return whether a code looks like a random hex key. Not conclusive, as checksums match too."""
    return bool(_GENERATED_KEY_PATTERN.fullmatch(code))


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return patterns of up to three tokens around a span on its line, such as ``call me on _``.

    A pattern must contain a word, since punctuation alone is a weak signal.
    """
    line_before = text[max(0, start - _CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
    line_after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    before, after = (
        normalize_digits(" ".join(TOKEN_PATTERN.findall(part))).lower().split()
        for part in (line_before, line_after)
    )
    phrases = (
        [*before[len(before) - left :], "_", *after[:right]]
        for left, right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    )
    return [
        " ".join(phrase)
        for phrase in phrases
        if any(token[0].isalpha() for token in phrase)
    ]


def longer_side(pattern: str) -> str:
    """Return the longer of a pattern's left and right context, which adjoins every matched span."""
    if pattern.endswith(" _") and not pattern.startswith("_ "):
        return pattern.removesuffix(" _")
    return max(f" {pattern} ".split(" _ "), key=len).strip()


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15
