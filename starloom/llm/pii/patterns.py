"""Regex-based detection of fixed-format PII."""

from __future__ import annotations

import re
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span given by code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# A match that fails at the start of a character run fails anywhere in it, so (*SKIP) skips it to keep the search linear.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)


def find_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding those that fail validation."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if _is_plausible(kind, match[0])
    ]


def _is_plausible(kind: str, matched_text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in matched_text.split(".")
        )
    digits = re.sub("[^0-9]", "", matched_text)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 13 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
