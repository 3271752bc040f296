"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret")

# A match that fails at the start of a character run fails at every later position in it. (*SKIP) avoids those
# retries, which would take quadratic time on a very long run.
_EMAIL = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text range from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_valid_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation. Different kinds may overlap."""
    has_digit = any(digit in text for digit in "0123456789")
    detectors = (
        ("email", "@" in text, _EMAIL, bool),
        ("ip", has_digit, _IP, _is_valid_ipv4),
        ("card", has_digit, _CARD, is_card_number),
        (
            "phone",
            has_digit,
            _PHONE,
            lambda number: 10 <= len(_extract_digits(number)) <= 15,
        ),
    )
    return sort_spans(
        Span(kind, *match.span())
        for kind, may_match, pattern, is_valid in detectors
        if may_match
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
