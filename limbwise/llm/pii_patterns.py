"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII entity's kind and its code point offsets in the text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# The leading assertions do not affect the matches. They keep the search linear on long runs of
# letters or digits by preventing a new match attempt at every character.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = "0123456789"


def pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and drop those that fail validation.

    Spans of different kinds may overlap. Results are ordered by kind, then by start offset.
    """
    detectors = [("email", _EMAIL, bool)] if "@" in text else []
    if any(digit in text for digit in _DIGITS):
        detectors += [
            ("ip", _IP, _is_ip),
            ("card", _CARD, is_card),
            ("phone", _PHONE, _is_phone),
        ]
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def is_card(candidate: str) -> bool:
    """Return whether ``candidate`` has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(candidate)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(candidate: str) -> bool:
    return 8 <= len(_extract_digits(candidate)) <= 15


def _extract_digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char in _DIGITS]
