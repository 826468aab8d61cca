"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, and
its substrings are not retried. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return all matches sorted by start, then ``PII_KINDS`` order. Different kinds may overlap."""
    if not any(character in text for character in "@0123456789"):
        return []
    spans = [
        *_find_emails(text),
        *(
            Span("ip", *m.span())
            for m in _IP_PATTERN.finditer(text)
            if _has_valid_octets(m[0])
        ),
        *(
            Span("card", *m.span())
            for m in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(m[0]))
        ),
        *(
            Span("phone", *m.span())
            for m in _PHONE_PATTERN.finditer(text)
            if 9 < len(_extract_digits(m[0])) < 16
        ),
    ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from each ``@``; trying every word as a local part is quadratic."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(digits: list[int]) -> bool:
    """Return whether the digits have a valid card number length and pass the Luhn checksum."""
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled_sum) % 10 == 0
