"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labeled text range in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


# All patterns run in linear time. The email pattern also matches non-addresses, only to skip them.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that validate, by start and then kind."""
    detectors = [
        ("email", _EMAIL_PATTERN, lambda candidate: "@" in candidate),
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card_number),
        (
            "phone",
            _PHONE_PATTERN,
            lambda candidate: 10 <= len(_extract_digits(candidate)) <= 15,
        ),
    ]
    spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors["@" not in text :]
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    reversed_digits = [int(digit) for digit in reversed(digits)]
    return sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    return 14 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)
