"""Detect high-confidence PII using regexes with checksum or range validation."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII entity's type and code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# The lookbehinds don't change what matches. They avoid retrying at every character of a long run.
_PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9]++)+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}

PATTERN_ENTITY_TYPES = tuple(_PATTERNS)
# Every pattern requires one of these characters, and none matches a newline.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield leftmost non-overlapping matches per entity type, dropping any that fail validation."""
    for entity_type, (pattern, is_valid) in _PATTERNS.items():
        if entity_type != "email" or "@" in text:
            matches = regex.finditer(pattern, text)
            yield from (
                Span(entity_type, *match.span())
                for match in matches
                if is_valid(match[0])
            )
