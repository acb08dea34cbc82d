"""PII regexes: strict rules that bypass the model, and loose patterns that generate candidates.

All patterns run in time linear in the text length, regardless of its content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``."""

    kind: str
    start: int
    end: int


_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"

# Loose patterns, each with a prefilter that the text must match first. Matches may overlap.
CANDIDATE_PATTERNS = [
    (kind, re.compile(prefilter, re.IGNORECASE), re.compile(pattern, re.IGNORECASE))
    for kind, prefilter, pattern in [
        (
            "email",
            r"@|[\[({]at[\])}]|dot[ \])}]",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}",
        ),
        ("ip", r"\d", rf"(?<!\d)\d{{1,3}}(?:{_DOT}\d{{1,3}}){{3}}(?!\d)"),
        (
            "ip",
            r":[0-9a-f:]",
            r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
        ),
        ("card", r"\d{4}", r"(?<!\d)\d{13,19}(?!\d)"),
        (
            "card",
            r"\d{4}",
            r"(?<!\d)\d{4}([ ._/-]{1,3})(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
        ),
        ("phone", r"\d\d", r"(?<![\w+])\+?\(?\d[\d ()./-]{5,22}\d(?!\w)"),
        (
            "phone",
            r"\d{4}",
            r"(?<![\w(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        ),
        ("ssn", r"\d{4}", r"(?<!\w)\d{3}([ -]?)\d{2}\1\d{4}(?!\w)"),
        (
            "iban",
            r"\d\d",
            r"(?<!\w)(?-i:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
        ),
        (
            "secret",
            r"\d",
            r"(?<![\w+/-])(?=[a-z_+/-]*+\d)[a-z0-9_+/-]{16,}+={0,2}(?![\w+/-])",
        ),
        ("secret", r"[=:]", r"""[=:] ?["']?(?P<value>[^\s"',;]{8,}+)"""),
    ]
]

# Texts that do not match this skip PII detection. Evaluated by Arrow, so it uses RE2 syntax.
PREFILTER_PATTERN = r"(?i)[0-9@=:]|[\[({]at[\])}]|dot[ \])}]"


def certain_spans(text: str) -> list[Span]:
    """Find well-formed email and IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. Those that fail validation are dropped.
    """
    spans = [Span("email", *bounds) for bounds in _emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, has_octets),
        ("card", _CARD, is_card_number),
        ("phone", _PHONE, lambda value: 9 <= len(extract_digits(value)) <= 15),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def proposed_spans(text: str) -> list[Span]:
    """Return all candidate PII spans, sorted and deduplicated."""
    return sorted(
        {
            Span(kind, *match.span(match.lastgroup or 0))
            for kind, prefilter, pattern in CANDIDATE_PATTERNS
            if prefilter.search(text)
            for match in pattern.finditer(text)
        }
    )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a value."""
    return _NON_DIGIT.sub("", value)


def has_octets(value: str) -> bool:
    """Return whether a value contains exactly four numbers, each a valid IPv4 octet (0-255)."""
    parts = [part.lstrip("0") for part in _NON_DIGIT.split(value) if part]
    return len(parts) == 4 and all(
        len(part) <= 3 and int(part or 0) <= 255 for part in parts
    )


def is_card_number(value: str) -> bool:
    """Return whether a value has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    chars = [c for c in value if c.isascii() and c.isalnum()]
    return int("0" + "".join(str(int(c, 36)) for c in chars[4:] + chars[:4])) % 97


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address.

    Matching the domain first and the local part backwards avoids quadratic time on long words.
    """
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, prev_end, domain.start()):
            yield local_part.start(), domain.end()
            prev_end = domain.end()
