"""Feature extraction for candidate PII spans, based on their format and surrounding context."""

from __future__ import annotations

import math
import re
from collections import Counter
from ipaddress import IPv6Address
from itertools import pairwise

from driftless.llm.pii.candidates import (
    KINDS,
    Span,
    extract_digits,
    has_octets,
    iban_remainder,
    is_card_number,
)

CONTEXT_CHARS = 48

# Context keywords that indicate each PII kind, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": "email mail contact write courriel correo kontakt".split(),
    "ip": "ip host server client address adresse dirección".split(),
    "card": "card visa mastercard amex credit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile fax telefon handy téléphone tél teléfono móvil".split(),
    "ssn": "ssn social security taxpayer".split(),
    "iban": "iban account bank konto compte cuenta".split(),
    "secret": "token secret password passwd key apikey bearer passwort clave contraseña".split(),
}

# Context keywords that indicate a number or code is not PII.
NON_PII_KEYWORDS = (
    "version release build section order invoice serial isbn part total date time population "
    "commit checksum sha hash id file name url title seite chapitre número"
).split()

SEPARATORS = " .-/:(+_@["

_WORD = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"\d+")
_DATE = re.compile(
    r"(?<!\d)(?:(?:19|20)\d\d([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2(?:19|20)\d\d)(?!\d)"
)
_SSN = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")
_KEY_PREFIX = re.compile(r"AKIA|AIza|gh[pos]_|[sp]k[-_]|xox[bp]-")
_TOP_LEVEL_DOMAIN = re.compile(
    r"\W(?:[a-z]{2}|com|org|net|edu|gov|info)$", re.IGNORECASE
)


def extract_features(text: str, span: Span) -> list[float]:
    """Return the fixed-length feature vector for a span."""
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    value = text[span.start : span.end]
    return list(
        map(
            float,
            kind_one_hot
            + _format_features(span.kind, value)
            + _context_features(span.kind, before, after),
        )
    )


def _format_features(kind: str, value: str) -> list[float]:
    char_classes = list(map(_character_class, value))
    digit_run_lengths = [len(number) for number in _NUMBER.findall(value)] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        _passes_validation(kind, value),
        bool(_DATE.search(value)),
        len(value),
        sum(digit_run_lengths),
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        min(digit_run_lengths),
        max(digit_run_lengths),
        int(extract_digits(value)[:1] or -1),
        -sum(freq * math.log2(freq) for freq in char_frequencies),
        sum(first != second for first, second in pairwise(char_classes)) / len(value),
        *(char_classes.count(class_id) / len(value) for class_id in (1, 2, 3)),
        *map(value.count, SEPARATORS),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    reversed_words = _WORD.findall(before.lower())[::-1]

    def keyword_distance(keywords: list[str]) -> int:
        return next(
            (i for i, word in enumerate(reversed_words) if word in keywords),
            CONTEXT_CHARS,
        )

    adjacent_chars = before[-2:].rjust(2) + after[:2].ljust(2)
    return [
        keyword_distance(PII_KEYWORDS[kind]),
        keyword_distance(NON_PII_KEYWORDS),
        *map(_character_class, adjacent_chars),
    ]


def _character_class(character: str) -> int:
    """Return 0 for whitespace, 1 for digits, 2 and 3 for lower/uppercase, 4 for ``.-/_``, else 5."""
    if character.isalpha():
        return 3 if character.isupper() else 2
    if character.isdigit():
        return 1
    return 0 if character.isspace() else 4 if character in ".-/_" else 5


def _passes_validation(kind: str, value: str) -> bool:
    """Return whether a value passes the strictest format check available for its kind."""
    match kind:
        case "email":
            return bool(_TOP_LEVEL_DOMAIN.search(value))
        case "ip":
            return _is_ipv6(value) if ":" in value else has_octets(value)
        case "card":
            return is_card_number(value)
        case "phone":
            return 9 <= len(extract_digits(value)) <= 15
        case "ssn":
            return bool(_SSN.fullmatch(extract_digits(value)))
        case "iban":
            return iban_remainder(value) == 1
    return bool(_KEY_PREFIX.match(value))


def _is_ipv6(value: str) -> bool:
    try:
        IPv6Address(value)
    except ValueError:
        return False
    return True
