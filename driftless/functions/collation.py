"""Collation rules for string comparison.

A rule normalizes a string column so that plain equality on the result follows the collation.
The same rule therefore works in joins, groupings and comparisons.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TextRule = Callable[[Column], Column]

# A rule or Spark collation name, for all string columns or per column. None means exact match.
Collation = str | TextRule | Mapping[str, str | TextRule] | None

# Maps the language part of a database collation name to the ICU locale with the same alphabet.
LOCALES = {
    "Arabic": "ar",
    "Chinese_PRC": "zh",
    "Croatian": "hr",
    "Cyrillic_General": "ru",
    "Czech": "cs",
    "Danish_Norwegian": "da",
    "Finnish_Swedish": "sv",
    "French": "fr",
    "Greek": "el",
    "Hebrew": "he",
    "Hungarian": "hu",
    "Icelandic": "is",
    "Japanese": "ja",
    "Korean_Wansung": "ko",
    "Latin1_General": "UNICODE",
    "Modern_Spanish": "es",
    "Polish": "pl",
    "Romanian": "ro",
    "Turkish": "tr",
    "Ukrainian": "uk",
    "Vietnamese": "vi",
}

_COLLATION_NAME = re.compile(
    r"(?:SQL_)?(?P<language>[A-Za-z0-9_]+?)(?:_\d+|_CP\d+)?"
    r"_(?:(?P<binary>BIN2?)|(?P<case>C[IS])_(?P<accent>A[IS])(?P<kana>_KS)?(?P<width>_WS)?)"
    r"(?:_SC)?(?:_UTF8)?"
)


def _characters(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


def _width_variants() -> tuple[str, str]:
    """Return the Unicode fullwidth and halfwidth characters and their standard equivalents."""
    forms = {
        c: unicodedata.decomposition(c)
        for c in chr(0x3000) + _characters(0xFF00, 0xFFEF)
    }
    to_standard = {
        c: chr(int(form.split()[1], 16)) for c, form in forms.items() if form
    }
    return "".join(to_standard), "".join(to_standard.values())


# Translation tables of (variant characters, standard characters), aligned by position.
_WIDTH_VARIANTS = _width_variants()
_KANA_VARIANTS = (_characters(0x30A1, 0x30F6), _characters(0x3041, 0x3096))


def ignore_case_and_padding(text: Column) -> Column:
    """Lowercase and trim trailing spaces to match a case-insensitive database collation."""
    return F.lower(F.rtrim(text))


def database_collation(name: str) -> TextRule:
    """Build the rule for a database collation such as ``Finnish_Swedish_CI_AS`` or ``Greek_BIN2``.

    Trailing spaces are always ignored. Language, case sensitivity (``CS``) and accent sensitivity
    (``AS``) map to an ICU collation. ICU ties width and kana sensitivity to case sensitivity,
    whereas databases configure them independently (``WS``, ``KS``), so width and kana variants
    are normalized first and compared separately using position masks.
    """
    parts = _COLLATION_NAME.fullmatch(name)
    if parts is None or parts["language"] not in LOCALES:
        raise ValueError(
            f"Unknown collation {name}; known languages: {', '.join(LOCALES)}"
        )
    if parts["binary"]:
        return F.rtrim
    icu_name = f"{LOCALES[parts['language']]}_{parts['case']}_{parts['accent']}_RTRIM"
    variants = {"width": _WIDTH_VARIANTS, "kana": _KANA_VARIANTS}

    def normalize(text: Column) -> Column:
        normalized, masks = text, []
        for flag, (variant_chars, standard_chars) in variants.items():
            if parts[flag]:
                masks.append(_position_mask(normalized, variant_chars).alias(flag))
            normalized = F.translate(normalized, variant_chars, standard_chars)
        normalized = F.collate(normalized, icu_name)
        if not masks:
            return normalized
        return F.when(text.isNotNull(), F.struct(normalized.alias("letters"), *masks))

    return normalize


def _position_mask(text: Column, characters: str) -> Column:
    """Build a mask with an ``x`` at each position where ``text`` has one of ``characters``.

    Accents and voicing marks are stripped first, since they may be precomposed or separate
    code points.
    """
    without_marks = F.regexp_replace(text, r"[\p{M}\uFF9E\uFF9F]", "")
    matches_only = F.regexp_replace(without_marks, f"[^{characters}]", " ")
    return F.rtrim(F.regexp_replace(matches_only, "[^ ]", "x"))


def resolve_text_rule(collation: Collation, column_name: str) -> TextRule | None:
    """Return the rule that ``collation`` defines for a column, or None for exact comparison."""
    rule = collation.get(column_name) if isinstance(collation, Mapping) else collation
    if isinstance(rule, str):
        return lambda text: F.collate(text, rule)
    return rule
