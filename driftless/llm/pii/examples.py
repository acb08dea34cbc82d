"""Synthetic training data for an unlabelled corpus: random values inserted into its passages.

All values are fake. In a template, ``#`` stands for a digit, ``%`` for a digit above 1, ``^`` for
an uppercase letter, ``~`` for a hexadecimal digit, ``*`` for any letter or digit, ``&`` for a name
and ``<`` for a number below 256; ``{a|b}`` picks one alternative at random.
"""

from __future__ import annotations

import re
import string
from itertools import count, cycle, filterfalse, islice
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.frames import create_local_df
from driftless.functions.names import column
from driftless.llm.pii.candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    iban_remainder,
    is_card_number,
)
from driftless.llm.pii.features import CONTEXT_CHARS, PII_KEYWORDS, NON_PII_KEYWORDS
from driftless.llm.tasks import bounded_sample
from driftless.workspace import CountedRows

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

PII_TEMPLATES = {
    "email": [
        "&{|.&|_&|##|.##}@{|mail.|mail#.}&.{com|org|net|de|fr|es|co.uk}",
        "&{|.&|##}{ [at] |[at]| (at) |(at)| @ }&{.| [dot] |[dot]| (dot) }{com|org|net|de|fr}",
        "&{|.&|##} {at|AT} & {dot|DOT} {com|org|net|edu}",
    ],
    "ip": [
        "<.<.<.<",
        "<[.]<[.]<[.]<",
        "<.<.<[.]<",
        "2~~~:~~~:~~~~:~:~~~~:~~:~~~~:~~~~",
        "{2001:db8|fe80|2~~~:~~~~}::{~|~~~~|~~~:~~~~}",
    ],
    "card": [
        *(
            "{4|5|6}###" + f"{separator}####" * 3
            for separator in ("", " ", "-", ".", "/", "_", " - ")
        ),
        *(
            f"3{{4|7}}##{separator}######{separator}#####"
            for separator in ("", " ", "-")
        ),
    ],
    "phone": [
        "{+1 |+1 |1 |}(###) ###-####",
        "{|1-}%##-%##-####",
        "%##.%##.####",
        "%## %## ####",
        "+%# {##|###} {#######|#### ####|### ###}",
        "+%##########",
        "0%#{|#}{ |/|-}#######{|#}",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
    ],
    "ssn": ["{1|2|3|4|5}##-%#-%###", "{1|2|3|4|5}## %# %###"],
    "iban": [
        "DE## #### #### #### #### ##",
        "{DE|ES##}####################",
        "GB## ^^^^ #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "NL##^^^^##########",
    ],
    "secret": ["AKIA^^#^^^^#^^^^^^#^", "{ghp_|sk-|sk_live_|xoxb-}#" + "*" * 31],
}

# Labelled as PII only when preceded by a PII keyword; otherwise these are hard negatives.
AMBIGUOUS_TEMPLATES = {
    "card": ["{4|5}###############", "{4|5}### #### #### ####"],
    "phone": ["%#########", "%##-####", "%## ### ###"],
    "ssn": ["%##%#%###"],
    "secret": [
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "#" + "*" * 23,
        "*" * 20 + "#" + "*" * 22 + "=",
        "&&##{!|?|}",
    ],
}

HARD_NEGATIVE_TEMPLATES = [
    "{19|20}##-0%-{1|2}#{| 1#:3#| 1#:3#:0#}",
    "{1|2}#{.0%.|/0%/}{19|20}##",
    "{19##-20##|19## - 19##|(19##-20##)|19## 19## 20##}",
    "{1#:4#:2#|#:0#:3#|~~:~~:~~:~~:~~:~~}",
    "%{ ### ###|.###.###|#.###.###.###|######.##|.########|#.######}",
    "{#|##|###} {#|##|###} {#|##|###} {##|###}{| #| ## ###}",
    "{3|4|9}##.<.{<|7##}.<",
    "#.#.#.#.##.#",
    "97{8|9}{-#-###-#####-#|##########}",
    "{######|#######|###########|############|################}#",
    "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
    "^^##{^^######|############| ^^^^ ^^^^}",
    "&{_|-|/}&{_|-|/}&{_v#|-20##|/###}",
    "{https://|http://www.}&.com/&{|/####}",
    "&{: | = |=}&&",
    "& at &.{&|com}",
    "& at & dot &",
    "&{@|@v| @ }{#.#.##|%#.##|2x.png}",
    *(template for templates in AMBIGUOUS_TEMPLATES.values() for template in templates),
]

# Looks like an IPv4 address, so it is only a negative when preceded by a non-PII keyword.
VERSION_TEMPLATE = "{#|1#}.#.{#|1#}.{#|##}"

# Delimiter pairs: the text between a keyword and its value, and the text after the value.
VALUE_DELIMITERS = [
    (" ", ""),
    (": ", ""),
    (" is ", ""),
    (" no. ", ""),
    ("=", ""),
    (' = "', '"'),
    (": '", "'"),
]
VALUE_SUFFIXES = ["", "", "", "", ".", ",", ")", "!!", "\n", " 12/29", " 7"]

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "^": string.ascii_uppercase,
    "~": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
    "<": [str(number) for number in range(256)],
}


def planted_examples(
    docs: DataFrame, size: int = 8000, *, text_col: str = "text", seed: int = 0
) -> DataFrame:
    """Generate ``size`` short texts with labelled PII spans, in the schema ``EXAMPLE_SCHEMA``.

    About half contain a PII value and the rest a hard negative. The surrounding text comes from at
    most ``size`` documents, sampled by hash. If none is usable, values get no surrounding text.
    """
    text = F.make_valid_utf8(column(text_col))
    excerpt = F.substring(text, (F.length(text) / 2).cast("int"), 2 * CONTEXT_CHARS)
    passages = CountedRows(docs.select(excerpt.alias("passage")), docs.count())
    sampled_rows = bounded_sample(passages, size).collect()
    clean_passages = {
        passage
        for (passage,) in sampled_rows
        if passage and not re.search(PREFILTER_PATTERN, passage)
    }
    rng = Random(seed)
    rows = [
        _generate_example(passage, rng)
        for passage in islice(cycle([*sorted(clean_passages), ""]), size)
    ]
    return create_local_df(docs.sparkSession, rows, EXAMPLE_SCHEMA)


def _generate_example(passage: str, rng: Random) -> dict:
    kind, value, keyword = (
        _generate_pii_value(rng) if rng.random() < 0.5 else _generate_hard_negative(rng)
    )
    opening, closing = rng.choice(VALUE_DELIMITERS) if keyword else ("", "")
    words = passage.split()
    insert_at = rng.randint(0, len(words))
    before = " ".join(
        [
            *words[:insert_at],
            rng.choice([keyword, keyword.title(), keyword.upper()]) + opening,
        ]
    )
    after = " ".join([closing + rng.choice(VALUE_SUFFIXES), *words[insert_at:]])
    spans = (
        [Span(kind, len(before), len(before) + len(value))._asdict()] if kind else []
    )
    return {"text": before + value + after, "spans": spans}


def _generate_pii_value(rng: Random) -> tuple[str, str, str]:
    """Return a random PII kind, a value of that kind, and a context keyword (possibly empty)."""
    kind = rng.choice(KINDS)
    keyword = rng.choice(PII_KEYWORDS[kind])
    if kind in AMBIGUOUS_TEMPLATES and rng.random() < (
        0.7 if kind == "secret" else 0.2
    ):
        return kind, _fill_template(rng.choice(AMBIGUOUS_TEMPLATES[kind]), rng), keyword
    value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
    if kind == "card":
        value = next(
            filter(is_card_number, (value[:-1] + digit for digit in string.digits))
        )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
    return kind, value, rng.choice([keyword, ""])


def _generate_hard_negative(rng: Random) -> tuple[None, str, str]:
    if rng.random() < 0.05:
        return None, _fill_template(VERSION_TEMPLATE, rng), rng.choice(NON_PII_KEYWORDS)
    # Skip values that pass the Luhn check by chance, since they are not valid negatives.
    values = (_fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng) for _ in count())
    value = next(filterfalse(is_card_number, values))
    return None, value, rng.choice([rng.choice(NON_PII_KEYWORDS), ""])


def _fill_template(template: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "&":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    resolved = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return "".join(map(expand_symbol, resolved))
