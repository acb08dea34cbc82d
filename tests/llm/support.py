"""Helpers that build small corpora for the operator tests. All text is synthetic."""

import re
from random import Random

from pyspark.sql import functions as F

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "É é \N{NO-BREAK SPACE} 𝒪🙂",
    "a\x1cb\x85c",
    "1 2",
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "node row count overlap quality personal position number seat stays a.b `".split()
)

_ASCII_LOWER = {code: code + 32 for code in range(65, 91)}


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def generate_text(
    seed, num_words, syllables="ba be di do fu ga ke li mo nu po ra se ti vu"
):
    """Generate text from random words of one to three syllables; short words repeat most often."""
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(texts):
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return table(DOCS_SCHEMA, *enumerate(texts))


def with_clashing_columns(df):
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_doc_id(df, column):
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
