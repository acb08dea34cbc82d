"""Test language identification on synthetic languages."""

import numpy as np
import pytest

from driftless.llm import languages
from driftless.llm.languages import LanguageModel, identify_languages, ngram_counts
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import table

LABELLED_SCHEMA = "lang string, text string"

# The last language is written in two scripts.
SYLLABLES = [
    ("north", "sk ør by hv fj ald"),
    ("south", "la ci on que ño ra"),
    ("east", "ži vo št je dn mu"),
    ("east", "жи во шт је дн му"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES
        for seed in range(40)
    ]
    mislabelled_rows = [
        ("south", generate_text(seed, 80, SYLLABLES[0][1])) for seed in range(100, 106)
    ]
    invalid_rows = [
        (None, "words"),
        ("north", None),
        ("north", "12"),
        ("digits", "12 34"),
    ]
    labelled_df = table(
        LABELLED_SCHEMA, *rows, *[rows[0]] * 100, *mislabelled_rows, *invalid_rows
    )
    return LanguageModel.fit(with_clashing_columns(labelled_df), texts_per_language=50)


def identified(model, texts):
    predictions_df = identify_languages(with_clashing_columns(documents(texts)), model)
    return collect_by_doc_id(predictions_df.drop("text"), "identified")


def test_identifies_language_of_held_out_texts(model):
    cases = [
        (lang, generate_text(seed, 40, syllables).title())
        for lang, syllables in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = identified(model, [text for _, text in cases])
    assert [row.language for row in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < row.score <= 1 for row in predictions)
    assert (
        set(model.languages) == {"north", "south", "east"} and len(model.languages) > 3
    )


def test_unknown_languages_are_rejected_and_non_alphabetic_texts_undetermined(model):
    unknown, duplicate, *non_alphabetic = identified(
        model, [*[generate_text(1, 200, "θα λο πι νε")] * 2, None, "", "1 + 2 🙂"]
    )
    assert (unknown.language, unknown.rejected, unknown) == ("und", True, duplicate)
    assert unknown.nearest in model.languages
    assert non_alphabetic == [("und", "und", 0.0, True)] * 3


def test_long_text_is_not_truncated(model):
    [prediction] = identified(
        model, ["1 " * 2_000_000 + generate_text(1, 100, SYLLABLES[1][1])]
    )
    assert prediction.language == "south"


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_text(1, 50).encode()
    unchunked_counts = ngram_counts(text)
    assert unchunked_counts[1].sum() == 3 * (len(text) + 2) - 3
    monkeypatch.setattr(languages, "PIECE_CHARS", 7)
    assert all(map(np.array_equal, ngram_counts(text), unchunked_counts))


def test_handles_empty_input(model):
    assert identify_languages(table(DOCS_SCHEMA), model).collect() == []
    assert identified(LanguageModel.fit(table(LABELLED_SCHEMA)), ["words"]) == [
        ("und", "und", 0.0, True)
    ]
