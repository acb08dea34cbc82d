"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import string
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftless.llm.pii.boosting import (
    BoostedTrees,
    platt_scaling,
    sigmoid,
    threshold_for_precision,
)
from driftless.llm.pii.candidates import (
    PREFILTER_PATTERN,
    certain_spans,
    proposed_spans,
)
from driftless.llm.pii.examples import EXAMPLE_SCHEMA, planted_examples
from driftless.llm.pii.redaction import (
    SpanModel,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, table

TEXT_FRAGMENTS = [
    *"a@.-+ ()é1",
    "255.",
    "256.",
    "007.",
    "1.2.3.4",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


def luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    checksum = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        [*(generate_text(seed, 60) for seed in range(50)), *EDGE_CASE_TEXTS]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return SpanModel.fit(planted_examples(corpus))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert certain_spans(text) == expected
    assert re.search(PREFILTER_PATTERN, text) or not proposed_spans(text)


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(corpus, model):
    rows = find_personal_data(planted_examples(corpus, 2000, seed=1), model).collect()
    true_positives = [
        any(s[:3] == tuple(row.spans[0]) for s in row.personal.spans)
        for row in rows
        if row.spans
    ]
    false_positives = [
        not all(s.certain for s in row.personal.spans) for row in rows if not row.spans
    ]
    assert np.mean(true_positives) > 0.9
    assert np.mean(false_positives) < 0.03


def test_redaction_depends_on_format_and_context(model):
    cases = {
        "🙂 write to jo.doe@example.org or 10.0.0.7.": "🙂 write to [EMAIL] or [IP].",
        "reach jo [at] example [dot] org today": "reach [EMAIL] today",
        "ring (202) 555-0143 or +1 202 555 0144": "ring [PHONE] or [PHONE]",
        "pay with 4111 1111 1111 1111 12/29": "pay with [CARD] 12/29",
        "IBAN DE89 3704 0044 0532 0130 00, SSN 219-29-9999": "IBAN [IBAN], SSN [SSN]",
        'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"': 'token = "[SECRET]"',
        "1.2.3.4@example.org": "[EMAIL]",
    }
    non_pii_texts = [
        "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
        "Apache License, Version 2.0. Released 2021-03-04 10:15:00, pages 1999-2004.",
        "see 4111111111111112 and 999.1.1.300 at noon.Then rest",
    ]
    redacted_df = redact_personal_data(documents([*cases, *non_pii_texts]), model)
    assert collect_by_doc_id(redacted_df, "text") == [*cases.values(), *non_pii_texts]


@pytest.mark.parametrize("length", [201, 400, 5000])
def test_long_secrets_are_fully_redacted(model, length):
    # The tokens are synthetic, not real credentials.
    rng = Random(length)
    alphabet = string.ascii_letters + string.digits
    tokens = ["".join(rng.choices(alphabet, k=length)) for _ in range(10)]
    templates = ["use token={} today", "use token {} today", "Authorization: Bearer {}"]
    for template in templates:
        start = template.index("{")
        for token in [*tokens, "x" * length + "1"]:
            assert ("secret", start, start + len(token)) in proposed_spans(
                template.format(token)
            )
    texts = [template.format(token) for template in templates for token in tokens]
    redacted_texts = collect_by_doc_id(
        redact_personal_data(documents(texts), model), "text"
    )
    assert redacted_texts == [
        template.format("[SECRET]") for template in templates for _ in tokens
    ]


def test_long_texts_are_fully_scanned_in_linear_time(model):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 30_000,
        "a." * 150_000,
        "a@" * 150_000,
    ]
    detections = collect_by_doc_id(
        find_personal_data(
            documents([f"{prefix}, jo@example.org" for prefix in prefixes]), model
        ),
        "personal",
    )
    for prefix, detection in zip(prefixes, detections, strict=True):
        assert [span[:3] for span in detection.spans if span.certain] == [
            ("email", len(prefix) + 2, len(prefix) + 16)
        ]


def test_edge_case_rows_pass_through_unchanged(model):
    docs_df = with_clashing_columns(
        table(DOCS_SCHEMA, *[(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    assert bag(redact_personal_data(docs_df, model)) == bag(docs_df)
    assert redact_personal_data(table(DOCS_SCHEMA), model).collect() == []


def test_training_requires_examples_but_allows_empty_corpus(spark):
    assert planted_examples(table(DOCS_SCHEMA), 10).count() == 10
    with pytest.raises(ValueError, match="look-alikes"):
        SpanModel.fit(table(EXAMPLE_SCHEMA, (None, None), ("1.2.3.4", None)))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=20)
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_calibration_recovers_probabilities_and_meets_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    probabilities = sigmoid(0.5 * margins - 1)
    labels = rng.random(len(margins)) < probabilities
    assert platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)
    threshold = threshold_for_precision(probabilities, labels, 0.85)
    assert labels[probabilities >= threshold].mean() == pytest.approx(0.85, abs=0.005)
