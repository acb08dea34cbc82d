"""Train the span classifier and use it to detect and redact PII in a corpus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions.names import column, make_unique_name
from driftless.llm.pii.boosting import (
    BoostedTrees,
    platt_scaling,
    sigmoid,
    threshold_for_precision,
)
from driftless.llm.pii.candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    certain_spans,
    proposed_spans,
)
from driftless.llm.pii.features import extract_features
from driftless.llm.tasks import (
    bounded_sample,
    broadcast_model,
    make_arrow_udf,
    utf8_bytes,
)
from driftless.workspace import Workspace

FINDINGS_SCHEMA = (
    "struct<spans: array<struct<kind: string, start: bigint, end: bigint, certain: boolean,"
    " probability: double>>, redacted: string>"
)

# Minimum intersection over union with a labelled span of the same kind for a positive candidate.
MIN_OVERLAP = 0.75

# One in this many examples is held out from training and used for calibration.
HOLDOUT_INTERVAL = 4

SPANS_PER_BATCH = 4096


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, Platt scaling parameters and a threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        precision: float = 0.98,
        max_candidates: int = 100_000,
    ) -> SpanModel:
        """Train on texts with labelled spans, annotated or from ``planted_examples``.

        Features are extracted on executors, and at most ``max_candidates`` candidates, sampled by
        hash, are collected to the driver. Each threshold is the lowest that reaches ``precision``
        on held-out examples. A null text is treated as empty and a null span list means no PII.
        Raises ValueError unless the training split has both positive and negative candidates.
        """
        label_udf = make_arrow_udf(
            examples.sparkSession,
            lambda batch: [_labelled_proposals(**row) for row in batch.to_pylist()],
            "array<struct<kind: string, features: array<double>, label: boolean>>",
        )
        candidates = examples.select(
            F.xxhash64("text").alias("example"),
            F.inline(label_udf(F.struct("text", "spans"))),
        )
        candidates = Workspace(examples.sparkSession).store_counted(
            candidates, "proposals"
        )
        sampled = bounded_sample(candidates, max_candidates).toArrow()
        labels, kinds = sampled["label"].to_numpy(), sampled["kind"].to_numpy()
        held_out = sampled["example"].to_numpy() % HOLDOUT_INTERVAL == 0
        if len(np.unique(labels[~held_out])) < 2:
            raise ValueError(
                "The examples must hold both personal data and look-alikes"
            )
        features = (
            pc.list_flatten(sampled["features"]).to_numpy().reshape(len(sampled), -1)
        )

        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(features[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        slope, offset = platt_scaling(margins, labels) if held_out.any() else (1.0, 0.0)
        calibrated = sigmoid(slope * margins + offset)
        thresholds = {
            kind: threshold_for_precision(
                calibrated[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, offset, thresholds)

    def probabilities(self, text: str, spans: Sequence[Span]) -> list[float]:
        """Return the calibrated probability that each span of ``text`` is PII."""
        scores = []
        for start in range(0, len(spans), SPANS_PER_BATCH):
            features = np.array(
                [
                    extract_features(text, span)
                    for span in spans[start : start + SPANS_PER_BATCH]
                ]
            )
            scores += sigmoid(
                self.slope * self.trees.margins(features) + self.offset
            ).tolist()
        return scores


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    *,
    text_col: str = "text",
    output_col: str = "personal",
) -> DataFrame:
    """Add or replace ``output_col`` with a struct describing the PII found in each full text.

    ``spans`` lists code point ranges in the order of ``KINDS``, then by start. Spans from
    ``certain_spans`` are always included. Other candidates that reach their threshold are
    added in descending order of probability (longest first on ties), skipping any that are already
    more than half covered. ``redacted`` is the text with each span replaced by ``[KIND]`` and
    overlapping spans merged, or null if there is nothing to redact.

    Null and empty texts have no spans. Invalid UTF-8 bytes are decoded as U+FFFD. Rows, including
    duplicates, are processed independently without a shuffle, and other columns pass through.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    detect_udf = make_arrow_udf(
        docs.sparkSession, partial(_detect_batch, model_broadcast), FINDINGS_SCHEMA
    )
    return docs.withColumn(output_col, detect_udf(utf8_bytes(column(text_col))))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, *, text_col: str = "text"
) -> DataFrame:
    """Return all rows with the PII from ``find_personal_data`` redacted; null texts stay null."""
    findings_col = make_unique_name("personal", docs.columns)
    with_findings = find_personal_data(
        docs, model, text_col=text_col, output_col=findings_col
    )
    redacted = F.coalesce(F.col(findings_col)["redacted"], column(text_col))
    return with_findings.withColumn(text_col, redacted).drop(findings_col)


def _labelled_proposals(text: str | None, spans: list[dict] | None) -> list[tuple]:
    def is_positive(candidate: Span) -> bool:
        return any(
            min(span["end"], candidate.end) - max(span["start"], candidate.start)
            >= MIN_OVERLAP
            * (max(span["end"], candidate.end) - min(span["start"], candidate.start))
            for span in spans or ()
            if span["kind"] == candidate.kind
        )

    return [
        (c.kind, extract_features(text, c), is_positive(c))
        for c in proposed_spans(text or "")
    ]


def _detect_batch(model: Broadcast[SpanModel], texts: pa.Array) -> list[tuple]:
    findings = [([], None)] * len(texts)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py().decode(errors="replace")
        rule_spans = certain_spans(text)
        model_spans = _select_candidates(text, rule_spans, model.value)
        if spans := sorted(
            [*rule_spans, *model_spans], key=lambda span: (KINDS.index(span.kind), span)
        ):
            span_records = [
                (*span, span not in model_spans, model_spans.get(span, 1.0))
                for span in spans
            ]
            findings[row_idx] = span_records, _redact(text, spans)
    return findings


def _select_candidates(
    text: str, rule_spans: Sequence[Span], model: SpanModel
) -> dict[Span, float]:
    """Return the candidates to add to the rule-based spans, mapped to their probabilities."""
    covered = np.zeros(len(text), bool)
    for span in rule_spans:
        covered[span.start : span.end] = True

    def is_mostly_uncovered(span: Span) -> bool:
        return (
            2 * np.count_nonzero(covered[span.start : span.end])
            <= span.end - span.start
        )

    candidates = list(filter(is_mostly_uncovered, proposed_spans(text)))
    scores = dict(zip(candidates, model.probabilities(text, candidates), strict=True))
    selected = {}
    for span in sorted(
        candidates, key=lambda span: (-scores[span], span.start - span.end)
    ):
        if scores[span] >= model.thresholds[span.kind] and is_mostly_uncovered(span):
            covered[span.start : span.end] = True
            selected[span] = scores[span]
    return selected


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
