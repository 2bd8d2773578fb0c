"""Detect and redact PII using fixed patterns and a boosted-tree classifier for candidate spans."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import pii_spans
from meterhouse.llm.boosting import BoostedTrees
from meterhouse.llm.calibration import Calibration
from meterhouse.llm.pii_examples import (
    generate_synthetic_examples,
    generate_synthetic_number_rows,
)
from meterhouse.llm.pii_spans import KINDS, LEARNT_KINDS, Span
from meterhouse.llm.tasks import Columns, map_batches
from meterhouse.llm.texts import split_text_batch

_BATCH_BYTES = 1 << 22
_CANDIDATES_PER_BATCH = 20_000
_CALIBRATION_FOLDS = 4
_REDACTION_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, probability: double>>, redacted string"


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with probability calibration and a redaction threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, list[Span]]], min_precision: float = 0.98
    ) -> "SpanModel":
        """Train on texts with labelled spans. A candidate is positive if its kind, start and end match a label.

        Every fourth text is held out to calibrate probabilities and to select, per kind, the lowest
        threshold (at least 0.5) above which the expected precision meets ``min_precision``.
        """
        samples = [
            (
                pii_spans.describe(text, span),
                span in true_spans,
                span.kind,
                text_idx % _CALIBRATION_FOLDS == 1,
            )
            for text_idx, (text, true_spans) in enumerate(examples)
            for span in _find_uncovered_candidates(
                text, _build_coverage_mask(text, _find_base_spans(text))
            )
        ]
        if len({label for _, label, _, is_holdout in samples if not is_holdout}) < 2:
            raise ValueError("The examples must give both right and wrong candidates")
        features, labels, kinds, is_holdout = map(np.array, zip(*samples))
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins = trees.margins(features[is_holdout])
        calibration = Calibration.fit(margins, labels[is_holdout])
        probs_by_kind = {
            kind: calibration(margins[kinds[is_holdout] == kind])
            for kind in LEARNT_KINDS
        }
        return cls(
            trees,
            calibration,
            {
                kind: _select_threshold(probs, min_precision)
                for kind, probs in probs_by_kind.items()
            },
        )

    def find(self, texts: list[str]) -> list[dict[Span, float]]:
        """Return each text's PII spans with their probabilities, ordered by start and then by kind.

        Base spans are always included with probability 1. Candidates that meet their threshold are
        selected longest first, skipping any that overlap an already selected span.
        """
        detections = [dict.fromkeys(_find_base_spans(text), 1.0) for text in texts]
        coverage_masks = [
            _build_coverage_mask(text, spans) for text, spans in zip(texts, detections)
        ]
        candidates = (
            (i, span)
            for i, text in enumerate(texts)
            for span in _find_uncovered_candidates(text, coverage_masks[i])
        )
        accepted = sorted(
            self._accepted(texts, candidates),
            key=lambda hit: (hit[1].start - hit[1].end, -hit[2]),
        )
        for text_idx, span, prob in accepted:
            if not any(coverage_masks[text_idx][span.start : span.end]):
                _mark_covered(coverage_masks[text_idx], span)
                detections[text_idx][span] = prob
        return [
            {
                s: spans[s]
                for s in sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))
            }
            for spans in detections
        ]

    def _accepted(
        self, texts: list[str], candidates: Iterator[tuple[int, Span]]
    ) -> Iterator[tuple[int, Span, float]]:
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            features = np.array(
                [pii_spans.describe(texts[text_idx], span) for text_idx, span in batch]
            )
            for (text_idx, span), prob in zip(
                batch, self.calibration(self.trees.margins(features)).tolist()
            ):
                if prob >= self.thresholds[span.kind]:
                    yield text_idx, span, prob


@cache
def default_model(n_examples: int = 6_000) -> SpanModel:
    """Return a model trained deterministically on ``n_examples`` synthetic sentences plus synthetic numeric rows."""
    return SpanModel.fit(
        [
            *generate_synthetic_examples(n_examples),
            *generate_synthetic_number_rows(n_examples // 20),
        ]
    )


def fit_span_model(
    labelled_df: DataFrame, max_rows: int = 5_000, min_precision: float = 0.98
) -> SpanModel:
    """Train on a hash-based sample of at most ``max_rows`` rows with ``text`` and ground-truth ``spans``."""
    sample_df = (
        labelled_df.filter("text IS NOT NULL")
        .select("text", "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_rows)
    )
    examples = (
        (
            text,
            [
                Span(span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            ],
        )
        for text, spans in sample_df.collect()
    )
    return SpanModel.fit(examples, min_precision)


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace PII in each ``text`` with a placeholder for its kind, such as ``<EMAIL>``, without a shuffle.

    Returns ``doc_id``, ``spans`` (``kind``, ``start``, ``end`` and ``probability``; see
    :meth:`SpanModel.find`) and the ``redacted`` text for each row. Other input columns are ignored. A
    null text has no spans and stays null. Rows are processed independently, so null ids and duplicates
    have no effect. Empty input returns an empty DataFrame.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts_df, partial(_redact_batch, model or default_model()), _REDACTION_SCHEMA
    )


def _redact_batch(model: SpanModel, batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in split_text_batch(batch, _BATCH_BYTES):
        prefilter_mask = pc.match_substring_regex(
            chunk["text"], pii_spans.PREFILTER_PATTERN
        ).fill_null(False)
        texts = chunk["text"].filter(prefilter_mask).to_pylist()
        detections = model.find(texts)
        spans = [[]] * len(chunk)
        for row_idx, row_spans in zip(
            pc.indices_nonzero(prefilter_mask).to_pylist(), detections
        ):
            spans[row_idx] = [(*span, prob) for span, prob in row_spans.items()]
        replacements = pa.array(
            map(_redact_spans, texts, detections), chunk["text"].type
        )
        redacted = pc.replace_with_mask(chunk["text"], prefilter_mask, replacements)
        yield {"doc_id": chunk["doc_id"], "spans": spans, "redacted": redacted}


def _find_base_spans(text: str) -> list[Span]:
    return [
        span
        for line in pii_spans.find_candidate_lines(text)
        for span in pii_spans.find_base_spans(text, *line)
    ]


def _build_coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    covered = bytearray(len(text))
    for span in spans:
        _mark_covered(covered, span)
    return covered


def _mark_covered(covered: bytearray, span: Span) -> None:
    covered[span.start : span.end] = b"\1" * (span.end - span.start)


def _find_uncovered_candidates(text: str, covered: bytearray) -> Iterator[Span]:
    candidates = (
        span
        for line in pii_spans.find_candidate_lines(text)
        for span in pii_spans.candidates(text, *line)
    )
    return (span for span in candidates if not any(covered[span.start : span.end]))


def _select_threshold(probabilities: np.ndarray, min_precision: float) -> float:
    """Return the threshold where expected precision (mean calibrated probability) drops below the minimum, or 0.5."""
    sorted_probs = np.sort(probabilities[probabilities >= 0.5])[::-1]
    below_target = np.flatnonzero(
        np.cumsum(sorted_probs) < min_precision * np.arange(1, len(sorted_probs) + 1)
    )
    return float(sorted_probs[below_target[0]]) if len(below_target) else 0.5


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
