"""PII detection and redaction, using gradient-boosted trees to score candidate spans.

Spans matched by the strict rules are always included. Other candidates are added in descending
order of calibrated probability if they meet their kind's threshold and do not overlap a
higher-ranked candidate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema

from tiecast.llm.arrays import split_batches
from tiecast.llm.boosting import BoostedTrees, Calibration
from tiecast.llm.documents import select_id_and_text
from tiecast.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    extract_span_features,
    find_strict_spans,
)
from tiecast.llm.sampling import bounded_sample

_CANDIDATE_BATCH_SIZE = 20_000
_HOLDOUT_INTERVAL = 4

_DETECTED_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "strict": pa.bool_(),
        "probability": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "spans": pa.list_(_DETECTED_SPAN_TYPE),
        "redacted": pa.string(),
    }
)


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: boosted trees, margin calibration and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: tuple[float, ...]

    def find(self, texts: list[str]) -> list[list[dict]]:
        """Return the PII spans in each text, sorted by start offset and then by kind."""
        accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
        candidates = (
            (i, span)
            for i, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            x = np.array(
                [extract_span_features(texts[i], span) for i, span in batch], np.float32
            )
            probabilities = self.calibration.probabilities(self.trees.margins(x))
            for (i, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    accepted[i].append((probability, span))
        return [_select_spans(text, spans) for text, spans in zip(texts, accepted)]


def fit_span_model(
    labelled: DataFrame,
    precision: float = 0.98,
    max_examples: int = 10_000,
    max_example_chars: int = 5_000,
) -> SpanModel:
    """Fit the model on texts with ground-truth `spans`, an array of `kind`, `start` and `end`.

    Up to `max_examples` texts no longer than `max_example_chars` are sampled by hash. The trees are
    trained on three quarters of them. The rest are held out to calibrate the margins and set each
    kind's threshold: the lowest probability, at least 0.5, that achieves the target `precision`.
    """
    short_examples = labelled.where(length("text") <= max_example_chars).select(
        "text", "spans"
    )
    rows = []
    for index, (text, spans) in enumerate(bounded_sample(short_examples, max_examples)):
        true_spans = {
            Span(span.start, KINDS.index(span.kind), span.end) for span in spans or ()
        }
        rows += [
            (
                extract_span_features(text, span),
                span in true_spans,
                span.kind,
                index % _HOLDOUT_INTERVAL == 0,
            )
            for span in find_candidate_spans(text)
        ]
    if len({(is_positive, is_holdout) for _, is_positive, _, is_holdout in rows}) < 4:
        raise ValueError(
            "too few true and false candidates to fit and to calibrate a model"
        )
    x, y, kinds, is_holdout = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(x[~is_holdout], y[~is_holdout], n_trees=80, depth=6)
    margins, y, kinds = trees.margins(x[is_holdout]), y[is_holdout], kinds[is_holdout]
    calibration = Calibration.fit(margins, y)
    probabilities = calibration.probabilities(margins)
    thresholds = (
        _threshold_for_precision(
            probabilities[kinds == kind], y[kinds == kind], precision
        )
        for kind in range(len(KINDS))
    )
    return SpanModel(trees, calibration, tuple(thresholds))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id`, the PII `spans` in the full text and the `redacted` text for each row.

    Each span has a `kind`, `start` and `end` offsets in code points, a `probability`, and a
    `strict` flag that is set if a rule matched it; only strict spans can overlap others. Ties in
    probability go to the longer candidate, then the earlier one. Null text is treated as empty.
    Null and duplicate ids pass through, other columns are ignored, and empty input gives empty
    output. No shuffle is needed, and time and memory are linear in the text length.
    """

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            texts = chunk["text"].to_pylist()
            spans: list[list[dict]] = [[] for _ in texts]
            match_indices = pc.indices_nonzero(
                pc.match_substring_regex(chunk["text"], PREFILTER_PATTERN)
            )
            match_indices = match_indices.to_pylist()
            for i, detected in zip(
                match_indices, model.find([texts[i] for i in match_indices])
            ):
                spans[i], texts[i] = detected, _redact_text(texts[i], detected)
            yield pa.record_batch([chunk["doc_id"], spans, texts], _RESULT_SCHEMA)

    return select_id_and_text(docs).mapInArrow(
        redact_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _threshold_for_precision(
    probabilities: np.ndarray, y: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(
        np.append(probabilities[probabilities > 0.5], 0.5)
    ).tolist():
        accepted = y[probabilities >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return threshold
    return 1.0


def _select_spans(text: str, accepted: list[tuple[float, Span]]) -> list[dict]:
    """Return the strict spans plus the top-ranked non-overlapping candidates that add coverage."""
    selected = [(span, True, 1.0) for span in find_strict_spans(text)]
    strict_mask, candidate_mask = np.zeros((2, len(text)), bool)
    for span, _, _ in selected:
        strict_mask[span.start : span.end] = True
    ranked = sorted(accepted, key=lambda x: (-x[0], x[1].start - x[1].end, x[1]))
    for probability, span in ranked:
        if not candidate_mask[span.start : span.end].any():
            candidate_mask[span.start : span.end] = True
            if not strict_mask[span.start : span.end].all():
                selected.append((span, False, probability))
    return [
        {
            "kind": KINDS[kind],
            "start": start,
            "end": end,
            "strict": strict,
            "probability": prob,
        }
        for (start, kind, end), strict, prob in sorted(selected)
    ]


def _redact_text(text: str, spans: list[dict]) -> str:
    """Replace each span with a `[KIND]` placeholder; overlapping spans share the first one's."""
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
