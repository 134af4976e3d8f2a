"""Detect personally identifiable information (PII) with weak supervision and no manual labels.

Labeling functions vote on every candidate span in the corpus. A label model estimates their
accuracies from their agreement and assigns a probability to each span that received a vote. A
logistic regression classifier is trained on these soft labels. It also uses shape, word and context
features, so it generalizes to spans that no labeling function covers.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.label_model import LabelModel, count_vote_patterns
from stallbook.llm.offsets import seeded_uniform
from stallbook.llm.pii_labelers import (
    KINDS,
    LABELERS,
    PATTERN_KINDS,
    Candidate,
    find_candidates,
)
from stallbook.llm.tables import workspace

_N_FEATURES = 1 << 18

# The intercept is fixed below zero, not learned, so spans without evidence default to non-PII.
_INTERCEPT = -2.0
_L2_PENALTY = 2.0
_STEPS = 300
_LEARNING_RATE = 0.5

_SHAPES = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d"), "9"))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SpanClassifier:
    """A PII classifier holding labeler accuracies and a fixed number of hashed feature weights."""

    reliabilities: tuple[float, ...]
    weights: np.ndarray

    def probability(self, span: Candidate) -> float:
        """Return the probability that a span is PII."""
        log_odds = (
            _INTERCEPT
            + self.weights[
                _span_features(span) + _vote_features(_apply_labelers(span))
            ].sum()
        )
        return 1 / (1 + math.exp(-log_odds))

    def spans(self, text: str, min_probability: float) -> list[dict]:
        """Return all pattern-matched spans, plus non-overlapping spans the classifier accepts."""
        detected, covered_mask = [], None
        for span in find_candidates(text):
            covered_mask = covered_mask or bytearray(len(text))
            if span.kind in PATTERN_KINDS or (
                covered_mask.find(1, span.start, span.end) < 0
                and self.probability(span) >= min_probability
            ):
                covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                detected.append(
                    {"kind": span.kind, "start": span.start, "end": span.end}
                )
        return sorted(
            detected, key=lambda span: (span["start"], KINDS.index(span["kind"]))
        )


def fit_classifier(
    docs: DataFrame, *, max_examples: int = 20_000, seed: int = 0
) -> SpanClassifier:
    """Fit the label model on all candidates and the classifier on at most ``max_examples``.

    Training uses a seeded sample weighted to represent rare and common vote patterns equally.
    """
    with workspace(docs.sparkSession) as stage:
        schema = "votes array<byte>, features array<int>"
        votes_df = stage(
            docs.select("text").dropna().mapInArrow(_label_candidates, schema)
        )
        pattern_counts = count_vote_patterns(votes_df, len(LABELERS))
        label_model = LabelModel.fit(pattern_counts, len(LABELERS))
        labels_df = docs.sparkSession.createDataFrame(
            [
                (votes, n, label_model.probability(votes))
                for votes, n in pattern_counts.items()
            ],
            "votes array<byte>, n long, label double",
        )
        examples_df = votes_df.distinct().join(F.broadcast(labels_df), "votes")
        sample_df = examples_df.orderBy(
            seeded_uniform(seed, "features") * F.col("n")
        ).limit(max_examples)
        return SpanClassifier(
            label_model.accuracies, _train(sample_df.toArrow(), label_model)
        )


def find_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    *,
    min_probability: float = 0.5,
    redact: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and detected PII ``spans``.

    Spans are (kind, start, end) structs sorted by start, then by ``KINDS`` order. Offsets are in
    code points and end-exclusive. Email and IP addresses, card numbers that pass the Luhn check and
    international phone numbers are always reported. Other kinds are detected by ``classifier``,
    which is fitted on ``docs`` by default. If ``redact`` is set, a ``text`` column is appended with
    each span replaced by its kind in brackets.

    Null and empty texts have no spans and are left unchanged; long texts are scanned in full.
    Every input row produces an output row, including duplicates and regardless of id. Extra columns
    are ignored. Empty input gives empty output.
    """
    classifier = classifier or fit_classifier(docs)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [classifier.spans(text or "", min_probability) for text in texts]
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            if redact:
                columns["text"] = pa.array(
                    map(_redact_spans, texts, spans), pa.string()
                )
            yield pa.record_batch(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int>>"
    )
    return docs.select("doc_id", "text").mapInArrow(
        scan_batches, schema + ", text string" * redact
    )


def _redact_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return text and "".join(parts) + text[cursor:]


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _vote_features(votes: list[int]) -> list[int]:
    names = [
        f"vote {labeler_index} {vote}"
        for labeler_index, vote in enumerate(votes)
        if vote
    ]
    return list(map(_hash_feature, names + ["voted"] * any(votes)))


def _span_features(span: Candidate) -> list[int]:
    names = [f"{span.kind} before {word}" for word in span.before]
    names += [f"{span.kind} after {word}" for word in span.after[:1]]
    if span.kind in ("person", "address"):
        names += [f"{span.kind} word {word}" for word in span.words]
    else:
        shape = span.value
        for pattern, replacement in _SHAPES:
            shape = pattern.sub(replacement, shape)
        names.append(f"{span.kind} shape {shape}")
    return list(map(_hash_feature, names))


def _hash_feature(name: str) -> int:
    return zlib.crc32(name.encode()) % _N_FEATURES


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())})
    for batch in batches:
        rows = [
            {"votes": votes, "features": _span_features(span)}
            for text in batch["text"]
            for span in find_candidates(text.as_py())
            if any(votes := _apply_labelers(span))
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _train(examples: pa.Table, label_model: LabelModel) -> np.ndarray:
    """Fit logistic regression weights to soft labels using AdaGrad.

    Weights are initialized from the label model and L2-regularized toward it, so a labeler with
    low coverage on this corpus keeps its weight. Each example is also included without its vote
    features; otherwise the votes would fully explain the labels and the other features would
    learn nothing.
    """
    weights = np.zeros(_N_FEATURES, np.float32)
    weights[_hash_feature("voted")] = -_INTERCEPT
    for labeler_index, weight in enumerate(label_model.weights):
        for vote in (1, -1):
            weights[_hash_feature(f"vote {labeler_index} {vote}")] = vote * weight

    features, votes = (examples[name].to_pylist() for name in ("features", "votes"))
    rows = features + [
        row_features + _vote_features(row_votes)
        for row_features, row_votes in zip(features, votes, strict=True)
    ]
    labels = np.tile(examples["label"].to_numpy(), 2)
    active_ids, feature_index = np.unique(
        np.fromiter(chain(*rows), np.intp), return_inverse=True
    )
    row_index = np.arange(len(rows)).repeat(np.fromiter(map(len, rows), np.intp))
    delta = np.zeros(len(active_ids))
    grad_sq_sum = np.ones(len(active_ids))
    for _ in range(_STEPS):
        active_weights = weights[active_ids] + delta
        log_odds = _INTERCEPT + np.bincount(
            row_index, active_weights[feature_index], len(labels)
        )
        errors = 1 / (1 + np.exp(-log_odds)) - labels
        gradient = (
            np.bincount(feature_index, errors[row_index], len(active_ids))
            + _L2_PENALTY * delta
        )
        grad_sq_sum += gradient**2
        delta -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    weights[active_ids] += delta
    return weights
