"""Detect credentials in documents using regex rules, plus a neural network for what they miss."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from costloom.errors import NoExamplesError
from costloom.llm.arrays import lengths_to_offsets
from costloom.llm.calibration import Sigmoid, fit_sigmoid
from costloom.llm.char_cnn import (
    AFTER,
    BEFORE,
    Parameters,
    compute_logits,
    train,
    extract_windows,
)
from costloom.llm.planting import bounded_sample
from costloom.llm.secret_rules import (
    PREFILTER_PATTERN,
    RULE_KINDS,
    find_candidate_spans,
    rule_spans,
)
from costloom.llm.spans import Span, apply_redactions, scan_documents, with_additions

LEARNED_KIND = "secret"
KINDS = (*RULE_KINDS, LEARNED_KIND)

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SecretScanner:
    """A trained network with its probability calibration and decision threshold."""

    network: Parameters
    calibration: Sigmoid
    threshold: float

    def probabilities(self, finding_windows: list[list[bytes]]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret, given its windows."""
        return self.calibration(_max_window_scores(self.network, finding_windows))

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's rule-based spans plus the candidates classified as secrets."""
        candidates = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        ]
        probabilities = self.probabilities(
            [extract_windows(texts[row], *span) for row, *span in candidates]
        )
        predicted_spans = [[] for _ in texts]
        for (row, *span), probability in zip(candidates, probabilities, strict=True):
            if probability >= self.threshold:
                predicted_spans[row].append(Span(LEARNED_KIND, *span, by_rule=False))
        return list(map(with_additions, map(rule_spans, texts), predicted_spans))


def train_scanner(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 20_000,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on a hash-based sample of at most ``max_findings`` labelled findings.

    Each finding has a ``candidate``, its ``before`` and ``after`` context, and ``is_secret``.
    A quarter of each class is held out to calibrate the network and select the threshold, which
    is 0.5 or as much lower as needed for an expected ``min_recall`` on similar unseen secrets.

    Findings without a candidate or label are ignored, null context is treated as empty, and
    duplicates are dropped. Raises ``NoExamplesError`` if either class has fewer than two findings.
    """
    valid_findings = findings.filter(
        "candidate <> '' AND is_secret IS NOT NULL"
    ).selectExpr(
        f"right(coalesce(before, ''), {BEFORE}) AS before",
        "candidate",
        f"left(coalesce(after, ''), {AFTER}) AS after",
        "CAST(is_secret AS boolean) AS is_secret",
    )
    train_by_class, holdout_by_class = [], []
    rows = [tuple(row.values()) for row in bounded_sample(valid_findings, max_findings)]
    for label in (False, True):
        class_examples = [
            _get_candidate_windows(*parts)
            for *parts, is_secret in rows
            if is_secret == label
        ]
        if len(class_examples) < 2:
            raise NoExamplesError(
                "a scanner needs two secrets and two harmless findings"
            )
        holdout_by_class.append(class_examples[::_CALIBRATION_FOLDS])
        del class_examples[::_CALIBRATION_FOLDS]
        train_by_class.append(list(chain.from_iterable(class_examples)))

    def make_labels(examples_by_class: list[list]) -> np.ndarray:
        return np.repeat([False, True], list(map(len, examples_by_class)))

    network = train(list(chain(*train_by_class)), make_labels(train_by_class), seed)
    scores = _max_window_scores(network, list(chain(*holdout_by_class)))
    is_secret = make_labels(holdout_by_class)
    calibration = fit_sigmoid(scores, is_secret, np.ones(len(scores)))
    threshold = recall_threshold(calibration(scores[is_secret]), min_recall)
    return SecretScanner(network, calibration, min(threshold, 0.5))


def recall_threshold(positive_scores: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold with an expected recall of at least ``min_recall``.

    A new positive scores below the k-th lowest of n observed scores with probability k / (n + 1).
    """
    rank = int((len(positive_scores) + 1) * (1 - min_recall))
    return float([0.0, *np.sort(positive_scores), 1.0][rank])


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each document's secret ``spans`` and, if there are any, its ``redacted`` text.

    Spans of different kinds may overlap. Empty text has no spans, and candidates are never
    truncated.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Null text is treated as empty, long text is not truncated, and other columns are ignored.
    Empty input produces an empty result.
    """
    return scan_documents(docs, PREFILTER_PATTERN, scanner.find)


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace every secret with a redaction marker, preserving all document columns."""
    return apply_redactions(docs, find_secrets(docs, scanner))


def _get_candidate_windows(before: str, candidate: str, after: str) -> list[bytes]:
    return extract_windows(
        before + candidate + after, len(before), len(before) + len(candidate)
    )


def _max_window_scores(
    network: Parameters, finding_windows: list[list[bytes]]
) -> np.ndarray:
    """Return the maximum logit across each finding's windows."""
    logits = compute_logits(network, list(chain.from_iterable(finding_windows)))
    return np.maximum.reduceat(
        logits, lengths_to_offsets(list(map(len, finding_windows)))[:-1]
    )
