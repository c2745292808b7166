"""PII detection using rules, supplemented by a semi-Markov conditional random field (semi-CRF)."""

from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import DataFrame

from costloom.llm.pii_features import (
    FEATURE_BITS,
    MAX_ENTITY_TOKENS,
    TRIGGER_PATTERN,
    Segments,
    Token,
    candidate_regions,
)
from costloom.llm.pii_rules import RULE_KINDS, rule_spans
from costloom.llm.planting import bounded_sample
from costloom.llm.semi_crf import (
    IMPOSSIBLE_SCORE,
    Segment,
    viterbi_decode,
    compute_marginals,
    prune_segments,
)
from costloom.llm.spans import Span, apply_redactions, scan_documents, with_additions

_TOKENS_PER_BATCH = 2048
_BATCH, _EPOCHS, _RATE = 32, 3, 0.5
_ERROR_TOLERANCE = 1e-4


@dataclass(frozen=True)
class PiiTagger:
    """Semi-CRF tagger with segment feature ``weights`` for each of ``kinds``, and transition scores."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return the entities in the highest-scoring segmentation of each text's candidate regions."""
        regions = [
            (text_index, region)
            for text_index, text in enumerate(texts)
            for region in candidate_regions(text)
        ]
        segments = Segments([region for _, region in regions])
        candidates = []
        for batch_start in range(0, len(segments.tokens), _TOKENS_PER_BATCH):
            starts = np.arange(
                batch_start, min(batch_start + _TOKENS_PER_BATCH, len(segments.tokens))
            )
            scores = self.scores(*segments.features(starts))
            candidates += prune_segments(scores, batch_start, self.transitions)
        spans_by_text = [[] for _ in texts]
        for start, end, kind, _ in viterbi_decode(candidates, self.transitions):
            text_index, _ = regions[
                np.searchsorted(segments.firsts, start, "right") - 1
            ]
            bounds = segments.tokens[start].start, _token_end(segments.tokens[end - 1])
            spans_by_text[text_index].append(
                Span(self.kinds[kind], *bounds, by_rule=False)
            )
        return spans_by_text

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's rule-based spans, plus predicted spans the rules do not already cover."""
        return list(map(with_additions, map(rule_spans, texts), self.tag(texts)))

    def scores(self, valid_mask: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return segment scores, indexed by ``[start, length - 1, kind]``."""
        scores = np.full(
            (*valid_mask.shape, len(self.kinds)), IMPOSSIBLE_SCORE, np.float32
        )
        scores[valid_mask] = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in features
        )
        return scores


def train_tagger(
    examples: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> PiiTagger:
    """Train a tagger by maximum likelihood on up to ``max_examples`` texts, sampled by hash.

    Each example has a short ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``). Null
    texts, incomplete spans and spans that match no candidate segment are ignored. Examples are
    deduplicated. A tagger trained on no examples predicts no entities.
    """
    rows = bounded_sample(
        examples.select("text", "spans").filter("text <> ''"), max_examples
    )
    spans_by_row = [
        [span for span in row["spans"] or () if span and span["kind"]] for row in rows
    ]
    extra_kinds = {span["kind"] for spans in spans_by_row for span in spans} - set(
        RULE_KINDS
    )
    kinds = (*RULE_KINDS, *sorted(extra_kinds))
    labelled_regions = [
        (region, _gold_segments(region, spans, kinds))
        for row, spans in zip(rows, spans_by_row, strict=True)
        for region in candidate_regions(row["text"])
    ]
    batches = list(
        batched(sorted(labelled_regions, key=lambda pair: len(pair[0]) // 16), _BATCH)
    )

    shapes = (2**FEATURE_BITS, len(kinds)), (len(kinds), len(kinds))
    tagger = PiiTagger(kinds, *(np.zeros(shape, np.float32) for shape in shapes))
    weight_accumulator, transition_accumulator = (
        np.full(shape, 0.1, np.float32) for shape in shapes
    )
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for batch_index in rng.permutation(len(batches)):
            active_features, gradient, transition_gradient = _compute_gradients(
                tagger, batches[batch_index]
            )
            # AdaGrad: rare features take larger steps than common ones.
            weight_accumulator[active_features] += gradient**2
            tagger.weights[active_features] -= (
                _RATE * gradient / np.sqrt(weight_accumulator[active_features])
            )
            transition_accumulator += transition_gradient**2
            tagger.transitions[:] -= (
                _RATE * transition_gradient / np.sqrt(transition_accumulator)
            )
    return tagger


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return each document's PII ``spans`` and, if any are found, its ``redacted`` text.

    Predicted entities have at most 16 tokens and never overlap one another; rule-based spans may
    overlap. Empty text has no spans.

    Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    Null text is treated as empty, long text is not truncated, and other columns are ignored.
    Empty input returns no rows.
    """
    return scan_documents(docs, TRIGGER_PATTERN, tagger.find)


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace detected PII with placeholders, preserving all document columns."""
    return apply_redactions(docs, find_pii(docs, tagger))


def _token_end(token: Token) -> int:
    return token.start + len(token.text)


def _gold_segments(
    region: list[Token], spans: list[dict], kinds: tuple[str, ...]
) -> list[Segment]:
    """Convert labelled spans that align with the region's tokens into non-overlapping segments."""
    start_indices = {token.start: index for index, token in enumerate(region)}
    end_indices = {_token_end(token): index + 1 for index, token in enumerate(region)}
    aligned = {
        Segment(
            start_indices[span["start"]],
            end_indices[span["end"]],
            kinds.index(span["kind"]),
            0.0,
        )
        for span in spans
        if span["start"] in start_indices and span["end"] in end_indices
    }
    gold = []
    for segment in sorted(aligned):
        is_disjoint = not gold or gold[-1].end <= segment.start
        if is_disjoint and 0 < segment.end - segment.start <= MAX_ENTITY_TOKENS:
            gold.append(segment)
    return gold


def _compute_gradients(
    tagger: PiiTagger, batch: tuple[tuple[list[Token], list[Segment]], ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return active feature IDs and the weight and transition gradients (expected - observed counts)."""
    regions = [region for region, _ in batch]
    segments = Segments(regions)
    lengths = np.array(list(map(len, regions)))
    # Clamp start positions past the end of a region to the boundary token that follows it.
    starts = segments.firsts + np.minimum(np.arange(lengths.max())[:, None], lengths)
    valid_mask, features = segments.features(starts.ravel())
    scores = tagger.scores(valid_mask, features).reshape(
        *starts.shape, MAX_ENTITY_TOKENS, -1
    )
    errors, transition_errors = compute_marginals(
        scores.swapaxes(1, 2), tagger.transitions
    )
    for sequence_index, (_, gold) in enumerate(batch):
        for start, end, kind, _ in gold:
            errors[start, end - start - 1, sequence_index, kind] -= 1
        for left, right in pairwise(gold):
            transition_errors[left.kind, right.kind] -= left.end == right.start

    errors = errors.swapaxes(1, 2).reshape(*valid_mask.shape, -1)[valid_mask]
    segment_indices, kind = np.nonzero(np.abs(errors) > _ERROR_TOLERANCE)
    active_features, inverse_indices = np.unique(
        features[:, segment_indices], return_inverse=True
    )
    shape = len(active_features), len(tagger.kinds)
    contributions = np.tile(errors[segment_indices, kind], len(features))
    gradient = np.bincount(
        (inverse_indices * shape[1] + kind).ravel(), contributions, shape[0] * shape[1]
    )
    return active_features, gradient.reshape(shape), transition_errors
