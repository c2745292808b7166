"""Tests for PII detection and redaction. All personal data is synthetic."""

import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm.pii import find_pii, redact_pii, train_tagger
from costloom.llm.pii_examples import bootstrap_examples
from costloom.llm.pii_features import TRIGGER_PATTERN
from costloom.llm.pii_rules import rule_spans
from costloom.llm.semi_crf import (
    IMPOSSIBLE_SCORE,
    viterbi_decode,
    compute_marginals,
    prune_segments,
)
from tests.llm.support import documents, make_edge_case_rows, random_text, texts_by_id

TEXT_FRAGMENTS = [
    *"@.. -+(_a1é٣",
    "a@b.c",
    "255",
    "256",
    "007",
    "1.2.",
    "4111 1111 ",
    "1111",
    "+1 555",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    docs_df = documents(spark, {doc_id: random_text(rng, 200) for doc_id in range(50)})
    return train_tagger(bootstrap_examples(docs_df))


def reference_rule_matches(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        luhn_terms = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_rules_match_reference_regexes_and_trigger_has_no_false_negatives(text):
    assert [span[:3] for span in rule_spans(text)] == reference_rule_matches(text)
    assert re.search(TRIGGER_PATTERN, text) or not rule_spans(text)


def test_rules_avoid_excessive_backtracking_on_long_inputs():
    assert rule_spans("a" * 10**6 + " " + "1" * 10**6 + ".1.1.1 " + "a@" * 10**5) == []


def iter_segmentations(start, n, max_length, n_kinds):
    if start == n:
        yield []
        return
    yield from iter_segmentations(start + 1, n, max_length, n_kinds)
    for end in range(start + 1, min(start + max_length, n) + 1):
        for rest in iter_segmentations(end, n, max_length, n_kinds):
            yield from ([(start, end, kind), *rest] for kind in range(n_kinds))


@pytest.mark.parametrize("seed", range(8))
def test_semi_crf_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = 6
    max_length = 3
    n_kinds = 2
    scores = rng.normal(-0.5, size=(n + 1, max_length, n_kinds))
    scores[np.add.outer(np.arange(n + 1), np.arange(max_length)) >= n] = (
        IMPOSSIBLE_SCORE
    )
    transitions = rng.normal(size=(n_kinds, n_kinds))
    paths = list(iter_segmentations(0, n, max_length, n_kinds))
    segment_counts = np.zeros((len(paths), *scores.shape))
    transition_counts = np.zeros((len(paths), n_kinds, n_kinds))
    for path_index, path in enumerate(paths):
        for start, end, kind in path:
            segment_counts[path_index, start, end - start - 1, kind] = 1
        for left, right in pairwise(path):
            transition_counts[path_index, left[2], right[2]] += left[1] == right[0]
    weights = np.exp(
        np.tensordot(segment_counts, scores, 3)
        + np.tensordot(transition_counts, transitions, 2)
    )

    best_path = viterbi_decode(prune_segments(scores, 0, transitions), transitions)
    assert [segment[:3] for segment in best_path] == paths[weights.argmax()]
    segment_marginals, transition_marginals = compute_marginals(
        scores[:, :, None], transitions
    )
    assert segment_marginals[:, :, 0] == pytest.approx(
        np.average(segment_counts, 0, weights), abs=1e-9
    )
    assert transition_marginals == pytest.approx(
        np.average(transition_counts, 0, weights)
    )


def test_tagger_predicts_span_boundaries_and_kinds_on_held_out_data(spark, tagger):
    rng = Random(2)
    docs_df = documents(
        spark, {doc_id: random_text(rng, 200) for doc_id in range(100, 150)}
    )
    rows = bootstrap_examples(docs_df, 1000).collect()
    spans_per_row = tagger.tag([row.text for row in rows])
    predicted = {
        (i, *span[:3]) for i, spans in enumerate(spans_per_row) for span in spans
    }
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_tagger_detects_pii_missed_by_rules_without_false_positives(tagger):
    text = (
        "Dear Maria Lindqvist, call (202) 555-0143 or write to m.lind [at] example.org soon. "
        "Our file says SSN 078-05-1120, born on March 14, 1975, living at 42 Birch Lane since "
        "June 12, 1999. This is order 88231907, under the Apache License, Version 2.0."
    )
    assert [
        (span.kind, text[span.start : span.end]) for span in tagger.find([text])[0]
    ] == [
        ("name", "Maria Lindqvist"),
        ("phone", "(202) 555-0143"),
        ("email", "m.lind [at] example.org"),
        ("national_id", "078-05-1120"),
        ("birth_date", "March 14, 1975"),
        ("address", "42 Birch Lane"),
    ]


def test_scans_and_redacts_edge_case_rows(spark, tagger):
    long_prefix = "in 12 " * 5000
    pii_texts = {
        1: "🙂 from 10.0.0.1 as a.b@example.org today",
        2: f"{long_prefix}or +49 30 5550123 now",
    }
    docs_df = documents(spark, [*make_edge_case_rows(), *pii_texts.items()])
    spans_by_id = {row.doc_id: row.spans for row in find_pii(docs_df, tagger).collect()}
    assert [tuple(span) for span in spans_by_id.pop(1)] == [
        ("ip", 7, 15, True),
        ("email", 19, 34, True),
    ]
    assert [span[:3] for span in spans_by_id.pop(2)] == [
        ("phone", len(long_prefix) + 3, len(long_prefix) + 17)
    ]
    assert spans_by_id == dict.fromkeys(texts_by_id(make_edge_case_rows()), [])
    [row] = redact_pii(docs_df, tagger).filter("doc_id = 1").collect()
    assert row.text == "🙂 from [IP] as [EMAIL] today"


def test_handles_empty_tables_and_invalid_training_examples(
    spark, tagger, no_documents
):
    assert find_pii(no_documents, tagger).count() == 0
    rows = [
        (None, None),
        ("no 1", None),
        ("no 2", [None, (None, 0, 2), ("name", None, 1)]),
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    for examples in (rows, []):
        untrained_tagger = train_tagger(spark.createDataFrame(examples, schema))
        assert untrained_tagger.find(["call 555-0143 or a@b.c"]) == [
            [("email", 17, 22, True)]
        ]
