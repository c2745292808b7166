"""Tests for secret detection and redaction. All credentials are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.errors import NoExamplesError
from costloom.llm import char_cnn
from costloom.llm.calibration import Sigmoid, fit_sigmoid
from costloom.llm.secret_examples import bootstrap_findings
from costloom.llm.secret_rules import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    rule_spans,
)
from costloom.llm.secret_scan import (
    find_secrets,
    recall_threshold,
    redact_secrets,
    train_scanner,
)
from tests.llm.support import documents, make_edge_case_rows, random_text, texts_by_id

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXT_FRAGMENTS = [
    *" =:\"'é\n/",
    "TOKEN",
    "toKen",
    "Api_Key",
    "pwd",
    "bearer",
    " is ",
    "AKIA",
]
TEXT_FRAGMENTS += ["ABCDEF", "abcdefabcdefabcd", "0123", "aB", "://", "@"]


@pytest.fixture(scope="module")
def scanner(spark):
    rng = Random(1)
    docs_df = documents(spark, {doc_id: random_text(rng, 200) for doc_id in range(50)})
    return train_scanner(bootstrap_findings(docs_df))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes_and_prefilter_has_no_false_negatives(text):
    patterns = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    assert [span[:3] for span in rule_spans(text)] == [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert re.search(PREFILTER_PATTERN, text) or not (
        rule_spans(text) or find_candidate_spans(text)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_parameters = char_cnn.init_parameters(rng)
    parameters = {
        name: value.astype(np.float64) for name, value in initial_parameters.items()
    }
    inputs = rng.integers(0, 256, (4, 80))
    labels = np.array([True, False, True, False])

    def compute_loss(overrides):
        logits, _ = char_cnn.forward(parameters | overrides, inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in char_cnn.compute_gradients(
        parameters, inputs, labels
    ).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: parameters[name] + step}) - compute_loss(
            {name: parameters[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_calibration_recovers_a_known_sigmoid():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < Sigmoid(2.0, -1.0)(scores)
    assert fit_sigmoid(scores, labels, np.ones(len(scores))) == pytest.approx(
        (2, -1), abs=0.1
    )
    assert fit_sigmoid(-scores, labels, np.ones(len(scores))).slope == 0


def test_threshold_meets_target_recall():
    positive_scores = np.arange(1, 100) / 100
    assert recall_threshold(positive_scores, 0.95) == 0.05
    assert recall_threshold(positive_scores, 0.999) == 0


def test_scanner_is_accurate_and_calibrated_on_held_out_data(spark, scanner):
    rng = Random(2)
    docs_df = documents(
        spark, {doc_id: random_text(rng, 200) for doc_id in range(100, 150)}
    )
    rows = bootstrap_findings(docs_df, 2000).collect()
    probabilities = scanner.probabilities(
        [
            char_cnn.extract_windows(
                before + candidate + after, len(before), len(before + candidate)
            )
            for before, candidate, after, _ in rows
        ]
    )
    labels = np.array([row.is_secret for row in rows])
    predictions = probabilities >= scanner.threshold
    assert predictions[labels].mean() > 0.96 and labels[predictions].mean() > 0.96
    assert np.mean((probabilities - labels) ** 2) < 0.03


def test_cnn_detects_secrets_missed_by_rules_without_false_positives(scanner):
    secrets = {
        "use {} to log in": "ghp_Zx81KqPw7LmN3vTy0RbC5dHs2FgJ9aEu4WoX",
        "Authorization: Bearer {}": "q8Zr3LxV0aTn6YpK2mWc9HsD",
        "the password is {} for now": "Winter2031!",
        "mysql://admin:{}@db.example": "t7Gq!x2LpR9",
        "x {} y": "Qw3rTy7uI0pAs5dFg8hJk2L" * 500,
    }
    for template, secret in secrets.items():
        text = template.format(secret)
        assert [text[span.start : span.end] for span in scanner.find([text])[0]] == [
            secret
        ]
    benign_text = (
        "request 3f2b8c1e-7a4d-4e9b-b6c3-1d5e8f7a2b9c failed in getCustomerAddressList, see "
        "/var/log/service/2031/output.txt since the password is incorrect. pwd: ********"
    )
    assert len(find_candidate_spans(benign_text)) == 5 and scanner.find(
        [benign_text]
    ) == [[]]


def test_scans_and_redacts_edge_case_rows(spark, scanner):
    long_prefix = random_text(Random(3), 50_000)
    texts_with_secrets = {
        1: f'🙂 token = "{"ab12" * 10}" end',
        2: f"{long_prefix} AKIA{'Q7' * 8}",
    }
    docs_df = documents(spark, [*make_edge_case_rows(), *texts_with_secrets.items()])
    spans_by_id = {
        row.doc_id: row.spans for row in find_secrets(docs_df, scanner).collect()
    }
    assert [span[:3] for span in spans_by_id.pop(1)] == [
        ("assign", 2, 51),
        ("hex", 11, 51),
    ]
    assert [span[:3] for span in spans_by_id.pop(2)] == [
        ("access", len(long_prefix) + 1, len(long_prefix) + 21)
    ]
    assert spans_by_id == dict.fromkeys(texts_by_id(make_edge_case_rows()), [])

    redacted_df = redact_secrets(docs_df, scanner)
    rows_by_id = {row.doc_id: (row.text, row.n_chars) for row in redacted_df.collect()}
    assert redacted_df.dtypes == docs_df.dtypes
    assert (rows_by_id[1], rows_by_id[-5]) == (('🙂 [ASSIGN]" end', 15), (None, None))
    assert (rows_by_id[2][0], rows_by_id[9003]) == (
        f"{long_prefix} [ACCESS]",
        ("two texts", 9),
    )


def test_handles_empty_tables_and_invalid_training_examples(
    spark, scanner, no_documents
):
    assert find_secrets(no_documents, scanner).count() == 0
    assert bootstrap_findings(no_documents, 100).count() == 100
    rows = [(None, "a", None, True), ("", None, "", False), ("", "b", "", None)]
    schema = "before string, candidate string, after string, is_secret boolean"
    with pytest.raises(NoExamplesError):
        train_scanner(spark.createDataFrame(rows, schema))
