"""Tests for toxicity scoring and filtering. All insults are synthetic."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from costloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import documents, make_edge_case_rows, texts_by_id, random_words
from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(rng, toxic):
    """Generate random text, adding insults if ``toxic`` is true.

    An insult is a fixed word, a variant of one stem, or a bigram of individually harmless words.
    """
    insults = ["blargh", "get lost", f"snork{rng.randrange(10**6)}"]
    words = [
        *random_words(rng, 60),
        "get",
        "lost",
        *(rng.choices(insults, k=4) if toxic else []),
    ]
    rng.shuffle(words)
    return " ".join(words) if toxic else " ".join(words).replace("get lost", "lost get")


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    return {n: make_text(rng, n % 4 == 0) for n in range(600)}


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_cases = [(0, 0), (0, 1), (None, 1), (401, None), (402, 7), (10**6, 1)]
    return train_toxicity(
        documents(spark, corpus),
        spark.createDataFrame(labels + edge_cases, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents(spark, corpus, model):
    docs = documents(spark, {n: corpus[n] for n in range(400, 600)})
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(400, 600) if n % 4
    }


def test_log_ratios_match_reference_bigram_models(spark, corpus, model):
    train_ids = spark.range(400).filter("pmod(xxhash64(id), 5) <> 0").collect()
    bigram_counts = [Counter(), Counter()]
    for (n,) in train_ids:
        bigram_counts[n % 4 == 0].update(set(pairwise(["^", *corpus[n].split()])))
    continuation_counts = [
        Counter(word for _, word in bigrams) for bigrams in bigram_counts
    ]
    pooled = continuation_counts[0] + continuation_counts[1]
    groups = [["blargh"], [word for word in pooled if word.startswith("snork")]]

    def unigram_prob(toxic, word):
        counts = [
            sum(continuation_counts[toxic][member] for member in group)
            for group in groups
        ]
        probs = [
            max(count - 0.75, 0) / continuation_counts[toxic].total()
            for count in counts
        ]
        weights = [
            pooled[word] / sum(map(pooled.get, group)) * (word in group)
            for group in groups
        ]
        return (
            math.sumprod(probs, weights)
            + (1 - sum(probs)) * pooled[word] / pooled.total()
        )

    def bigram_prob(toxic, context, word):
        context_count = sum(
            count
            for (first, _), count in bigram_counts[toxic].items()
            if first == "get"
        )
        prob = (
            max(bigram_counts[toxic]["get", "lost"] - 0.75, 0)
            / context_count
            * (context == "get")
        )
        return prob * (word == "lost") + (1 - prob) * unigram_prob(toxic, word)

    assert sum(unigram_prob(True, word) for word in pooled) == pytest.approx(1)
    texts = {n: corpus[n] for (n,) in train_ids[:12]}
    neutral_log_ratio = math.log(unigram_prob(True, "ka") / unigram_prob(False, "ka"))
    expected = {}
    for n, text in texts.items():
        bigrams = list(pairwise(["^", *text.split()]))
        total = sum(
            math.log(bigram_prob(True, *pair) / bigram_prob(False, *pair))
            for pair in bigrams
        )
        expected[n] = (total + 10 * neutral_log_ratio) / (len(bigrams) + 10)
    actual_df = score_toxicity(documents(spark, texts), model).select(
        "doc_id", "log_ratio"
    )
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_detects_insults_despite_case_punctuation_and_unseen_suffixes(spark, model):
    texts = {
        1: "blargh blargh",
        2: "“BLARGH”,Blargh!!",
        3: "snorkish snorkest",
        4: "get ka lost",
    }
    scored_df = score_toxicity(documents(spark, texts), model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[1] == scores[2] > 0.9 and scores[3] > 0.9 and scores[4] < 0.1


def test_longer_text_scores_higher_for_same_log_ratio(spark, model):
    texts = {n: "blargh " * n + "ka " * (60 * n - 10) for n in (1, 10)}
    short_doc, long_doc = sorted(
        score_toxicity(documents(spark, texts), model).collect()
    )
    assert short_doc.log_ratio == pytest.approx(long_doc.log_ratio)
    assert short_doc.score < 0.3 < long_doc.score


def test_broadcast_and_join_scoring_match_on_edge_cases(spark, corpus, model):
    docs = documents(spark, [*make_edge_case_rows(), (0, corpus[0])])
    broadcast_rows = score_toxicity(docs, model).collect()
    assert {row.doc_id for row in broadcast_rows if 0 <= row.score < 0.1} == {
        *texts_by_id(make_edge_case_rows())
    }
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(score_toxicity(docs, model), broadcast_rows)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, corpus, labels):
    docs = documents(spark, {n: corpus[n] for n in range(4)})
    untrained_model = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs, untrained_model).collect()] == [
        0
    ] * 4


def test_empty_input_returns_no_rows(no_documents, model):
    assert score_toxicity(no_documents, model).count() == 0
