import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from costloom.llm import jaccard
from costloom.llm.jaccard import JaccardJoin, drop_near_duplicates, find_similar_pairs
from costloom.llm.overlaps import compute_similarity_mask
from costloom.llm.segments import DELETION, SET_SIZE, signatures
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    texts_by_id,
)
from tests.support import collect_sorted_rows


def shingles(text, n):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_links(texts, join):
    shingle_sets = {doc_id: shingles(text, join.n) for doc_id, text in texts.items()}
    return [
        (b, a)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        >= Fraction(str(join.threshold))
    ]


def brute_force_classes(texts, join):
    components = {doc_id: doc_id for doc_id in texts}
    for pair in brute_force_links(texts, join):
        min_label, max_label = sorted(components[doc_id] for doc_id in pair)
        components = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in components.items()
        }
    return [
        (doc_id, len(shingles(text, join.n)), components[doc_id])
        for doc_id, text in texts.items()
    ]


def make_near_duplicate_texts(seed):
    """Generate edit chains near the similarity threshold at varied text lengths, plus boilerplate-heavy texts."""
    rng, texts = Random(seed), []
    boilerplate = random_text(rng, 40)
    for length in [1, 2, 3, 4, 5, 6, 8, 11, 15, 22, 30, 45, 70, 100, 150, 230] * 2:
        variants = [random_text(rng, length)]
        for _ in range(6):
            source = rng.choice(variants)
            extended = f"{source} {random_text(rng, rng.randint(1, 1 + length // 6))}"
            variants.append(
                rng.choice(
                    [
                        extended,
                        apply_random_edits(rng, source, 1 + length // 70),
                        source,
                    ]
                )
            )
        texts += [*variants, f"{boilerplate} {random_text(rng, rng.randint(1, 8))}"]
    texts += [apply_random_edits(rng, texts[-4], rng.randint(1, 5)) for _ in range(60)]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("join", [JaccardJoin(4, 0.85), JaccardJoin()])
def test_clusters_match_brute_force(spark, join):
    rows = make_near_duplicate_texts(1) + make_edge_case_rows()
    clusters_df = jaccard.cluster_near_duplicates(documents(spark, rows), join)
    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
        brute_force_classes(texts_by_id(rows), join)
    )


def test_clusters_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, as_if_huge
):
    rows = make_near_duplicate_texts(2)[:120]
    join = JaccardJoin(3, 0.8, block_shingles=400)
    spark.conf.set("spark.costloom.hotKeyRows", "12")
    clusters_df = jaccard.cluster_near_duplicates(documents(spark, rows), join)
    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
        brute_force_classes(texts_by_id(rows), join)
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 0.85, block_shingles=128),
        JaccardJoin(1, 0.4, 1.0, 1000),
        JaccardJoin(2, 1.0),
    ],
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, join):
    texts = texts_by_id(
        [
            *make_near_duplicate_texts(3),
            (900, "A b c"),
            (901, "a  B c"),
            (902, ""),
            (903, ""),
        ]
    )
    first_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    similar_pairs = brute_force_links(
        {doc_id: text for text, doc_id in first_ids.items()}, join
    )
    exact_duplicates = [
        (doc_id, first_ids[text], True)
        for doc_id, text in texts.items()
        if text and first_ids[text] != doc_id
    ]
    pairs_df = find_similar_pairs(documents(spark, texts), join)
    assert collect_sorted_rows(pairs_df) == collect_sorted_rows(
        [(*pair, False) for pair in similar_pairs] + exact_duplicates
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_first_document(spark):
    vocabulary = [f"w{i}" for i in range(20)]
    words_by_id = {1: vocabulary[:17], 2: vocabulary, 3: vocabulary[4:]}
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
    )
    deduplicated_df = drop_near_duplicates(docs_df, JaccardJoin(1, 0.85))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs_df.filter("doc_id <> 2")
    )


@settings(deadline=None, max_examples=300)
@given(
    sides=st.lists(
        st.tuples(st.text("abAÉé  \n\x0b\xa0", max_size=30), st.booleans()), min_size=1
    ),
    n=st.integers(1, 4),
    threshold=st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
@example(
    [(random_text(Random(6), n), n % 200 == 0) for n in range(2500, 3500, 100)],
    3,
    Fraction(9, 10),
)
def test_similarity_mask_matches_set_based_jaccard(sides, n, threshold):
    texts = [f"{text}a" for text, _ in sides]
    is_right = np.array([side for _, side in sides])
    shingle_sets = np.array([shingles(text, n) for text in texts])
    expected = [
        [
            Fraction(len(left & right), len(left | right)) >= threshold
            for right in shingle_sets[is_right]
        ]
        for left in shingle_sets[~is_right]
    ]
    assert (
        compute_similarity_mask(pa.array(texts), is_right, n, threshold).tolist()
        == expected
    )


def test_deletion_signature_matches_subset_signature_of_smaller_set():
    words = [f"w{i}" for i in range(60)]
    batch = pa.record_batch(
        {"doc_id": [1, 2], "text": [" ".join(words), " ".join(words[1:])]}
    )
    signature_rows = signatures(batch, 1, Fraction(17, 20), neighbourhood_share=1.0)
    signature_rows = signature_rows[
        signature_rows["home"] & (signature_rows["kind"] != SET_SIZE)
    ]

    def get_keys(doc_id, is_deletion):
        doc_rows = signature_rows[signature_rows["doc_id"] == doc_id]
        return set(doc_rows["key"][(doc_rows["kind"] == DELETION) == is_deletion])

    [changed_key] = get_keys(2, False) - get_keys(1, False)
    assert changed_key in get_keys(1, True)


def test_shared_boilerplate_produces_no_probes(spark):
    rng = Random(4)
    boilerplate = random_text(rng, 100)
    docs_df = documents(
        spark,
        {doc_id: f"{boilerplate} {random_text(rng, 100)}" for doc_id in range(100)},
    )
    with jaccard._build_index(docs_df, JaccardJoin(4, 0.85)) as index:
        assert index.probes.count() == 0


def test_large_near_duplicate_cluster_needs_about_one_verification_per_document(
    spark, monkeypatch
):
    rng = Random(5)
    candidate_counts = []
    original_verify = jaccard._verify
    # At this length, the near-duplicates fall on both sides of a size band boundary.
    text = random_text(rng, 213)
    docs_df = documents(
        spark, {doc_id: apply_random_edits(rng, text, 1) for doc_id in range(1500)}
    )

    def count_and_verify(texts_df, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(texts_df, candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    clusters_df = jaccard.cluster_near_duplicates(
        docs_df, JaccardJoin(block_shingles=5000)
    )
    assert collect_sorted_rows(clusters_df.groupBy("component_id").count()) == [
        (0, 1500)
    ]
    assert sum(candidate_counts) < 2 * 1500


def test_handles_empty_input(no_documents):
    assert jaccard.cluster_near_duplicates(no_documents).count() == 0
