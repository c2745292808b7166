from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm.bwt import merge_bwts, compute_bwt
from costloom.llm.passages import remove_duplicate_passages
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    texts_by_id,
)


def brute_force_deduplicate(texts, width):
    seen, rows = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = True
        seen.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(data)), duplicate_mask.item)
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        rows.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return rows


def collect_deduplicated(docs_df, *options):
    rows = remove_duplicate_passages(docs_df, *options).orderBy("doc_id").collect()
    return [(*row[:2], [tuple(span) for span in row.removed], row.kept) for row in rows]


def make_overlapping_texts():
    """Generate texts with near-duplicates, random excerpts, and a line shared by about a third of them."""
    rng = Random(1)
    shared_line = random_text(rng, 14)
    texts = [random_text(rng, 150)]
    for _ in range(150):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        passage = rng.choice(
            [shared_line, source[start : start + rng.randint(40, 120)], ""]
        )
        new_text = (
            random_text(rng, rng.randint(1, 30))
            + passage
            + random_text(rng, rng.randint(0, 30))
        )
        texts.append(
            rng.choice([new_text, new_text, apply_random_edits(rng, source, 2)])
        )
    return list(enumerate(rng.sample(texts, len(texts))))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=40), min_size=1
    ),
    st.sampled_from([1, 5, 7, 20, 50]),
)
def test_merged_bwts_match_sorted_rotations(shards, depth):
    rotations = [
        bytes(shard * 60)[start:][:depth]
        for shard in shards
        for start in range(len(shard))
    ]
    order, lcp_lengths = merge_bwts(
        [compute_bwt(np.array(shard, np.uint8), depth) for shard in shards], depth
    )
    assert sorted(order) == list(range(len(rotations)))
    assert [rotations[start] for start in order] == sorted(rotations)
    assert lcp_lengths.tolist() == [
        0,
        *map(len, map(commonprefix, pairwise(sorted(rotations)))),
    ]


def test_matches_brute_force_with_edge_case_rows(spark):
    rows = make_overlapping_texts() + make_edge_case_rows()
    assert collect_deduplicated(documents(spark, rows)) == brute_force_deduplicate(
        texts_by_id(rows), 50
    )


@pytest.mark.parametrize("width", [50, 9])
def test_matches_brute_force_when_skewed_groups_are_split(spark, as_if_huge, width):
    spark.conf.set("spark.costloom.hotKeyRows", "30")
    texts = dict(make_overlapping_texts())
    assert collect_deduplicated(
        documents(spark, texts), width, 2000, 600
    ) == brute_force_deduplicate(texts, width)


def test_removal_requires_full_window_match_in_one_earlier_document(spark):
    texts = dict(
        enumerate(
            ["abcde", "fghij", "cdefgh", "xyzwv xyzwv", "-abcd-fghij-", "ab", "ab"]
        )
    )
    deduplicated_texts = [
        row[3].decode() for row in collect_deduplicated(documents(spark, texts), 5)
    ]
    assert deduplicated_texts == [
        "abcde",
        "fghij",
        "cdefgh",
        "xyzwv xyzwv",
        "-abcd--",
        "ab",
        "ab",
    ]


def test_handles_empty_input(no_documents):
    assert collect_deduplicated(no_documents) == []
