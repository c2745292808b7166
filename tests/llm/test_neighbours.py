import math

import numpy as np
import pytest

from costloom.llm.neighbours import top_k, build_voronoi_tiles
from tests.support import assert_same_rows, collect_sorted_rows


def make_vectors_df(spark, rows, element_type="long"):
    df = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )
    return df.selectExpr("*", "1 AS cell", "2 AS score", "3 AS block")


def brute_force_knn(queries, candidates, k, exclude_self=True):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        ]
        top_ranked = enumerate(sorted(scores)[:k], 1)
        neighbours += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_ranked
        ]
    return neighbours


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = 200 * np.vstack([np.eye(4), -np.eye(4)])[rng.integers(0, 8, count)]
    return list(
        enumerate((centres + rng.integers(-8, 8, (count, 4))).astype(int).tolist())
    )


def make_tied_vectors(count):
    vectors = np.random.default_rng(1).integers(-2, 3, (count, 3))
    vectors[::3] = [1, 1, 0]
    vectors[5] = 0
    return list(enumerate(vectors.tolist()))


@pytest.mark.parametrize(
    "rows",
    [make_clustered_vectors(600), make_tied_vectors(300)],
    ids=["clusters", "ties"],
)
def test_matches_brute_force_across_many_tiles(spark, rows):
    queries = rows[::5]
    neighbours_df = top_k(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 5, True, 10, 50
    )
    assert collect_sorted_rows(neighbours_df) == collect_sorted_rows(
        brute_force_knn(queries, rows, 5)
    )


def test_voronoi_tiling_prunes_candidates_per_query_group(spark):
    rows = make_clustered_vectors(800)
    vectors_df = make_vectors_df(spark, rows).select("vec_id", "embedding")
    queries_df, candidates_df = build_voronoi_tiles(
        vectors_df, vectors_df, k=5, tile_queries=100, tile_candidates=10**6
    )
    n_groups = queries_df.select("group", "split").distinct().count()
    assert n_groups >= 8 and candidates_df.count() < 0.35 * n_groups * len(rows)


def test_large_integers_are_scored_exactly(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3]), (4, [-(2**62), 0])]
    neighbours_df = top_k(
        make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows), 3
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 3, 2**62 + 3),
        (1, 2, 2, 2**62 + 2),
        (1, 3, 4, -(2**63)),
    ]


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [0.5, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, 1.0, 4.0])]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None, 9.0]),
        (7, [math.nan]),
        (8, [math.inf]),
        (2, [1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, valid_rows + invalid_rows + valid_rows[:1], "double"
    )
    neighbours_df = top_k(vectors_df, vectors_df, 9, exclude_self=False)
    assert_same_rows(
        neighbours_df, brute_force_knn(valid_rows, valid_rows, 9, exclude_self=False)
    )


def test_returns_no_neighbours_for_empty_inputs_or_single_vector(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries_df, candidates_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        neighbours_df = top_k(queries_df, candidates_df, 3)
        assert (neighbours_df.columns, neighbours_df.count()) == (
            ["query_id", "rank", "vec_id", "score"],
            0,
        )
