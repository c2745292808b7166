"""Tests that each query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from costloom.features.queries import feature_drift, prepared_data_profile
from tests.odd_tables import make_edge_case_tables
from tests.stated_queries import REFERENCE_SQL
from tests.support import assert_matches_sql, write_tables

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    model_versions = make_edge_case_tables()["model_versions"]
    return write_tables(tmp_path_factory.mktemp("empty"), model_versions=model_versions)


@parametrize_queries
def test_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, REFERENCE_SQL[query])


@parametrize_queries
@pytest.mark.usefixtures("as_if_huge")
def test_on_edge_case_tables_with_skew_handling(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])


@parametrize_queries
def test_on_empty_tables(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    fixed_row_counts = {prepared_data_profile: 7, feature_drift: 25}
    if query in fixed_row_counts:
        assert result_df.count() == fixed_row_counts[query]
    else:
        assert_matches_sql(result_df, empty_dir, REFERENCE_SQL[query])
