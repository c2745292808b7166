"""Tests that approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from costloom.features import queries as features
from costloom.features.sql import WITH_EVENTS, WITH_PREPARED
from costloom.scoring import queries as scoring
from costloom.scoring.sql import WITH_SCORED_EXAMPLES
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_percentile(sorted_values, percentile, estimate, tolerance):
    count = len(sorted_values)
    quantile = percentile / 100
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank, "the estimate is not one of the values"
    assert (
        lower_rank <= (quantile + tolerance) * count + 1
        and upper_rank >= (quantile - tolerance) * count - 1
    )


def test_feature_percentiles(spark, folder):
    examples = run_sql(
        folder, f"{WITH_PREPARED} SELECT COLUMNS('count$|coverage$') FROM examples"
    )
    values_by_column = {
        name: sorted(column) for name, column in examples.to_pydict().items()
    }
    estimates = features.approx_feature_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (name, percentile) for name in values_by_column for percentile in range(1, 100)
    )
    for name, percentile, count, estimate in estimates:
        assert count == examples.num_rows
        assert_near_percentile(values_by_column[name], percentile, estimate, 0.002)


def test_error_percentiles(spark, folder):
    errors_by_county = defaultdict(list)
    exact_sql = (
        "SELECT coalesce(county, 'unknown'), abs(prediction - label) FROM scored"
    )
    for county, error in sorted(
        collect_sorted_rows(run_sql(folder, f"{WITH_SCORED_EXAMPLES} {exact_sql}"))
    ):
        errors_by_county[county].append(error)
    estimates = scoring.approx_error_quantiles(spark, folder).collect()
    assert len(estimates) == 3 * len(errors_by_county)
    for county, percentile, count, estimate in estimates:
        assert count == len(errors_by_county[county])
        assert_near_percentile(errors_by_county[county], percentile, estimate, 0.005)


def test_active_patients(spark, folder):
    exact_sql = f"""{WITH_EVENTS}
        SELECT coalesce(table_name, 'all'), date_trunc('month', start_at)::DATE AS event_month,
            count(*), count(DISTINCT patientid)
        FROM event_log WHERE patientid IS NOT NULL AND start_at IS NOT NULL
        GROUP BY GROUPING SETS ((table_name, event_month), (event_month))"""
    estimates = collect_sorted_rows(features.approx_active_patients(spark, folder))
    for approx_row, exact_row in zip(
        estimates, collect_sorted_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)


def test_hot_keys(spark, folder):
    exact_sql = f"""{WITH_EVENTS}
        SELECT table_name, patientid, count(*), (sum(count(*)) OVER (PARTITION BY table_name))::INT
        FROM event_log WHERE patientid IS NOT NULL GROUP BY 1, 2"""
    hot_keys = {
        row[:2]: row for row in features.approx_hot_keys(spark, folder).collect()
    }
    for table, key, count, total in collect_sorted_rows(run_sql(folder, exact_sql)):
        row = hot_keys.pop((table, key), None)
        if row is None:
            assert count <= 0.004 * total
        else:
            assert count >= 0.002 * total and row.source_rows == total
            assert abs(row.row_estimate - count) <= 0.002 * total
    assert not hot_keys


def test_bootstrap_interval(spark, folder):
    exact_result = run_sql(
        folder, f"{WITH_SCORED_EXAMPLES} SELECT (prediction - label) ^ 2 FROM scored"
    )
    squared_errors = exact_result.column(0).to_numpy()
    rmse = np.sqrt(squared_errors.mean())
    std_error = squared_errors.std() / (2 * rmse * np.sqrt(len(squared_errors)))
    [interval] = scoring.bootstrap_rmse_interval(spark, folder).collect()
    assert (interval.example_count, interval.rmse) == (
        len(squared_errors),
        pytest.approx(rmse),
    )
    assert interval.rmse_low == pytest.approx(rmse - 1.96 * std_error, abs=std_error)
    assert interval.rmse_high == pytest.approx(rmse + 1.96 * std_error, abs=std_error)
