"""Test training queries against brute-force references if exact, otherwise on held-out accuracy."""

import math
import statistics

import numpy as np
import pytest

from costloom.features.sql import WITH_PREPARED
from costloom.plans.queries import retrain_register_score
from costloom.schema import FEATURES, PATIENT_KEY, LABEL
from costloom.sources.tables import ParquetFolder
from costloom.tracking.registry import load_latest
from costloom.training import queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    utc,
    write_tables,
)


@pytest.fixture(params=["learnable_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_examples(folder):
    return run_sql(folder, f"{WITH_PREPARED} FROM examples").to_pylist()


def count_patients(folder):
    return run_sql(
        folder, "SELECT DISTINCT id FROM patients WHERE id IS NOT NULL"
    ).num_rows


def error(examples, predictions):
    return math.sqrt(
        statistics.fmean(
            (predictions[e[PATIENT_KEY]] - e[LABEL]) ** 2 for e in examples
        )
    )


def relative_test_error(folder, result, prediction_col="prediction"):
    """Return the ratio of the test RMSE to that of a baseline predicting the mean training label."""
    examples = load_examples(folder)
    rows_by_patient = {row[PATIENT_KEY]: row for row in result}
    assert len(rows_by_patient) == len(result) == count_patients(folder)
    assert all(
        rows_by_patient[example[PATIENT_KEY]].split_name == example["split_name"]
        for example in examples
    )
    train, test = (
        [e for e in examples if e["split_name"] == name] for name in ("train", "test")
    )
    baseline = dict.fromkeys(
        rows_by_patient, statistics.fmean(example[LABEL] for example in train)
    )
    return error(
        test, {key: row[prediction_col] for key, row in rows_by_patient.items()}
    ) / error(test, baseline)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_exact_trees_match_brute_force(spark, odd_dir, data_dir, tables):
    folder = odd_dir if tables == "odd" else f"{data_dir}/{tables}"
    examples = load_examples(folder)
    features = [tuple(example[name] for name in FEATURES) for example in examples]
    predictions = brute_force.boost(
        features, [example[LABEL] for example in examples], 5, 3
    )
    expected = dict(
        zip([example[PATIENT_KEY] for example in examples], predictions, strict=True)
    )
    assert_same_rows(queries.boost_exact_trees(spark, folder), expected.items())


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"], indirect=True)
def test_refreshed_leaves_match_brute_force(spark, folder):
    model = load_latest(ParquetFolder(spark, folder)).model
    expected = brute_force.refit_leaves(model, load_examples(folder), LABEL)
    assert_same_rows(queries.refresh_leaf_values(spark, folder), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"], indirect=True)
def test_linear_baseline_matches_least_squares(spark, folder):
    train = [
        example for example in load_examples(folder) if example["split_name"] == "train"
    ]
    design_matrix = np.array(
        [[1, *[example[name] for name in FEATURES]] for example in train]
    )
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, [example[LABEL] for example in train])[0]
    )
    predictions = dict(
        queries.fit_linear_baseline(spark, folder).drop("split_name").collect()
    )
    assert len(predictions) == count_patients(folder)
    assert [predictions[example[PATIENT_KEY]] for example in train] == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize(
    "query", [queries.boost_exact_trees, queries.fit_linear_baseline]
)
def test_returns_no_rows_without_examples(spark, tmp_path, query):
    folder = write_tables(
        tmp_path, patients=[{"id": "a", "loaded_at": utc("2020-01-01")}]
    )
    assert collect_sorted_rows(query(spark, folder)) == []


def test_saved_model_beats_mean_baseline_on_test_split(spark, folder):
    result = queries.fit_boosted_trees(spark, folder).collect()
    assert relative_test_error(folder, result) < 0.65


def test_newly_registered_model_beats_mean_baseline_on_test_split(spark, learnable_dir):
    result = retrain_register_score(spark, learnable_dir).collect()
    assert {row.version_no for row in result} == {13}
    assert relative_test_error(learnable_dir, result) < 0.65


def test_patients_without_features_get_same_prediction(spark, folder):
    result = queries.fit_with_missing_features(spark, folder).collect()
    assert len({row.prediction for row in result if not row.features_found}) == 1
    assert relative_test_error(folder, result) < 0.75


def test_continued_boosting_improves_the_registered_model(spark, folder):
    result = queries.continue_boosting(spark, folder).collect()
    old_error = relative_test_error(folder, result, "old_prediction")
    assert relative_test_error(folder, result) < old_error


@pytest.mark.parametrize("folder", ["learnable_dir", "small_dir"], indirect=True)
def test_early_stopping_ends_five_trees_after_best_iteration(spark, folder):
    curve = sorted(queries.fit_with_early_stopping(spark, folder).collect())
    [best] = [point for point in curve if point.is_best]
    assert best == curve[-6] == min(curve, key=lambda point: point.val_rmse)
    assert best.val_rmse < statistics.pstdev(
        example[LABEL] for example in load_examples(folder)
    )


def test_forecast_is_rank_correlated_with_next_year_costs(spark, folder):
    forecasts_df = queries.fit_next_year_cost(spark, folder)
    actual_costs_sql = f"""{WITH_PREPARED}
        SELECT patientid, round(coalesce(
            sum(amount) FILTER (isfinite(amount) AND year(start_at) = 2024), 0), 2)
        FROM (SELECT patientid FROM examples
            INTERSECT SELECT patientid FROM event_log WHERE year(start_at) = 2023)
        LEFT JOIN claims USING (patientid) GROUP BY 1"""
    assert_same_rows(forecasts_df.drop("prediction"), run_sql(folder, actual_costs_sql))
    ranks = forecasts_df.drop(PATIENT_KEY).toPandas().rank()
    assert ranks.prediction.corr(ranks.actual_amount) > 0.1
