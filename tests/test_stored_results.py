"""Tests for the tables and models that queries persist as side effects."""

import math
import statistics
from collections import defaultdict

import pytest

from costloom.features import prepare
from costloom.schema import FEATURES, PATIENT_KEY, LABEL
from costloom.scoring.queries import evaluate_model_by_split
from costloom.sources.tables import ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.tracking.recording import load_model
from costloom.tracking.registry import load_latest
from costloom.training import fits, queries
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def known_warehouse(warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)


@pytest.fixture
def with_examples(spark, learnable_dir):
    examples_df = prepare.build_examples(ParquetFolder(spark, learnable_dir))
    return (
        lambda query: query(spark, learnable_dir)
        .join(examples_df, PATIENT_KEY)
        .collect()
    )


def compute_rmse_by_group(rows, *group_cols):
    squared_errors = defaultdict(list)
    for row in rows:
        squared_errors[tuple(row[name] for name in group_cols)].append(
            (row.prediction - row[LABEL]) ** 2
        )
    return [
        (*group, math.sqrt(statistics.fmean(values)))
        for group, values in squared_errors.items()
    ]


def load_saved_model(warehouse):
    [(run_id,)] = warehouse.read("run_models").select("run_id").collect()
    return load_model(warehouse, run_id)


def test_evaluation_logs_metrics_to_model_run(spark, warehouse, learnable_dir):
    metrics = evaluate_model_by_split(spark, learnable_dir).collect()
    run_id = load_latest(ParquetFolder(spark, learnable_dir)).run_id
    logged_df = warehouse.read("run_metrics").select("run_id", "metric", "metric_value")
    assert len(metrics) == 27
    assert_same_rows(
        logged_df, [(run_id, row.metric, row.metric_value) for row in metrics]
    )


def test_baseline_saves_weights_and_rmse(warehouse, with_examples):
    rows = with_examples(queries.fit_linear_baseline)
    assert_same_rows(
        warehouse.read(fits.BASELINE_ERRORS_TABLE),
        compute_rmse_by_group(rows, "split_name"),
    )
    weights = dict(warehouse.read(fits.BASELINE_WEIGHTS_TABLE).collect())
    expected = [
        weights["intercept"] + sum(weights[f] * row[f] for f in FEATURES)
        for row in rows
    ]
    assert [row.prediction for row in rows] == pytest.approx(expected)


def test_refreshed_model_is_saved(spark, warehouse, learnable_dir):
    leaves_df = queries.refresh_leaf_values(spark, learnable_dir)
    nodes = load_saved_model(warehouse).nodes
    saved_leaves = [
        (*node[:2], node.leaf_value) for node in nodes if node.feature is None
    ]
    assert_same_rows(leaves_df.select("tree_no", "node_no", "new_value"), saved_leaves)


def test_continued_boosting_saves_model(warehouse, with_examples):
    rows = with_examples(queries.continue_boosting)[:50]
    model = load_saved_model(warehouse)
    expected = [
        brute_force.predict(model, {f: row[f] for f in FEATURES}) for row in rows
    ]
    assert [row.prediction for row in rows] == pytest.approx(expected)
