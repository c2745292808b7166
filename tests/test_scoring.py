import math
import random
import statistics
from itertools import permutations

import pytest

from costloom.boosting.model import Node, TreeModel
from costloom.errors import ModelNotFoundError
from costloom.features import prepare, store
from costloom.schema import FEATURES, PATIENT_KEY, LABEL, PREDICTIONS_TABLE
from costloom.scoring import batch, evaluation, intervals, queries
from costloom.scoring.explanations import compute_feature_contributions
from costloom.sources.tables import ParquetFolder
from costloom.tracking.registry import ModelVersion, load_latest, load_latest_versions
from tests import brute_force
from tests.odd_tables import random_tree
from tests.support import assert_same_rows, collect_sorted_rows, write_tables

SINGLE_SPLIT_MODEL = TreeModel(
    (),
    100.0,
    (
        Node(0, 0, "claimcount", 1.0, 1, 2, True, 1.0),
        Node(0, 1, leaf_value=0.0),
        Node(0, 2, leaf_value=40.0),
    ),
)


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(5)
    feature_names = ["ClaimCount", *FEATURES[1:4], "unknown"]
    nodes = [
        Node(*node) for i in range(8) for node in random_tree(rng, i, feature_names)
    ]
    model = TreeModel((), 3.0, tuple(nodes))
    patients = [{name: rng.randint(0, 6) for name in FEATURES} for _ in range(6)]

    def coalition_value(patient, coalition):
        fixed_features = {name: patient[name] for name in coalition}
        return statistics.fmean(
            brute_force.predict(model, background | fixed_features)
            for background in patients
        )

    expected = []
    for i, patient in enumerate(patients):
        for name in FEATURES:
            coalitions = [
                order[: order.index(name)] for order in permutations(FEATURES)
            ]
            marginals = {
                c: coalition_value(patient, (*c, name)) - coalition_value(patient, c)
                for c in set(coalitions)
            }
            base_and_prediction = coalition_value(patient, ()), coalition_value(
                patient, FEATURES
            )
            shapley_value = statistics.fmean(map(marginals.get, coalitions))
            expected.append(
                (str(i), name, patient[name], shapley_value, *base_and_prediction)
            )
    rows = [(str(i), *patient.values()) for i, patient in enumerate(patients)]
    actual = compute_feature_contributions(
        spark.createDataFrame(rows, store.FEATURE_SCHEMA), model
    ).collect()
    assert_same_rows(actual, expected)
    contributing_features = {row.feature for row in actual if row.contribution != 0}
    assert (
        len(contributing_features) > 2 and "procedurecount" not in contributing_features
    )


def test_base_value_and_contributions_sum_to_prediction(spark, small_dir):
    contributions_df = queries.explain_predictions(spark, small_dir)
    sums = (
        contributions_df.groupBy(PATIENT_KEY, "base_value", "prediction")
        .sum("contribution")
        .collect()
    )
    assert [row[1] + row[3] for row in sums] == pytest.approx(
        [row.prediction for row in sums]
    )
    assert sums[0].base_value == pytest.approx(
        statistics.fmean(row.prediction for row in sums)
    )


def test_prediction_interval_coverage_is_logged(spark, warehouse, learnable_dir):
    tables = ParquetFolder(spark, learnable_dir)
    version = ModelVersion("model", 1, "run", SINGLE_SPLIT_MODEL)
    bounds_df = intervals.calibrated_intervals(
        warehouse, prepare.prepare_patients(tables), version
    )
    test_rows = (
        prepare.build_examples(tables)
        .join(bounds_df, PATIENT_KEY)
        .filter("split_name = 'test'")
        .collect()
    )
    coverage = statistics.fmean(
        row.lower_bound <= row[LABEL] <= row.upper_bound for row in test_rows
    )
    metrics_df = warehouse.read("run_metrics").select(
        "run_id", "metric", "metric_value"
    )
    assert_same_rows(metrics_df, [("run", intervals.COVERAGE_METRIC, coverage)])
    assert 0.85 < coverage < 0.95


def test_rollback_is_idempotent_and_rejects_non_ready_versions(
    spark, warehouse, odd_dir
):
    tables = ParquetFolder(spark, odd_dir)
    latest, previous = load_latest_versions(tables, "patient-cost-model", 2)
    batch.store_predictions(warehouse, prepare.build_patient_features(tables), latest)
    batch.roll_back(warehouse, previous.version_no, tables)
    rolled_back_rows = collect_sorted_rows(warehouse.read(PREDICTIONS_TABLE))
    assert {row[-2] for row in rolled_back_rows} == {previous.version_no}
    for version_no in (12, 999):
        with pytest.raises(ModelNotFoundError, match=f"no READY version {version_no}"):
            batch.roll_back(warehouse, version_no, tables)
    batch.roll_back(warehouse, previous.version_no, tables)
    assert collect_sorted_rows(warehouse.read(PREDICTIONS_TABLE)) == rolled_back_rows
    assert load_latest(tables) == latest


def test_source_outage_impact_matches_hand_computed_values(spark):
    rows = [("a", 2, 1, 1, 1, 1, 140.0), ("b", 0, 1, 1, 1, 1, 130.0)]
    examples_df = spark.createDataFrame(rows, [PATIENT_KEY, *FEATURES, LABEL])
    impact_df = evaluation.outage_impact(examples_df, SINGLE_SPLIT_MODEL)
    baseline_rmse = math.sqrt(30**2 / 2)
    other_sources = ("immunizations", "encounters", "medications", "patient_procedures")
    claims_row = ("claims", 2, baseline_rmse, math.sqrt((40**2 + 30**2) / 2), -20.0)
    assert_same_rows(
        impact_df,
        [
            claims_row,
            *[(name, 2, baseline_rmse, baseline_rmse, 0.0) for name in other_sources],
        ],
    )


def test_feature_table_staleness_matches_hand_computed_values(
    spark, warehouse, tmp_path
):
    tables_dir = write_tables(
        tmp_path,
        patients=[{"id": key} for key in "abc"],
        claims=[{"patientid": key} for key in "aaabccx"],
    )
    table = store.open_feature_table(warehouse)
    table.overwrite(
        spark.createDataFrame(
            [(key, 1, 0, 0, 0, 0) for key in "ab"], [PATIENT_KEY, *FEATURES]
        )
    )
    expected = [
        ("claimcount", 3, 1, 1, 4),
        *[(name, 3, 1, 0, 0) for name in FEATURES[1:]],
    ]
    assert_same_rows(
        store.measure_staleness(table, ParquetFolder(spark, tables_dir)), expected
    )
