import json

import pytest

from costloom.boosting.cells import AggregatedExamples
from costloom.boosting.learners import Plan
from costloom.errors import NoCandidateError, ModelNotFoundError
from costloom.features import prepare
from costloom.operators.metrics import rmse
from costloom.schema import FEATURES, MODEL_NAME, PREDICTIONS_TABLE
from costloom.scoring import queries as scoring
from costloom.scoring.batch import score_prepared
from costloom.sources.tables import ParquetFolder
from costloom.tracking import purge, queries, recording, registry
from costloom.tracking.recording import load_model
from costloom.training.fits import fit_and_save
from tests.odd_tables import make_edge_case_tables
from tests.support import Stop, assert_same_rows, collect_sorted_rows, utc, write_tables


@pytest.fixture
def tables(spark, odd_dir):
    return ParquetFolder(spark, odd_dir)


def test_missing_experiments_are_created_once(spark, odd_dir):
    result = queries.ensure_experiments(spark, odd_dir).collect()
    existing = [
        (row["experiment_name"], row["experiment_id"], row["lifecycle"], False)
        for row in make_edge_case_tables()["experiments"]
    ]
    assert collect_sorted_rows(
        row for row in result if not row.created
    ) == collect_sorted_rows(existing)
    [created] = [row for row in result if row.created]
    assert (created.experiment_name, created.lifecycle) == (
        "/Shared/brand-new",
        "active",
    )
    assert len({row.experiment_id for row in result}) == len(result)


def test_model_save_and_load_round_trip(warehouse, tables):
    examples_df = prepare.with_split(prepare.build_examples(tables))
    fit, run_id = fit_and_save(warehouse, examples_df, Plan(2, max_depth=3))
    assert fit.model.split_features() and load_model(warehouse, run_id) == fit.model
    [(input_example,)] = warehouse.read("run_models").select("input_example").collect()
    assert [tuple(json.loads(row)) for row in input_example] == [FEATURES] * 5


def test_registering_best_runs_is_idempotent(warehouse, tables):
    registry.copy_registry(tables, warehouse)
    first = registry.register_lowest_losses(
        warehouse, tables, by_address=True
    ).collect()
    second = registry.register_lowest_losses(
        warehouse, tables, by_address=True
    ).collect()
    assert collect_sorted_rows(second) == collect_sorted_rows(
        (*row[:-1], False) for row in first
    )
    stored_df = warehouse.read("model_versions")
    original_df = tables.read("model_versions")
    assert (
        stored_df.count() - original_df.count() == sum(row.created for row in first) > 0
    )
    assert original_df.exceptAll(stored_df).isEmpty()


def test_register_best_raises_on_unknown_experiment_or_no_candidates(warehouse, tables):
    with pytest.raises(
        NoCandidateError, match="there is no experiment '/Shared/other'"
    ):
        registry.register_best(warehouse, tables, "other")
    with pytest.raises(NoCandidateError, match="no active run"):
        registry.register_best(warehouse, tables, "unused")
    assert not warehouse.exists("model_versions")


@pytest.mark.parametrize(
    "job", [registry.register_best, registry.register_lowest_losses]
)
def test_run_without_model_is_rejected_and_latest_version_is_unchanged(
    warehouse, tables, job
):
    versions_df = tables.read("model_versions")
    warehouse.replace(
        "model_versions", versions_df.withColumn("run_id", versions_df["source_uri"])
    )
    current_version = registry.load_latest(warehouse)
    with pytest.raises(ModelNotFoundError, match="nothing was registered"):
        job(warehouse, tables)
    assert warehouse.read("model_versions").count() == versions_df.count()
    assert registry.load_latest(warehouse) == current_version


def test_loading_version_with_externally_stored_model_raises(warehouse, tables, caplog):
    registry.register_best(warehouse, tables, by_address=True)
    assert "by address alone" in caplog.text
    with pytest.raises(ModelNotFoundError, match="not stored here"):
        registry.load_latest(warehouse)


def test_scoring_requires_ready_model_version(spark, warehouse, tmp_path):
    rows_by_table = make_edge_case_tables()
    rows_by_table["model_versions"] = [
        row for row in rows_by_table["model_versions"] if row["version_no"] > 10
    ]
    folder = write_tables(tmp_path, **rows_by_table)
    with pytest.raises(ModelNotFoundError, match=MODEL_NAME):
        score_prepared(warehouse, ParquetFolder(spark, folder))
    assert not warehouse.exists(PREDICTIONS_TABLE)
    assert collect_sorted_rows(scoring.champion_challenger(spark, folder)) == []
    assert collect_sorted_rows(scoring.backfill_predictions(spark, folder)) == []


@pytest.fixture
def failed_alike(spark, warehouse, tables, tmp_path):
    """Seed the warehouse with prepared data and three failed five-tree runs, and return the run IDs."""
    run_ids = ["a", "b", "c"]
    common_fields = {
        "experiment_id": 0,
        "lifecycle": "active",
        "started_at": utc("2024-01-01"),
    }
    folder = write_tables(
        tmp_path,
        experiments=make_edge_case_tables()["experiments"],
        runs=[
            {"run_id": run_id, "run_status": "FAILED", **common_fields}
            for run_id in run_ids
        ],
        run_params=[
            {"run_id": run_id, "param": name, "param_value": value}
            for run_id in run_ids
            for name, value in [("n_estimators", "5"), ("max_depth", "3")]
        ],
    )
    recording.copy_run_store(warehouse, ParquetFolder(spark, folder))
    prepare.prepare(warehouse, tables)
    return run_ids


def test_interrupted_purge_completes_on_retry_and_is_idempotent(
    warehouse, tables, stop_before
):
    recording.copy_run_store(warehouse, tables)
    stop_before("replace_divided", "run_metrics")
    with pytest.raises(Stop):
        purge.purge_runs(warehouse, tables)
    purged_count = sum(
        row.purged_runs for row in purge.purge_runs(warehouse, tables).collect()
    )
    purged_df = tables.read("runs").join(warehouse.read("runs"), "run_id", "left_anti")
    assert purged_df.count() == purged_count > 0
    for name in ("run_params", "run_metrics"):
        expected_df = tables.read(name).join(purged_df, "run_id", "left_anti")
        assert_same_rows(warehouse.read(name).drop("write_id"), expected_df)
    assert not any(
        row.purged_runs for row in purge.purge_runs(warehouse, tables).collect()
    )
