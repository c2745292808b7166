"""Tests for multi-job flows. All patient records and CSV files are synthetic."""

import pytest

from costloom.errors import (
    SourceFilesNotFoundError,
    TableNotFoundError,
    SchemaMismatchError,
)
from costloom.features import prepare, store
from costloom.ingest import incremental
from costloom.plans import flows
from costloom.plans.queries import retrain_and_promote
from costloom.schema import FEATURE_TABLE, MODEL_NAME, PREDICTIONS_TABLE, PREPARED_TABLE
from costloom.scoring import batch
from costloom.sources.keyed import REWRITE_BYTES_SETTING
from costloom.sources.tables import ParquetFolder
from costloom.tracking.recording import copy_run_store
from costloom.tracking.registry import copy_registry, load_latest, load_latest_versions
from tests.support import Stop, assert_same_rows, collect_sorted_rows, settings

SOURCES = ("claims", "immunizations", "encounters", "medications", "procedures")


@pytest.fixture
def tables(spark, odd_dir):
    return ParquetFolder(spark, odd_dir)


def write_source_files(source_dir, file, **lines_by_table):
    for table, lines in lines_by_table.items():
        (source_dir / table).mkdir(exist_ok=True)
        (source_dir / table / file).write_text("\n".join(lines))


@pytest.fixture
def csv_folder(tmp_path):
    """Write CSV files for 100 patients whose cost is 100 times their per-source event count."""
    patients = [f"p{i},{100 * (i % 4)}" for i in range(100)]
    events = [f"p{i},p{i}" for i in range(100) for _ in range(i % 4)]
    sources = dict.fromkeys(SOURCES, ["patient,patientid", *events, "early,early"])
    write_source_files(
        tmp_path,
        "first night.csv",
        patients=["id,healthcare_coverage", *patients],
        **sources,
    )
    return tmp_path


def write_second_batch(source_dir):
    write_source_files(
        source_dir,
        "second [1].csv",
        patients=["Id,BirthDate", "early,", "p5,", "unborn,1987-02-30"],
        claims=["patientid", "p1", "nobody"],
        procedures=["PATIENT", "p2", "", "p2"],
    )


def test_incremental_merge_rejects_full_refresh_tables(warehouse, csv_folder):
    flows.features_from_csv(warehouse, "today", str(csv_folder))
    with pytest.raises(SchemaMismatchError, match="has no loaded_at"):
        store.merge_new_loads(warehouse)


def test_csv_training_flow_resumes_after_crash(warehouse, csv_folder, stop_before):
    stop_before("append", "model_versions")
    with pytest.raises(Stop):
        flows.model_from_csv(warehouse, "today", str(csv_folder), n_trials=2)
    files_before = {
        table: warehouse.read(table).inputFiles()
        for table in ("claims", PREPARED_TABLE, "runs")
    }

    result = flows.model_from_csv(warehouse, "today", str(csv_folder), n_trials=2)
    assert files_before == {
        table: warehouse.read(table).inputFiles() for table in files_before
    }
    assert load_latest(warehouse)[1:3] == (1, result.registration.run_id)
    assert result.registration.metric_value < 10
    assert (
        warehouse.read(PREPARED_TABLE).filter("procedurecount <> claimcount").isEmpty()
    )


def test_training_fails_on_missing_source(warehouse, tables, tmp_path):
    write_source_files(
        tmp_path,
        "1.csv",
        patients=["id", "a"],
        **dict.fromkeys(SOURCES[:-1], ["patient"]),
    )
    with pytest.raises(SourceFilesNotFoundError, match="patient_procedures"):
        flows.model_from_csv(warehouse, "today", str(tmp_path))
    copy_registry(tables, warehouse)
    with pytest.raises(TableNotFoundError, match="patient_procedures"):
        flows.promote_if_better(warehouse, "today")
    assert not warehouse.exists("runs")


def test_challenger_is_registered_once_and_only_if_it_is_better(
    warehouse, tables, csv_folder, stop_before
):
    incremental.append_files(warehouse, str(csv_folder))
    copy_registry(tables, warehouse)
    stop_before("replace", PREDICTIONS_TABLE)
    with pytest.raises(Stop):
        flows.promote_if_better(warehouse, "monday", n_trials=1)
    first_result = flows.promote_if_better(warehouse, "monday", n_trials=1)
    assert first_result.challenger_rmse < first_result.champion_rmse and first_result[
        2:
    ] == (True, 13)

    second_result = flows.promote_if_better(warehouse, "tuesday", n_trials=1)
    assert (
        second_result.challenger_rmse == second_result.champion_rmse
        and second_result[2:] == (False, 13)
    )
    assert warehouse.read("runs").count() == 2
    assert (
        warehouse.read("model_versions").count()
        == tables.read("model_versions").count() + 1
    )
    assert collect_sorted_rows(
        warehouse.read(PREDICTIONS_TABLE).select("version_no").distinct()
    ) == [(13,)]


def test_promotion_scores_every_patient_once(spark, learnable_dir):
    rows = retrain_and_promote(spark, learnable_dir).collect()
    assert len({row.patientid for row in rows}) == len(rows) == 901
    [(champion_rmse, challenger_rmse, promoted, version_no)] = {
        row[1:5] for row in rows
    }
    assert challenger_rmse < champion_rmse / 2 and (promoted, version_no) == (True, 13)


def test_nightly_flow_recovers_from_crash_in_each_step_and_is_idempotent(
    warehouse, tables, csv_folder, stop_before
):
    flows.take_deliveries(warehouse, str(csv_folder), tables)
    write_second_batch(csv_folder)
    output_tables = (incremental.LEDGER_TABLE, FEATURE_TABLE, PREDICTIONS_TABLE)
    for table in output_tables:
        stop_before("set_properties" if table == FEATURE_TABLE else "replace", table)
        with pytest.raises(Stop):
            flows.take_deliveries(warehouse, str(csv_folder), tables)
    flows.take_deliveries(warehouse, str(csv_folder), tables)
    expected_df = batch.score_with_version(
        prepare.build_patient_features(warehouse), load_latest(tables)
    )
    assert_same_rows(
        warehouse.read(PREDICTIONS_TABLE).select(*expected_df.columns), expected_df
    )
    assert warehouse.read("claims").count() == 153
    quarantined_df = warehouse.read(incremental.REJECTED_TABLE).select(
        "line_no", "line_text"
    )
    assert collect_sorted_rows(quarantined_df) == [(4, "unborn,1987-02-30")]

    files_before = {
        table: warehouse.read(table).inputFiles() for table in output_tables
    }
    assert flows.take_deliveries(warehouse, str(csv_folder), tables).files == 0
    assert files_before == {
        table: warehouse.read(table).inputFiles() for table in output_tables
    }


def test_full_scoring_nightly_flow_and_rollback_share_predictions_table(
    warehouse, tables, csv_folder
):
    incremental.append_files(warehouse, str(csv_folder))
    prepare.prepare(warehouse)
    batch.score_prepared(warehouse, tables)
    write_second_batch(csv_folder)
    with settings(warehouse.spark, {REWRITE_BYTES_SETTING: "0"}):
        flows.take_deliveries(warehouse, str(csv_folder), tables)
    latest, previous = (
        version.version_no for version in load_latest_versions(tables, MODEL_NAME, 2)
    )
    grouped_changes = batch.roll_back(warehouse, previous, tables).groupBy(
        "from_version", "version_no"
    )
    assert collect_sorted_rows(grouped_changes.count()) == [(latest, previous, 101)]
