"""Tests that jobs resumed after a crash, or rerun, produce the same tables as one clean run."""

from datetime import date
from pathlib import Path

import pytest

from costloom.features import history, prepare, store
from costloom.ingest import incremental
from costloom.ingest.sql import (
    ACCEPTED_CLAIMS,
    MERGED_PATIENTS,
    LATEST_CLAIMS,
    REJECTED_LINES,
)
from costloom.plans import flows
from costloom.plans.sql import DELIVERED_FEATURES
from costloom.schema import FEATURE_TABLE, PREPARED_TABLE
from costloom.scoring import batch
from costloom.sources.csv_files import unpack_archive
from costloom.sources.tables import LoadWindowView, ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.tracking.registry import copy_registry, load_latest
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    utc,
)


@pytest.fixture
def tables(spark, odd_dir):
    return ParquetFolder(spark, odd_dir)


def get_table_files(warehouse, table):
    return set(warehouse.read(table).inputFiles())


def test_crash_before_ledger_write_does_not_lose_or_duplicate_rows(
    warehouse, tables, stop_before
):
    archive_df = tables.read("csv_lines")
    incremental.append_deliveries(warehouse, archive_df.filter("delivery_id = 11"))
    stop_before("replace", incremental.LEDGER_TABLE)
    with pytest.raises(Stop):
        incremental.append_deliveries(warehouse, archive_df.filter("delivery_id < 13"))
    incremental.append_deliveries(warehouse, archive_df)
    assert incremental.append_deliveries(warehouse, archive_df).files == 0
    claims_df = warehouse.read("claims").filter("loaded_at IS NOT NULL")
    assert_matches_sql(
        claims_df.drop("file", "loaded_at", "load_no"), tables.folder, ACCEPTED_CLAIMS
    )
    expected = run_sql(tables.folder, REJECTED_LINES)
    quarantined_df = warehouse.read(incremental.REJECTED_TABLE).select(
        *expected.column_names
    )
    assert expected.num_rows > 0
    assert_same_rows(quarantined_df, expected)


def test_claim_batch_merge_is_order_independent_and_idempotent(
    warehouse, tables, stop_before
):
    claims_df = tables.read("claims")
    batches = {
        1: claims_df.filter("encounter_id <=> 3"),
        2: claims_df.filter("NOT encounter_id <=> 3"),
    }
    stop_before("replace", incremental.CURRENT_CLAIMS_TABLE)
    with pytest.raises(Stop):
        incremental.merge_claims(warehouse, batches[2], 2)
    for batch_no in (2, 1, 2):
        incremental.merge_claims(warehouse, batches[batch_no], batch_no)
    assert_matches_sql(
        warehouse.read(incremental.CURRENT_CLAIMS_TABLE), tables.folder, LATEST_CLAIMS
    )
    quarantined_df = warehouse.read("current_claims_quarantine").drop("batch_no")
    assert_same_rows(quarantined_df, claims_df.filter("claim_id IS NULL"))


def test_patient_file_merge_is_idempotent(warehouse, tables):
    table = incremental.open_current_patients_table(warehouse)
    table.overwrite(prepare.get_latest_patients(tables).drop("loaded_at"))
    for _ in range(2):
        incremental.merge_patient_files(warehouse, tables.read("csv_lines"))
    expected = run_sql(tables.folder, MERGED_PATIENTS).drop_columns("merge_action")
    assert_same_rows(table.read(), expected)
    reasons_df = (
        warehouse.read("current_patients_quarantine").select("reason").distinct()
    )
    assert collect_sorted_rows(reasons_df) == [
        ("bad_value",),
        ("malformed",),
        ("no_id",),
    ]


def test_feature_merge_crash_before_watermark_update_does_not_double_count(
    warehouse, tables, stop_before
):
    for year in (2020, 2021, 2023):
        store.merge_new_loads(warehouse, tables, date(year, 1, 1))
    stop_before("set_properties", FEATURE_TABLE)
    with pytest.raises(Stop):
        store.merge_new_loads(warehouse, tables, date(2024, 1, 1))
    store.merge_new_loads(warehouse, tables, date(2023, 3, 1))
    store.merge_new_loads(warehouse, tables, date(2026, 1, 1))
    assert (
        collect_sorted_rows(store.merge_new_loads(warehouse, tables, date(2026, 1, 1)))
        == []
    )
    assert_same_rows(
        warehouse.read(FEATURE_TABLE), prepare.build_patient_features(tables)
    )
    assert store.get_merge_watermark(warehouse) == utc("2026-01-01")
    assert warehouse.description(FEATURE_TABLE) == "patient features"


def test_backfill_skips_existing_dates_unless_rewrite_is_set(warehouse, tables):
    dates = [date(2021, 1, 1), date(2023, 1, 1), date(2025, 1, 1)]
    history.backfill_snapshots(warehouse, tables, dates[1:2])
    middle_date_files = get_table_files(warehouse, history.SNAPSHOT_TABLE)
    assert history.backfill_snapshots(warehouse, tables, dates) == dates[::2]
    other_date_files = (
        get_table_files(warehouse, history.SNAPSHOT_TABLE) - middle_date_files
    )

    history.backfill_snapshots(warehouse, tables, dates[1:2], rewrite=True)
    files_after = get_table_files(warehouse, history.SNAPSHOT_TABLE)
    assert other_date_files < files_after and not middle_date_files & files_after
    expected_df = history.build_feature_snapshots(tables, dates)
    assert_same_rows(
        warehouse.read(history.SNAPSHOT_TABLE).select(*expected_df.columns), expected_df
    )


def test_overwriting_one_score_date_preserves_other_partitions(warehouse, tables):
    dates = [date(2024, 1, 1), date(2025, 1, 1)]
    batch.backfill_history(warehouse, tables, dates, tables)
    rows_before = collect_sorted_rows(warehouse.read(batch.HISTORY_TABLE))
    preserved_files = {
        file
        for file in get_table_files(warehouse, batch.HISTORY_TABLE)
        if "=2024-01-01" in file
    }
    batch.backfill_history(warehouse, tables, dates[1:], tables)
    assert preserved_files and preserved_files < get_table_files(
        warehouse, batch.HISTORY_TABLE
    )
    assert collect_sorted_rows(warehouse.read(batch.HISTORY_TABLE)) == rows_before


def test_overwriting_partition_with_empty_result_removes_stale_rows(warehouse, tables):
    dates = [date(2024, 1, 1), date(2025, 1, 1)]
    batch.backfill_history(warehouse, tables, dates, tables)
    history.backfill_snapshots(warehouse, tables, dates)

    warehouse.replace("model_versions", tables.read("model_versions").limit(0))
    batch.backfill_history(warehouse, tables, dates[1:])
    history.backfill_snapshots(
        warehouse, LoadWindowView(tables, since=dates[1]), dates[1:], rewrite=True
    )
    for table in (batch.HISTORY_TABLE, history.SNAPSHOT_TABLE):
        assert {row[-1] for row in warehouse.read(table).collect()} == {dates[0]}


def test_incremental_rescoring_matches_full_scoring_and_is_idempotent(
    warehouse, tables
):
    current_features_df = prepare.build_patient_features(tables)
    earlier_features_df = prepare.build_patient_features(
        LoadWindowView(tables, before=date(2022, 1, 1))
    )
    for features_df in (earlier_features_df, current_features_df):
        batch.rescore_changed(warehouse, features_df, tables)
    assert (
        collect_sorted_rows(
            batch.rescore_changed(warehouse, current_features_df, tables)
        )
        == []
    )
    expected_df = batch.score_with_version(current_features_df, load_latest(tables))
    assert_same_rows(
        warehouse.read(batch.CURRENT_PREDICTIONS).select(*expected_df.columns),
        expected_df,
    )


def test_feature_flow_resumes_without_repeating_ingestion(
    spark, tables, tmp_path, stop_before
):
    source_dir = str(tmp_path / "csv")
    warehouse_dir = str(tmp_path / "warehouse")
    unpack_archive(tables.read("csv_lines"), source_dir)
    crashed_warehouse = Warehouse(spark, warehouse_dir, "stopped_flow")
    stop_before("replace", PREPARED_TABLE)
    with pytest.raises(Stop):
        flows.features_from_csv(crashed_warehouse, "2025-01-01", source_dir)
    ingested_files = get_table_files(crashed_warehouse, "claims")

    restarted_warehouse = Warehouse(spark, warehouse_dir, "restarted_flow")
    flows.features_from_csv(restarted_warehouse, "2025-01-01", source_dir)
    assert get_table_files(restarted_warehouse, "claims") == ingested_files
    assert_matches_sql(
        restarted_warehouse.read(FEATURE_TABLE), tables.folder, DELIVERED_FEATURES
    )
