"""Tests that incremental loads and merges avoid needless reprocessing. All rows are synthetic."""

from costloom.features import store
from costloom.ingest import incremental
from costloom.schema import FEATURE_TABLE, PATIENT_KEY
from costloom.sources.tables import LoadWindowView, ParquetFolder
from tests.support import (
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    utc,
    write_tables,
)

TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"


def test_incremental_read_skips_earlier_loads(spark, warehouse, tmp_path):
    historical_claims = [{PATIENT_KEY: "a", "loaded_at": utc("2024-01-01")}] * 50
    tables_dir = write_tables(tmp_path / "tables", claims=historical_claims)
    incremental.copy_sources(warehouse, ParquetFolder(spark, tables_dir))
    (tmp_path / "claims").mkdir()
    for load_date in ("2025-01-01", "2025-01-02"):
        (tmp_path / "claims" / f"{load_date}.csv").write_text("patientid\na\nb")
        incremental.append_files(warehouse, str(tmp_path), utc(load_date))
        assert (
            count_scanned_rows(
                LoadWindowView(warehouse, since=utc(load_date)).read("claims")
            )
            == 2
        )


def test_edge_case_rows_are_stored_and_counted_alongside_legacy_int96_loads(
    spark, warehouse, tmp_path
):
    load_ts = utc("2024-01-01")
    next_load_ts = utc("2024-01-01T00:00:00.000001")
    event_times = (
        "1000-01-01",
        "1582-10-10",
        "1969-12-31T23:59:59.999999",
        "9999-12-31",
    )
    claims = [
        {PATIENT_KEY: "a", "start_at": utc(ts), "loaded_at": load_ts}
        for ts in event_times
    ]
    claims += [
        claims[0],
        {PATIENT_KEY: None, "loaded_at": load_ts},
        {PATIENT_KEY: "a", "loaded_at": None},
    ]
    patients = [{"id": key, "loaded_at": load_ts} for key in ("a", "a", None)]
    tables = ParquetFolder(
        spark, write_tables(tmp_path, claims=claims, patients=patients)
    )
    with settings(spark, {TIMESTAMP_TYPE_SETTING: "INT96"}):
        incremental.copy_sources(warehouse, tables)
        assert spark.conf.get(TIMESTAMP_TYPE_SETTING) == "INT96"
        stored_df = warehouse.read("claims").drop("load_no")
        source_df = tables.read("claims")
        assert collect_sorted_rows(
            stored_df.select(*source_df.columns)
        ) == collect_sorted_rows(source_df)

        store.merge_new_loads(warehouse)
        next_load_df = stored_df.withColumn(
            "loaded_at", stored_df["loaded_at"] + (next_load_ts - load_ts)
        )
        warehouse.write_partition("claims", next_load_df, "load_no", 1)
    assert collect_sorted_rows(store.merge_new_loads(warehouse)) == [("a", "updated")]
    assert collect_sorted_rows(warehouse.read(FEATURE_TABLE)) == [("a", 10, 0, 0, 0, 0)]
