"""Ingestion jobs, each run end to end against a folder of Parquet tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from costloom.features.prepare import get_latest_patients
from costloom.ingest import declared, incremental, inferred
from costloom.session import run_concurrently, scratch_folder
from costloom.sources.csv_files import table_paths, unpack_archive
from costloom.sources.keyed import read_current_rows
from costloom.sources.tables import LoadWindowView, ParquetFolder
from costloom.sources.warehouse import Warehouse

_BACKFILL_BEFORE = date(2023, 1, 1)


def _read_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return declared.filter_archived_lines(
        ParquetFolder(spark, sf_dir).read("csv_lines")
    )


def ingest_csv_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each source's CSV files with schema inference and profile the stored columns."""
    warehouse = Warehouse.scratch(spark)
    staging_dir = scratch_folder(spark)
    unpack_archive(_read_archive(spark, sf_dir), staging_dir)
    table_names = [
        name for name in declared.SOURCES if table_paths(spark, staging_dir, name)
    ]
    run_concurrently(
        spark,
        [
            partial(inferred.ingest_table, warehouse, staging_dir, n)
            for n in table_names
        ],
    )
    return inferred.describe_columns(
        spark, {name: warehouse.read(name) for name in table_names}
    )


def ingest_claims_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the claims files with their declared schema, quarantining invalid lines."""
    warehouse = Warehouse.scratch(spark)
    with declared.validate_archive(
        _read_archive(spark, sf_dir), "claims"
    ).parsed_once() as lines:
        declared.load_validated_lines(warehouse, lines, "claims")
    return warehouse.read("claims")


def csv_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivered lines that are malformed or fail type validation."""
    warehouse = Warehouse.scratch(spark)
    declared.quarantine_rejected(warehouse, _read_archive(spark, sf_dir))
    return warehouse.read(declared.REJECTED_LINES_TABLE).select(
        "delivery_id", "table_name", "line_no", "reason", "bad_column", "line_text"
    )


def csv_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns for each delivered file."""
    return declared.detect_header_drift(_read_archive(spark, sf_dir))


def append_new_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the oldest delivery, then submit all deliveries twice, and return the load ledger."""
    warehouse = Warehouse.scratch(spark)
    archive = _read_archive(spark, sf_dir)
    [(oldest_id,)] = archive.agg(F.min("delivery_id")).collect()
    for batch in (archive.filter(col("delivery_id") == oldest_id), archive, archive):
        incremental.append_deliveries(warehouse, batch)
    return warehouse.read(incremental.LEDGER_TABLE).drop("file", "loaded_at")


def merge_patient_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the delivered changes and return one row per patient with its merge action."""
    warehouse = Warehouse.scratch(spark)
    table = incremental.open_current_patients_table(warehouse)
    table.overwrite(get_latest_patients(ParquetFolder(spark, sf_dir)).drop("loaded_at"))
    actions = incremental.merge_patient_files(warehouse, _read_archive(spark, sf_dir))
    return table.read().join(actions, "id", "left").fillna({"merge_action": "kept"})


def merge_restated_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge loads from 2023 onward, backfill older ones, and return each claim's latest version."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    batches = (
        LoadWindowView(tables, since=_BACKFILL_BEFORE),
        LoadWindowView(tables, before=_BACKFILL_BEFORE),
    )
    for batch_no, batch in enumerate(batches, 1):
        incremental.merge_claims(warehouse, batch.read("claims"), batch_no)
    return read_current_rows(warehouse, incremental.CURRENT_CLAIMS_TABLE)
