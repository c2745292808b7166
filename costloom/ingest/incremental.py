"""Incrementally ingest new deliveries and loads into stored tables. Every job is idempotent."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, isnull, lit

from costloom.functions.utc import to_utc_datetime
from costloom.functions.values import coalesce_zero
from costloom.ingest.declared import (
    REJECTED_PREDICATE,
    SOURCES,
    CheckedLines,
    filter_archived_lines,
    validate_archive,
    validate_lines,
    quarantine_table_name,
)
from costloom.operators.ranking import get_first_rows
from costloom.schema import (
    BIGINT,
    CSV_SCHEMAS,
    INT,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    make_schema,
)
from costloom.session import (
    run_concurrently,
    create_local_df,
    log,
    materialize,
    timestamp_statistics,
    union_all,
)
from costloom.sources.csv_files import (
    ARCHIVED_FILE_KEYS,
    CsvFiles,
    list_files,
    read_text,
    table_paths,
)
from costloom.sources.keyed import KeyedTable
from costloom.sources.tables import Tables, read_with_declared_schema
from costloom.sources.warehouse import Warehouse

LEDGER_TABLE = "load_ledger"
REJECTED_TABLE = quarantine_table_name("deliveries")
CURRENT_PATIENTS_TABLE = "current_patients"
CURRENT_CLAIMS_TABLE = "current_claims"

# Archived files are identified by delivery ID, and all other files by path.
_LEDGER_SCHEMA = make_schema(
    delivery_id=BIGINT,
    file=STRING,
    table_name=STRING,
    load_no=INT,
    loaded_at=TIMESTAMP,
    accepted_rows=BIGINT,
    rejected_rows=BIGINT,
    blank_lines=BIGINT,
)


class LoadResult(NamedTuple):
    """File and row counts for one incremental load."""

    files: int = 0
    accepted_rows: int = 0
    rejected_rows: int = 0


def copy_sources(warehouse: Warehouse, sources: Tables) -> None:
    """Initialize the six source tables from ``sources`` so that later loads can be appended."""
    _write_load(
        warehouse,
        {name: read_with_declared_schema(sources, name) for name in SOURCES},
        0,
    )


def append_deliveries(
    warehouse: Warehouse, csv_lines_df: DataFrame, loaded_at: datetime | None = None
) -> LoadResult:
    """Append archived files that are not yet in the ledger to the six source tables.

    A load sets ``loaded_at`` (default: now) on its rows, writes them to partition ``load_no`` of
    each table and records its files in the ledger last. If it fails before that, the next load
    reuses the load number and overwrites those partitions, so no rows are lost or duplicated.
    """
    lines_df = filter_archived_lines(csv_lines_df)
    pending_files_df = _find_unprocessed_files(
        warehouse, lines_df.select(*ARCHIVED_FILE_KEYS).distinct()
    )
    [(min_delivery_id,)] = pending_files_df.agg(F.min("delivery_id")).collect()
    if min_delivery_id is None:
        return LoadResult()
    files = CsvFiles.from_archive(
        lines_df.filter(col("delivery_id") >= min_delivery_id), only=pending_files_df
    )
    with validate_lines(files).parsed_once() as staged_lines:
        return _append_load(warehouse, pending_files_df, staged_lines, loaded_at)


def append_files(
    warehouse: Warehouse, source_folder: str, loaded_at: datetime | None = None
) -> LoadResult:
    """Append a folder's unprocessed CSV files to the six source tables.

    Files are tracked by path, so they must not change after landing. Invalid lines are quarantined.
    """
    spark = warehouse.spark
    paths_by_table = {
        name: paths
        for name in SOURCES
        if (paths := table_paths(spark, source_folder, name))
    }
    if not paths_by_table:
        return LoadResult()

    def read_all_sources(read_fn: Callable[[list[str]], DataFrame]) -> DataFrame:
        return union_all(
            read_fn(paths_by_table[name]).withColumn("table_name", lit(name))
            for name in paths_by_table
        )

    pending_files_df = _find_unprocessed_files(
        warehouse, read_all_sources(partial(list_files, spark))
    )
    new_files = [row.file for row in pending_files_df.collect()]
    if not new_files:
        return LoadResult()
    # Spark uses this filter to prune the file listing, so already loaded files are never opened.
    text_df = read_all_sources(partial(read_text, spark.read)).filter(
        col("file").isin(new_files)
    )
    with CsvFiles.from_text(text_df) as files:
        return _append_load(
            warehouse, pending_files_df, validate_lines(files), loaded_at
        )


def _find_unprocessed_files(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    warehouse.create(LEDGER_TABLE, _LEDGER_SCHEMA)
    return materialize(
        files_df.join(warehouse.read(LEDGER_TABLE), files_df.columns, "left_anti")
    )


def _append_load(
    warehouse: Warehouse,
    files_df: DataFrame,
    validated_lines: CheckedLines,
    loaded_at: datetime | None,
) -> LoadResult:
    ledger_df = warehouse.read(LEDGER_TABLE)
    [(load_no,)] = ledger_df.agg(coalesce_zero(F.max("load_no")) + 1).collect()
    load_timestamp = lit(to_utc_datetime(loaded_at or datetime.now(UTC)))
    dfs_by_table = {
        name: validated_lines.accepted(name).withColumn("loaded_at", load_timestamp)
        for name in SOURCES
    }
    dfs_by_table[REJECTED_TABLE] = validated_lines.rejected()
    _write_load(warehouse, dfs_by_table, load_no)

    entries_df = _build_ledger_entries(
        warehouse, load_no, files_df, validated_lines
    ).withColumn("loaded_at", load_timestamp)
    warehouse.replace(LEDGER_TABLE, union_all([ledger_df, entries_df]))
    committed_df = warehouse.read(LEDGER_TABLE).filter(col("load_no") == load_no)
    result = LoadResult(
        *committed_df.agg(
            count("*"), F.sum("accepted_rows"), F.sum("rejected_rows")
        ).first()
    )
    if result.rejected_rows:
        log.warning(
            "load %d put %d lines into %s",
            load_no,
            result.rejected_rows,
            REJECTED_TABLE,
        )
    return result


def _write_load(
    warehouse: Warehouse, dfs_by_table: Mapping[str, DataFrame], load_no: int
) -> None:
    """Write each table's ``load_no`` partition, adding any missing lineage columns as nulls."""
    lineage_schema = make_schema(delivery_id=BIGINT, file=STRING, line_no=BIGINT)

    def write_table_partition(table_name: str) -> None:
        df = union_all(
            [
                create_local_df(warehouse.spark, [], lineage_schema).limit(0),
                dfs_by_table[table_name],
            ]
        )
        warehouse.write_partition(table_name, df, "load_no", load_no)

    # Merges filter on load time, so write timestamp statistics to let them skip older data.
    with timestamp_statistics(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            [partial(write_table_partition, name) for name in dfs_by_table],
        )


def _build_ledger_entries(
    warehouse: Warehouse,
    load_no: int,
    files_df: DataFrame,
    validated_lines: CheckedLines,
) -> DataFrame:
    """Build one ledger entry per file, counting accepted rows as read back from the tables."""
    stored_dfs = [
        warehouse.read(name)
        .filter(col("load_no") == load_no)
        .selectExpr(
            *validated_lines.origin, f"'{name}' AS table_name", "true AS is_stored"
        )
        for name in SOURCES
    ]
    verdicts_df = validated_lines.rows.select(*files_df.columns, "verdict")
    return (
        union_all([files_df, verdicts_df, *stored_dfs])
        .groupBy(*files_df.columns)
        .agg(
            lit(load_no).alias("load_no"),
            count_if("is_stored").alias("accepted_rows"),
            count_if(expr(REJECTED_PREDICATE)).alias("rejected_rows"),
            count_if(col("verdict") == "blank").alias("blank_lines"),
        )
    )


def open_current_patients_table(warehouse: Warehouse) -> KeyedTable:
    """Open or create the current patients table, which has one row per patient."""
    return KeyedTable.create(
        warehouse,
        CURRENT_PATIENTS_TABLE,
        CSV_SCHEMAS["patients"],
        ["id"],
        "current patient records",
    )


def merge_patient_files(warehouse: Warehouse, csv_lines_df: DataFrame) -> DataFrame:
    """Upsert delivered patients, replacing each ID's entire row with its latest record.

    Rejected lines and lines without an ID are quarantined. Returns the upserted IDs with their
    ``merge_action``: ``inserted`` or ``updated``.
    """
    table = open_current_patients_table(warehouse)
    validated_lines = validate_archive(csv_lines_df, "patients").rejecting(
        isnull("id"), "no_id"
    )
    with validated_lines.parsed_once() as staged_lines:
        warehouse.replace(
            quarantine_table_name(CURRENT_PATIENTS_TABLE), staged_lines.rejected()
        )
        accepted_df = staged_lines.accepted("patients")
        latest_df = get_first_rows(
            accepted_df, ["id"], [desc("delivery_id"), desc("line_no")]
        )
        existing_df = table.read().select("id", lit("updated").alias("merge_action"))
        changes_df = materialize(latest_df.join(existing_df, "id", "left"))
    table.upsert(changes_df.select(*CSV_SCHEMAS["patients"].names))
    return changes_df.select("id", "merge_action").fillna({"merge_action": "inserted"})


def merge_claims(warehouse: Warehouse, claims_df: DataFrame, batch_no: int) -> None:
    """Upsert a batch of claims, keeping the latest record per claim regardless of batch order.

    Rows without a claim ID are written to partition ``batch_no`` of the quarantine table.
    """
    table = KeyedTable.create(
        warehouse,
        CURRENT_CLAIMS_TABLE,
        TABLE_SCHEMAS["claims"],
        ["claim_id"],
        "newest state of claims",
    )
    missing_id_df = claims_df.filter("claim_id IS NULL")
    warehouse.write_partition(
        quarantine_table_name(CURRENT_CLAIMS_TABLE), missing_id_df, "batch_no", batch_no
    )
    table.keep_newest(claims_df.filter("claim_id IS NOT NULL"), ["loaded_at"])
