"""Streaming job entry points that replay historical data from a folder of Parquet tables.

Data arrives in batches. Each job processes the available data, stops, and resumes from its
checkpoint for the next batch, as it would on a nightly schedule.
"""

from pyspark.sql import DataFrame, SparkSession

from costloom.features import prepare, store
from costloom.ingest.declared import filter_archived_lines
from costloom.schema import BIGINT, DOUBLE, EVENT_SOURCES, make_schema
from costloom.session import create_local_df, scratch_folder
from costloom.sources.keyed import read_current_rows
from costloom.sources.tables import ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.streaming import claims, counts, models
from costloom.streaming.landing import (
    BATCH_ID_COLUMN,
    Landing,
    replay_deliveries,
    replay_tables,
)

_DELIVERY_SCHEMA = make_schema(
    delivery_id=BIGINT,
    accepted_rows=BIGINT,
    rejected_rows=BIGINT,
    patient_count=BIGINT,
    amount_total=DOUBLE,
)


def _open(spark: SparkSession, sf_dir: str) -> tuple[ParquetFolder, Landing]:
    return ParquetFolder(spark, sf_dir), Landing(
        Warehouse.scratch(spark), scratch_folder(spark)
    )


def stream_csv_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest claims CSV files as they arrive and summarize accepted and rejected rows per delivery."""
    tables, landing = _open(spark, sf_dir)
    for _ in replay_deliveries(
        filter_archived_lines(tables.read("csv_lines"), "claims"), landing.folder
    ):
        claims.start_csv_load(landing).awaitTermination()
    if not landing.warehouse.exists(claims.LOADED_CLAIMS):
        return create_local_df(spark, [], _DELIVERY_SCHEMA)
    return claims.loaded_deliveries(landing.warehouse)


def stream_feature_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each patient's five feature counts from the five event streams."""
    tables, landing = _open(spark, sf_dir)
    for _ in replay_tables(
        tables, [source.table for source in EVENT_SOURCES], landing.folder
    ):
        counts.start_counting(landing).awaitTermination()
    return read_current_rows(landing.warehouse, counts.LIVE_COUNTS)


def stream_monthly_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct and duplicate claims per service month, including all late-arriving data."""
    tables, landing = _open(spark, sf_dir)
    for _ in replay_tables(tables, ["claims"], landing.folder):
        claims.start_monthly_counts(landing).awaitTermination()
    return landing.warehouse.read(claims.MONTHLY_CLAIMS).drop(
        "row_count", BATCH_ID_COLUMN
    )


def stream_hold_early_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buffer claims until their patient record arrives; count released and held claims per patient."""
    tables, landing = _open(spark, sf_dir)
    for _ in replay_tables(tables, ["claims", "patients"], landing.folder):
        claims.start_holding(landing).awaitTermination()
    return claims.summarize_holds_by_patient(landing.warehouse)


def stream_score_encounters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each streamed encounter by applying the registered model to its patient's features."""
    tables, landing = _open(spark, sf_dir)
    store.open_feature_table(landing.warehouse).overwrite(
        prepare.build_patient_features(tables)
    )
    for _ in replay_tables(tables, ["encounters"], landing.folder):
        models.start_scoring(landing, tables).awaitTermination()
    return landing.warehouse.read(models.SCORED_ENCOUNTERS).drop(
        BATCH_ID_COLUMN, "version_no"
    )


def stream_model_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the registered model's error per load month from a stream of labelled patient records."""
    tables, landing = _open(spark, sf_dir)
    landing.warehouse.replace(counts.LIVE_COUNTS, prepare.count_events_by_key(tables))
    for _ in replay_tables(tables, ["patients"], landing.folder):
        models.start_error_watch(landing, tables).awaitTermination()
    return landing.warehouse.read(models.MONTHLY_ERRORS).drop(BATCH_ID_COLUMN)


def stream_best_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the best run per experiment from a stream of logged metrics."""
    tables, landing = _open(spark, sf_dir)
    for _ in replay_tables(tables, ["run_metrics"], landing.folder, "logged_at"):
        models.start_leaderboard(landing, tables).awaitTermination()
    return landing.warehouse.read(models.LEADERS)
