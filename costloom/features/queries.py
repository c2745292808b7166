"""Queries that run the feature jobs and reports end to end on a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.errors import KeyViolationError
from costloom.features import audits, events, history, prepare, profile, store
from costloom.functions.utc import quarter_starts, utc_year
from costloom.operators.splits import assign_exact_splits
from costloom.schema import FEATURE_TABLE, FEATURES, PATIENT_KEY, LABEL, PREPARED_TABLE
from costloom.session import log
from costloom.sources.keyed import KeyedTable, read_current_rows, find_key_violations
from costloom.sources.tables import (
    LoadWindowView,
    ParquetFolder,
    Tables,
    read_with_declared_schema,
)
from costloom.sources.warehouse import Warehouse

_STALE_PUBLISH_DATE = date(2024, 1, 1)
_FIRST_MERGE_DATE = date(2024, 7, 1)
_HISTORY_END_DATE = date(2025, 1, 1)
_YEARLY_TABLE = "yearly_claim_features"


def build_stale_feature_table(warehouse: Warehouse, sources: Tables) -> KeyedTable:
    """Build the feature table as of the start of 2024, excluding patients loaded later."""
    table = store.open_feature_table(warehouse)
    table.overwrite(
        prepare.build_patient_features(
            LoadWindowView(sources, before=_STALE_PUBLISH_DATE)
        )
    )
    return table


def prepare_patient_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the prepared table: ten patient columns and five event counts per patient record."""
    warehouse = Warehouse.scratch(spark)
    prepare.prepare(warehouse, ParquetFolder(spark, sf_dir))
    return warehouse.read(PREPARED_TABLE)


def publish_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the keyed feature table, overwrite it and return its rows."""
    warehouse = Warehouse.scratch(spark)
    prepare.prepare(warehouse, ParquetFolder(spark, sf_dir))
    store.publish_features(warehouse)
    store.publish_features(warehouse)
    return warehouse.read(FEATURE_TABLE)


def feature_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Try to write the raw patient records to a keyed table, and return any key violations."""
    patients_df = ParquetFolder(spark, sf_dir).read("patients")
    records_df = patients_df.drop("loaded_at").withColumnRenamed("id", PATIENT_KEY)
    table = KeyedTable.create(
        Warehouse.scratch(spark),
        "patient_records",
        records_df.schema,
        [PATIENT_KEY],
        "patient records",
    )
    try:
        table.overwrite(records_df)
    except KeyViolationError as error:
        log.warning("%s", error)
    return find_key_violations(records_df, table.keys)


def training_set_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each patient record's label to its features from a stale feature table."""
    sources = ParquetFolder(spark, sf_dir)
    return store.create_training_set(
        sources, build_stale_feature_table(Warehouse.scratch(spark), sources)
    )


def encounter_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each encounter's cost to two patient event counts and prior-year claim features."""
    warehouse = Warehouse.scratch(spark)
    sources = ParquetFolder(spark, sf_dir)
    store.open_feature_table(warehouse).overwrite(
        prepare.build_patient_features(sources)
    )
    yearly_claims_df = history.aggregate_yearly_claims(sources)
    KeyedTable.create(
        warehouse,
        _YEARLY_TABLE,
        yearly_claims_df.schema,
        [PATIENT_KEY, "claim_year"],
        "claims by patient and year",
    ).overwrite(yearly_claims_df)
    lookups = [
        store.FeatureLookup(
            FEATURE_TABLE, ["patient"], ["medicationcount", "procedurecount"]
        ),
        store.FeatureLookup(_YEARLY_TABLE, ["patient", "year_before"]),
    ]
    encounters_df = read_with_declared_schema(
        sources, "encounters", "encounter_id", "patient", "start_at", "amount"
    )
    encounters_df = encounters_df.withColumn("year_before", utc_year("start_at") - 1)
    return store.with_features(warehouse, encounters_df, lookups).drop("year_before")


def feature_table_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the staleness of the early 2024 feature table, to help decide when to republish."""
    sources = ParquetFolder(spark, sf_dir)
    return store.measure_staleness(
        build_stale_feature_table(Warehouse.scratch(spark), sources), sources
    )


def merge_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge later loads into the mid-2024 feature table; return each row with its merge action."""
    warehouse = Warehouse.scratch(spark)
    sources = ParquetFolder(spark, sf_dir)
    store.merge_new_loads(warehouse, sources, _FIRST_MERGE_DATE)
    actions_df = store.merge_new_loads(warehouse, sources)
    merged_df = read_current_rows(warehouse, FEATURE_TABLE).join(
        actions_df, PATIENT_KEY, "left"
    )
    return merged_df.fillna({"merge_action": "kept"})


def backfill_feature_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill point-in-time feature snapshots for the start of each quarter since 2020."""
    warehouse = Warehouse.scratch(spark)
    days = quarter_starts(date(2020, 1, 1), _HISTORY_END_DATE)
    history.backfill_snapshots(warehouse, ParquetFolder(spark, sf_dir), days)
    return warehouse.read(history.SNAPSHOT_TABLE).select(
        "snapshot_date", PATIENT_KEY, *FEATURES
    )


def point_in_time_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each encounter with the patient's five event counts as of its start time."""
    return history.compute_counts_at_encounters(ParquetFolder(spark, sf_dir))


def recent_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each patient's events in the last 30, 90 and 365 days of 2024, by source."""
    return history.count_recent_events(ParquetFolder(spark, sf_dir), _HISTORY_END_DATE)


def event_counts_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per patient key in each event table, without matching against patient records."""
    return audits.count_rows_by_key(ParquetFolder(spark, sf_dir))


def event_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count event rows that match no patient because their key is null, malformed or unknown."""
    return audits.audit_keys(ParquetFolder(spark, sf_dir))


def resent_rows_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find patients whose event counts are inflated by duplicate or redelivered rows."""
    return audits.audit_duplicate_rows(ParquetFolder(spark, sf_dir))


def late_rows_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each month's events that arrive too late for features built at month end."""
    return audits.audit_late_arrivals(ParquetFolder(spark, sf_dir))


def approx_active_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate active patients per month and source; a drop indicates an incomplete load."""
    return audits.estimate_active_patients(ParquetFolder(spark, sf_dir))


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys, such as placeholder ids, that skew an event table."""
    return audits.find_hot_keys(ParquetFolder(spark, sf_dir))


def prepared_data_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the prepared data's numeric columns for review before retraining."""
    prepared_df = prepare.prepare_patients(ParquetFolder(spark, sf_dir))
    return profile.profile_columns(
        prepared_df, [*FEATURES, "healthcare_expenses", LABEL]
    )


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of each feature and the label across the labelled examples."""
    return profile.estimate_feature_percentiles(
        prepare.build_examples(ParquetFolder(spark, sf_dir))
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute year-over-year feature drift from 2019 to 2024, to help decide when to retrain."""
    return profile.compute_yearly_drift(ParquetFolder(spark, sf_dir), 2019, 2024)


def split_by_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split patients roughly 40/30/30 by hash, so assignments stay stable as the data grows."""
    return prepare.with_split(events.read_patient_ids(ParquetFolder(spark, sf_dir)))


def split_exact_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split patients exactly 40/30/30 using a seeded random ordering."""
    return assign_exact_splits(
        events.read_patients_as_events(ParquetFolder(spark, sf_dir)), PATIENT_KEY
    )


def write_training_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the examples partitioned by split, and return statistics for comparing the splits."""
    warehouse = Warehouse.scratch(spark)
    prepare.write_splits(warehouse, ParquetFolder(spark, sf_dir))
    return profile.describe_splits(warehouse.read(prepare.SPLITS_TABLE))
