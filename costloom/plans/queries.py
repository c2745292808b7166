"""Queries that run the end-to-end flows against a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, when

from costloom.features import prepare, store
from costloom.ingest.declared import filter_archived_lines
from costloom.ingest.incremental import copy_sources
from costloom.operators.splits import SPLIT_COLUMN
from costloom.plans import flows
from costloom.schema import FEATURE_TABLE, FEATURES, PATIENT_KEY, PREDICTIONS_TABLE
from costloom.session import materialize, scratch_folder
from costloom.sources.csv_files import unpack_archive
from costloom.sources.keyed import read_current_rows
from costloom.sources.tables import ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.tracking.registry import copy_registry

_RUN_KEY = "first"


def csv_to_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and prepare the CSV deliveries, then publish and return the feature table."""
    warehouse = Warehouse.scratch(spark)
    source_folder = scratch_folder(spark)
    unpack_archive(
        filter_archived_lines(ParquetFolder(spark, sf_dir).read("csv_lines")),
        source_folder,
    )
    flows.features_from_csv(warehouse, _RUN_KEY, source_folder)
    return warehouse.read(FEATURE_TABLE)


def retrain_register_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the best of eight trials and return its prediction for each patient."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    copy_registry(tables, warehouse)
    flows.renew_predictions(warehouse, _RUN_KEY, tables, n_trials=8)
    scored_df = warehouse.read(PREDICTIONS_TABLE).filter(f"{PATIENT_KEY} IS NOT NULL")
    patients_df = scored_df.select(PATIENT_KEY, "version_no", "prediction").distinct()
    return prepare.with_split(patients_df).select(
        PATIENT_KEY, SPLIT_COLUMN, "version_no", "prediction"
    )


def retrain_and_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each patient with the better of the champion and a newly tuned challenger."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    copy_registry(tables, warehouse)
    result = flows.promote_if_better(warehouse, _RUN_KEY, tables)
    scored_df = warehouse.read(PREDICTIONS_TABLE).filter(f"{PATIENT_KEY} IS NOT NULL")
    return scored_df.select(
        PATIENT_KEY,
        lit(result.champion_rmse).cast("double").alias("champion_rmse"),
        lit(result.challenger_rmse).cast("double").alias("challenger_rmse"),
        lit(result.promoted).alias("promoted"),
        "version_no",
        "prediction",
    ).distinct()


def deliveries_to_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each patient's features, prediction and merge action after two nightly CSV loads."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    source_folder = scratch_folder(spark)
    archive_df = filter_archived_lines(tables.read("csv_lines"))
    copy_sources(warehouse, tables)
    flows.take_deliveries(warehouse, source_folder, tables)
    feature_array = array(*FEATURES)
    baseline_df = materialize(
        read_current_rows(warehouse, FEATURE_TABLE).select(
            PATIENT_KEY, feature_array.alias("first")
        )
    )

    [(min_delivery_id,)] = archive_df.agg(F.min("delivery_id")).collect()
    for batch_filter in (
        col("delivery_id") == min_delivery_id,
        col("delivery_id") > min_delivery_id,
    ):
        unpack_archive(archive_df.filter(batch_filter), source_folder)
        flows.take_deliveries(warehouse, source_folder, tables)
    action = when(isnull("first"), "inserted").when(
        col("first") != feature_array, "updated"
    )
    return (
        read_current_rows(warehouse, FEATURE_TABLE)
        .join(
            read_current_rows(warehouse, PREDICTIONS_TABLE).select(
                PATIENT_KEY, "prediction"
            ),
            PATIENT_KEY,
            "left",
        )
        .join(baseline_df, PATIENT_KEY, "left")
        .select(
            PATIENT_KEY,
            *FEATURES,
            "prediction",
            action.otherwise("kept").alias("merge_action"),
        )
    )
