"""Entry points that run tracking and registry jobs and reports on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from costloom.errors import NoCandidateError
from costloom.features.prepare import PATIENT_COLUMNS, read_patient_records
from costloom.schema import BIGINT, DOUBLE, FEATURES, STRING, make_schema
from costloom.session import create_local_df, log
from costloom.sources.tables import ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.tracking import (
    model_reports,
    purge,
    recording,
    registry,
    run_reports,
    runs,
)

_REGISTRATION_SCHEMA = make_schema(
    direction=STRING,
    model_name=STRING,
    version_no=BIGINT,
    run_id=STRING,
    source_uri=STRING,
    test_rmse=DOUBLE,
)


def ensure_experiments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create missing shared experiments for registered models, twice to exercise idempotency."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    existing_df = tables.read("experiments")
    warehouse.replace("experiments", existing_df)
    experiment_name = concat(lit(runs.SHARED_PREFIX), "model_name").alias(
        "experiment_name"
    )
    names_df = tables.read(registry.REGISTRY_TABLE).select(experiment_name)
    recording.create_missing_experiments(warehouse, names_df)
    recording.create_missing_experiments(warehouse, names_df)
    return (
        warehouse.read("experiments")
        .join(
            existing_df.selectExpr("experiment_name", "false AS created"),
            "experiment_name",
            "left",
        )
        .select("experiment_name", "experiment_id", "lifecycle", "created")
        .fillna({"created": True})
    )


def register_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the run with the highest test RMSE, then the lowest, and return the new versions."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    registry.copy_registry(tables, warehouse)
    registrations = []
    try:
        for direction in ("desc", "asc"):
            # The model artifacts for these runs are stored externally, so register them by URI.
            version = registry.register_best(
                warehouse, tables, direction=direction, by_address=True
            )
            registrations.append((direction, *version))
    except NoCandidateError as exc:
        log.warning("nothing was registered: %s", exc)
    return create_local_df(spark, registrations, _REGISTRATION_SCHEMA)


def register_lowest_loss_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the version for each shared experiment's lowest-loss run, registering it if needed."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    registry.copy_registry(tables, warehouse)
    return registry.register_lowest_losses(warehouse, tables, by_address=True)


def purge_deleted_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge soft-deleted runs and return purged and retained row counts per experiment."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    recording.copy_run_store(warehouse, tables)
    return purge.purge_runs(warehouse, tables)


def search_top_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each experiment's ten best runs by test RMSE, with their parameters."""
    return run_reports.get_top_runs(ParquetFolder(spark, sf_dir))


def trial_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each finished trial's loss and its metrics pivoted by train, validation and test split."""
    return run_reports.pivot_metrics_by_split(ParquetFolder(spark, sf_dir))


def early_stop_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each validation curve's early stopping step and the best step up to that point."""
    return run_reports.find_early_stopping_steps(ParquetFolder(spark, sf_dir))


def best_trial_per_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trial with the lowest validation loss per search, with numeric parameters."""
    return run_reports.get_best_trials(ParquetFolder(spark, sf_dir))


def search_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running minimum loss at each trial to show how quickly each search converges."""
    return run_reports.compute_running_min_loss(ParquetFolder(spark, sf_dir))


def selection_rule_regret(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the run that each of three selection rules would register, with its test RMSE regret."""
    return run_reports.compute_selection_regret(ParquetFolder(spark, sf_dir))


def parameter_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how tree count, leaf limit and depth affect loss across all searches."""
    return run_reports.summarize_loss_by_parameter(ParquetFolder(spark, sf_dir))


def latest_model_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the version used for scoring for each registered model."""
    return model_reports.latest_versions(ParquetFolder(spark, sf_dir))


def model_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every registered version with its run, experiment, parameters and error metrics."""
    return model_reports.lineage(ParquetFolder(spark, sf_dir))


def model_signature_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each READY version's input signature against the prepared patient data."""
    tables = ParquetFolder(spark, sf_dir)
    # Only types and nulls are checked, and counts are never null, so skip reading the event tables.
    placeholder_counts = dict.fromkeys(FEATURES, lit(0).cast("bigint"))
    prepared_df = read_patient_records(tables, *PATIENT_COLUMNS).withColumns(
        placeholder_counts
    )
    return model_reports.check_signatures(tables, prepared_df)


def model_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored model's feature importance by split count and gain."""
    return model_reports.feature_importance(ParquetFolder(spark, sf_dir))
