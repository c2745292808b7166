"""Scoring jobs and error reports that run on a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from costloom.boosting.predict import with_prediction
from costloom.features import events, prepare
from costloom.features.queries import build_stale_feature_table
from costloom.functions.utc import quarter_starts
from costloom.operators.bootstrap import rmse_interval
from costloom.schema import PATIENT_KEY, LABEL, MODEL_NAME, PREDICTIONS_TABLE
from costloom.scoring import batch, costs, evaluation, explanations, intervals
from costloom.session import materialize
from costloom.sources.tables import LoadWindowView, ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.tracking.registry import (
    iter_ready_versions,
    load_latest,
    load_latest_versions,
)

_FIRST_SCORING_DATE = date(2024, 10, 1)


def _scored_examples(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    tables = ParquetFolder(spark, sf_dir)
    return with_prediction(
        prepare.build_examples(tables, *columns), load_latest(tables).model
    )


def _scored_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = ParquetFolder(spark, sf_dir)
    return costs.score_patients(tables, load_latest(tables).model)


def score_latest_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all prepared rows with the latest ready model and return the predictions table."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    # Fail fast, before preparing features, if no model is available.
    load_latest(tables)
    prepare.prepare(warehouse, tables)
    batch.score_prepared(warehouse, tables)
    return warehouse.read(PREDICTIONS_TABLE)


def score_with_feature_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all patients using a stale feature table and return the predictions table."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    build_stale_feature_table(warehouse, tables)
    batch.score_keys(warehouse, events.read_patient_ids(tables), tables)
    return warehouse.read(PREDICTIONS_TABLE)


def rescore_changed_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore patients whose features were added or changed by loads since October 2024."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    initial_df = prepare.build_patient_features(
        LoadWindowView(tables, before=_FIRST_SCORING_DATE)
    )
    batch.rescore_changed(warehouse, initial_df, tables)
    return batch.rescore_changed(
        warehouse, prepare.build_patient_features(tables), tables
    )


def rollback_model_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back to the previous ready version and return each patient's old and new prediction."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    batch.store_predictions(
        warehouse, prepare.build_patient_features(tables), load_latest(tables)
    )
    previous_version = load_latest_versions(tables, MODEL_NAME, 2)[-1]
    return batch.roll_back(warehouse, previous_version.version_no, tables)


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the contributions of the five count features to each patient's predicted cost."""
    tables = ParquetFolder(spark, sf_dir)
    model = load_latest(tables).model
    return explanations.compute_feature_contributions(
        materialize(prepare.build_patient_features(tables)), model
    )


def prediction_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each patient's cost with a 90% interval calibrated on validation residuals."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    patients_df = prepare.prepare_patients(tables)
    return intervals.calibrated_intervals(warehouse, patients_df, load_latest(tables))


def backfill_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill quarterly predictions since 2023, using the model and data as of each date."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    score_dates = quarter_starts(date(2023, 1, 1), date(2025, 1, 1))
    batch.backfill_history(warehouse, tables, score_dates, registry=tables)
    return warehouse.read(batch.HISTORY_TABLE).select(
        "score_date", PATIENT_KEY, "version_no", "prediction"
    )


def top_cost_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 living patients with the highest predicted cost in each county."""
    return costs.get_costliest_patients(_scored_patients(spark, sf_dir))


def predicted_cost_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up predicted and actual insurer cost by zip code, by county and overall."""
    return costs.cost_by_area(_scored_patients(spark, sf_dir))


def evaluate_model_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the registered model's nine regression metrics on train, validation and test."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, sf_dir)
    return evaluation.evaluate_version(
        warehouse, prepare.build_examples(tables), load_latest(tables)
    )


def evaluate_all_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every ready version of every model on the current labelled patients."""
    tables = ParquetFolder(spark, sf_dir)
    examples_df = prepare.build_examples(tables, "healthcare_expenses")
    return evaluation.compare_versions(examples_df, iter_ready_versions(tables))


def champion_challenger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the latest version outperforms the previous one on held-out patients."""
    tables = ParquetFolder(spark, sf_dir)
    return evaluation.compare_champion_challenger(
        prepare.build_examples(tables), tables
    )


def source_outage_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how the registered model's predictions would shift if a source table were empty."""
    tables = ParquetFolder(spark, sf_dir)
    return evaluation.outage_impact(
        prepare.build_examples(tables), load_latest(tables).model
    )


def error_by_patient_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute model error by gender, race, ethnicity, marital status and birth decade."""
    scored_df = _scored_examples(spark, sf_dir, *evaluation.CATEGORIES, "birthdate")
    return evaluation.errors_by_group(scored_df)


def calibration_by_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and actual cost by prediction decile."""
    return evaluation.calibration(_scored_examples(spark, sf_dir))


def bootstrap_rmse_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the registered model's RMSE with a 95% confidence interval from 500 resamples."""
    tables = ParquetFolder(spark, sf_dir)
    version = load_latest(tables)
    scored_df = with_prediction(prepare.build_examples(tables), version.model)
    interval_df = rmse_interval(
        scored_df.selectExpr(f"prediction - {LABEL} AS error"), "error"
    )
    return interval_df.select(
        lit(version.version_no).cast("bigint").alias("version_no"), "*"
    )


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of the model's absolute error per county."""
    return evaluation.error_percentiles(_scored_examples(spark, sf_dir, "county"))
