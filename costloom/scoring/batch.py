"""Score patients with a registered model and store the predictions.

Each job loads its model first, so it fails without writing if no ready version exists.
``registry`` holds the model versions and defaults to the warehouse. If ``version_no`` is omitted,
the latest ready version is used.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from costloom.boosting.predict import with_prediction
from costloom.features import store
from costloom.features.history import build_feature_snapshots
from costloom.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    FEATURE_TABLE,
    FEATURES,
    PATIENT_KEY,
    MODEL_NAME,
    PREDICTIONS_TABLE,
    PREPARED_TABLE,
    STRING,
    make_schema,
)
from costloom.session import create_local_df, materialize, union_all
from costloom.sources.keyed import KeyedTable, read_current_rows, has_primary_key
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse
from costloom.tracking.registry import ModelVersion, load_versions_as_of, load_version

CURRENT_PREDICTIONS = "current_predictions"
HISTORY_TABLE = "prediction_history"
_PREDICTION_COLUMNS = (PATIENT_KEY, *FEATURES, "version_no", "prediction")
_HISTORY_SCHEMA = make_schema(
    score_date=DATE, patientid=STRING, version_no=BIGINT, prediction=DOUBLE
)


def score_with_version(df: DataFrame, version: ModelVersion) -> DataFrame:
    """Add ``prediction`` and ``version_no`` columns using the given model version."""
    scored_df = with_prediction(df, version.model)
    return scored_df.withColumn("version_no", lit(version.version_no).cast("bigint"))


def score_prepared(
    warehouse: Warehouse,
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
    version_no: int | None = None,
) -> None:
    """Score every row of the prepared table and overwrite the predictions table."""
    version = load_version(registry or warehouse, model_name, version_no)
    store_predictions(warehouse, warehouse.read(PREPARED_TABLE), version)


def store_predictions(
    warehouse: Warehouse, features_df: DataFrame, version: ModelVersion
) -> None:
    """Score the rows and overwrite the predictions table, deduplicating if it has a primary key."""
    scored_df = score_with_version(features_df, version).select(*_PREDICTION_COLUMNS)
    if has_primary_key(warehouse, PREDICTIONS_TABLE):
        KeyedTable(warehouse, PREDICTIONS_TABLE).overwrite(
            _deduplicate_patients(scored_df)
        )
    else:
        warehouse.replace(PREDICTIONS_TABLE, scored_df)


def _deduplicate_patients(scored_df: DataFrame) -> DataFrame:
    return scored_df.dropna(subset=PATIENT_KEY).distinct()


def roll_back(
    warehouse: Warehouse,
    version_no: int,
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Overwrite the stored predictions by rescoring their features with the given version.

    The registry is not modified. Returns each patient's old and new version and prediction.
    """
    version = load_version(registry or warehouse, model_name, version_no)
    existing_df = read_current_rows(warehouse, PREDICTIONS_TABLE)
    old_df = existing_df.selectExpr(
        PATIENT_KEY, "version_no AS from_version", "prediction AS old_prediction"
    )
    old_df = materialize(old_df.distinct())
    store_predictions(warehouse, existing_df, version)
    new_df = (
        warehouse.read(PREDICTIONS_TABLE)
        .select(PATIENT_KEY, "version_no", "prediction")
        .distinct()
    )
    return old_df.join(new_df, PATIENT_KEY).withColumn(
        "model_uri", lit(f"models:/{model_name}/{version_no}")
    )


def score_keys(
    warehouse: Warehouse,
    keys_df: DataFrame,
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
    feature_table: str = FEATURE_TABLE,
    version_no: int | None = None,
) -> None:
    """Look up features for the given keys, score them and overwrite the predictions table.

    Keys not found in the feature table are scored with all features missing.
    """
    version = load_version(registry or warehouse, model_name, version_no)
    table = KeyedTable(warehouse, feature_table)
    scored_df = score_with_version(store.look_up_features(keys_df, table), version)
    columns = [
        *table.keys,
        store.FOUND_COLUMN,
        *store.get_feature_names(table),
        "version_no",
        "prediction",
    ]
    warehouse.replace(PREDICTIONS_TABLE, scored_df.select(*columns))


def rescore_changed(
    warehouse: Warehouse,
    features_df: DataFrame,
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
    table_name: str = CURRENT_PREDICTIONS,
    version_no: int | None = None,
) -> DataFrame:
    """Upsert predictions for new patients and those whose features or model version changed.

    ``features_df`` must have one row per patient. Returns the scored patients with their
    ``old_prediction`` and new ``prediction``. An unkeyed table written by a full scoring run is
    first deduplicated and given a primary key.
    """
    version = load_version(registry or warehouse, model_name, version_no)
    schema = (
        score_with_version(features_df, version).select(*_PREDICTION_COLUMNS).schema
    )
    if warehouse.exists(table_name) and not has_primary_key(warehouse, table_name):
        scored_df = warehouse.read(table_name).select(*_PREDICTION_COLUMNS)
        warehouse.replace(table_name, _deduplicate_patients(scored_df))
        KeyedTable.adopt(warehouse, table_name, [PATIENT_KEY])
    table = KeyedTable.create(
        warehouse, table_name, schema, [PATIENT_KEY], "each patient's latest prediction"
    )
    existing_df = table.read().select(
        PATIENT_KEY,
        array(*FEATURES, "version_no").alias("old_basis"),
        col("prediction").alias("old_prediction"),
    )
    is_current = array(*FEATURES, lit(version.version_no)).eqNullSafe(col("old_basis"))
    changes_df = materialize(
        score_with_version(
            features_df.join(existing_df, PATIENT_KEY, "left").filter(~is_current),
            version,
        )
    )
    table.upsert(changes_df.select(*_PREDICTION_COLUMNS))
    return changes_df.select(PATIENT_KEY, "old_prediction", "prediction")


def backfill_history(
    warehouse: Warehouse,
    sources: Tables,
    days: Sequence[date],
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
) -> None:
    """Overwrite each day's prediction history partition using the model and data as of that day."""
    versions = load_versions_as_of(registry or warehouse, model_name, days)
    days_by_version: dict[ModelVersion, list[date]] = {}
    for day, version in versions.items():
        days_by_version.setdefault(version, []).append(day)
    scored_dfs = [create_local_df(warehouse.spark, [], _HISTORY_SCHEMA)]
    if versions:
        snapshots_df = build_feature_snapshots(sources, versions).toDF(
            "score_date", PATIENT_KEY, *FEATURES
        )
        for version, version_days in days_by_version.items():
            scored_dfs.append(
                score_with_version(
                    snapshots_df.filter(col("score_date").isin(version_days)), version
                )
            )
    history_df = union_all(scored_dfs).select(*_HISTORY_SCHEMA.names)
    warehouse.replace_partitions(HISTORY_TABLE, history_df, "score_date", days)
