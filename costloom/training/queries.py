"""End-to-end training jobs that run on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from costloom.boosting.learners import Plan
from costloom.boosting.predict import with_prediction
from costloom.boosting.trainer import Trainer, extend_model, refit_leaves
from costloom.errors import NoCandidateError, NoExamplesError
from costloom.features import prepare, store
from costloom.features.queries import build_stale_feature_table
from costloom.operators.splits import SPLIT_COLUMN
from costloom.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURES,
    INT,
    PATIENT_KEY,
    LABEL,
    PREPARED_TABLE,
    STRING,
    make_schema,
)
from costloom.session import create_local_df, materialize
from costloom.sources.tables import ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.tracking import recording, registry, runs
from costloom.training import fits, forecast

_WAVE_SIZE = 8
_ERROR_COLUMNS = ("example_count", "train_rmse", "val_rmse", "test_rmse", "is_best")


def _prepare_training_data(
    spark: SparkSession, sf_dir: str
) -> tuple[Warehouse, DataFrame]:
    """Return a scratch warehouse and its prepared rows, with null IDs dropped and splits assigned."""
    warehouse = Warehouse.scratch(spark)
    prepare.prepare(warehouse, ParquetFolder(spark, sf_dir))
    df = warehouse.read(PREPARED_TABLE).filter(f"{PATIENT_KEY} IS NOT NULL")
    return warehouse, prepare.with_split(df.select(PATIENT_KEY, *FEATURES, LABEL))


def _get_distinct_patients(df: DataFrame) -> DataFrame:
    return df.drop(LABEL).distinct()


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a 30-tree model, then score every patient."""
    warehouse, df = _prepare_training_data(spark, sf_dir)
    _, run_id = fits.fit_and_save(warehouse, df, Plan(30, max_depth=4, max_leaves=10))
    model = recording.load_model(warehouse, run_id)
    return with_prediction(_get_distinct_patients(df), model).select(
        PATIENT_KEY, SPLIT_COLUMN, "prediction"
    )


def fit_with_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model with early stopping on validation error and return its learning curve."""
    warehouse, df = _prepare_training_data(spark, sf_dir)
    fit_result, _ = fits.fit_and_save(
        warehouse, df, Plan(100, max_depth=4, validate=("val",))
    )
    example_count = prepare.filter_labelled(df).count()
    curve = [
        (i, example_count, *errors, i == fit_result.trees_kept)
        for i, errors in enumerate(fit_result.curve, 1)
    ]
    schema = make_schema(
        round_no=INT,
        example_count=BIGINT,
        train_rmse=DOUBLE,
        val_rmse=DOUBLE,
        is_best=BOOLEAN,
    )
    return create_local_df(spark, curve, schema)


def fit_with_missing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score patients with a model whose training data includes those not in the feature table."""
    sources = ParquetFolder(spark, sf_dir)
    feature_table = build_stale_feature_table(Warehouse.scratch(spark), sources)
    records = prepare.read_patient_records(sources, LABEL).filter(
        f"{PATIENT_KEY} IS NOT NULL"
    )
    df = prepare.with_split(materialize(store.look_up_features(records, feature_table)))
    model = Trainer(prepare.filter_labelled(df)).fit(Plan(10, max_depth=4)).model
    scored = with_prediction(_get_distinct_patients(df), model)
    return scored.select(PATIENT_KEY, store.FOUND_COLUMN, SPLIT_COLUMN, "prediction")


def boost_exact_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit five trees with exact greedy split finding and score each labelled patient."""
    examples = materialize(prepare.build_examples(ParquetFolder(spark, sf_dir)))
    trainer = Trainer(examples.withColumn(SPLIT_COLUMN, lit("train")))
    try:
        model = trainer.fit(Plan(5, max_depth=3)).model
    except NoExamplesError:
        return create_local_df(
            spark, [], make_schema(patientid=STRING, prediction=DOUBLE)
        )
    return with_prediction(_get_distinct_patients(examples), model).select(
        PATIENT_KEY, "prediction"
    )


def refresh_leaf_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the registered model's leaves on current costs and return their old and new values."""
    tables = ParquetFolder(spark, sf_dir)
    old_model = registry.load_latest(tables).model
    examples = materialize(prepare.build_examples(tables).drop(PATIENT_KEY))
    new_model, leaf_counts = refit_leaves(old_model, examples)
    recording.save_model(
        Warehouse.scratch(spark), new_model, recording.input_example(examples, FEATURES)
    )
    old_values, new_values = (
        {(node.tree_no, node.node_no): node.leaf_value for node in model.nodes}
        for model in (old_model, new_model)
    )
    schema = make_schema(
        tree_no=INT,
        node_no=INT,
        example_count=BIGINT,
        old_value=DOUBLE,
        new_value=DOUBLE,
    )
    leaves = [
        (*leaf, count, old_values[leaf], new_values[leaf])
        for leaf, count in leaf_counts.items()
    ]
    return create_local_df(spark, leaves, schema)


def continue_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add ten trees to the registered model using current data; return old and new predictions."""
    old_model = registry.load_latest(ParquetFolder(spark, sf_dir)).model
    warehouse, df = _prepare_training_data(spark, sf_dir)
    new_model = extend_model(
        old_model, prepare.filter_labelled(df), Plan(10, max_depth=3)
    )
    input_example = recording.input_example(fits.filter_train_split(df), FEATURES)
    recording.save_model(warehouse, new_model, input_example)
    scored = with_prediction(
        with_prediction(_get_distinct_patients(df), old_model, "old_prediction"),
        new_model,
    )
    return scored.select(PATIENT_KEY, SPLIT_COLUMN, "old_prediction", "prediction")


def fit_linear_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the least-squares baseline used to benchmark tree models and score every patient."""
    warehouse, df = _prepare_training_data(spark, sf_dir)
    try:
        model = fits.fit_baseline(warehouse, df)
    except NoExamplesError:
        schema = make_schema(patientid=STRING, split_name=STRING, prediction=DOUBLE)
        return create_local_df(spark, [], schema)
    return _get_distinct_patients(df).select(
        PATIENT_KEY, SPLIT_COLUMN, model.prediction().alias("prediction")
    )


def fit_next_year_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast 2024 billed claims with a model trained on 2022 event counts and 2023 claims."""
    return forecast.backtest(ParquetFolder(spark, sf_dir), 2022)
