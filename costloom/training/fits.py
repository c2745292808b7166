"""Single-model training, cross-validation and the linear baseline.

``df`` has one row per patient record with ``patientid``, the five count features, the label and,
where a job uses it, ``split_name``. Records without a finite label are excluded from training.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from costloom.boosting.learners import Plan
from costloom.boosting.predict import explode_predictions
from costloom.boosting.trainer import FitResult, Trainer
from costloom.errors import NoExamplesError
from costloom.features.prepare import filter_labelled
from costloom.operators.metrics import rmse
from costloom.operators.splits import SPLIT_COLUMN, assign_fold
from costloom.schema import DOUBLE, FEATURES, PATIENT_KEY, LABEL, STRING, make_schema
from costloom.session import create_local_df, union_all
from costloom.sources.warehouse import Warehouse
from costloom.tracking import recording

FOLD_PREDICTIONS_TABLE = "cross_validation_predictions"
FOLD_ERRORS_TABLE = "cross_validation_errors"
BASELINE_WEIGHTS_TABLE = "baseline_weights"
BASELINE_ERRORS_TABLE = "baseline_errors"

# Relative cutoff: smaller singular values of the feature correlation matrix are treated as zero.
_COLLINEARITY_TOLERANCE = 1e-12


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the labelled examples in the train split."""
    return filter_labelled(df).filter(col(SPLIT_COLUMN) == "train")


def fit_and_save(
    warehouse: Warehouse, df: DataFrame, plan: Plan
) -> tuple[FitResult, str]:
    """Fit one model and save it with an input example. Return the fit result and run ID."""
    fit_result = Trainer(filter_labelled(df), held_out=plan.validate).fit(plan)
    input_example = recording.input_example(filter_train_split(df), FEATURES)
    return fit_result, recording.save_model(warehouse, fit_result.model, input_example)


def cross_validate(
    warehouse: Warehouse,
    df: DataFrame,
    depths: Sequence[int],
    n_estimators: int,
    n_folds: int = 3,
) -> DataFrame:
    """Return out-of-fold predictions for every example and depth, with folds grouped by patient.

    All models share the same passes over the data. The predictions and the RMSE per depth and
    fold are written to the warehouse.
    """
    fold_numbers = range(1, n_folds + 1)
    examples = filter_labelled(df).withColumn(
        "fold_no", assign_fold(PATIENT_KEY, n_folds)
    )
    plans = {
        (fold, depth): Plan(
            n_estimators, depth, train=tuple(n for n in fold_numbers if n != fold)
        )
        for fold in fold_numbers
        for depth in depths
    }
    fit_results = Trainer(examples, group="fold_no", fitted=fold_numbers).fit_all(plans)
    out_of_fold = union_all(
        explode_predictions(
            examples.filter(col("fold_no") == fold),
            [fit_results[fold, depth].model for depth in depths],
        )
        for fold in fold_numbers
    )
    max_depth = lit(list(depths))[col("model_no")].alias("max_depth")
    warehouse.replace(
        FOLD_PREDICTIONS_TABLE,
        out_of_fold.select(max_depth, PATIENT_KEY, "fold_no", "prediction", LABEL),
    )
    predictions = warehouse.read(FOLD_PREDICTIONS_TABLE)
    errors = predictions.groupBy("max_depth", "fold_no").agg(
        count("*").alias("example_count"), rmse(LABEL).alias("rmse")
    )
    warehouse.replace(FOLD_ERRORS_TABLE, errors)
    return predictions


class LinearModel(NamedTuple):
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return the model's prediction as a column expression."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(examples: DataFrame) -> LinearModel:
    """Fit an ordinary least squares model from a single aggregation of means and covariances.

    If features are constant or collinear, the minimum-norm solution is used.
    """
    columns = [*FEATURES, LABEL]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    covariances_sql = ", ".join(
        f"covar_pop({columns[i]}, {columns[j]})" for i, j in pairs
    )
    means_sql = ", ".join(f"avg({column})" for column in columns)
    [(example_count, means, covariances)] = examples.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covariances_sql})"
    ).collect()
    if example_count == 0:
        raise NoExamplesError("there is no example to fit a line to")

    cov_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances, strict=True):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    scale = np.sqrt(cov_matrix.diagonal()[:-1])
    scale[scale == 0] = 1
    correlations = cov_matrix[:-1, :-1] / np.outer(scale, scale)
    label_cov = cov_matrix[:-1, -1] / scale
    weights = (
        np.linalg.lstsq(correlations, label_cov, _COLLINEARITY_TOLERANCE)[0] / scale
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(FEATURES, weights.tolist(), strict=True)))


def fit_baseline(warehouse: Warehouse, df: DataFrame) -> LinearModel:
    """Fit a linear model on the train split, and save its weights and RMSE per split."""
    model = fit_least_squares(filter_train_split(df))
    terms = [("intercept", model.intercept), *model.weights.items()]
    weights = create_local_df(
        warehouse.spark, terms, make_schema(term=STRING, weight=DOUBLE)
    )
    warehouse.replace(BASELINE_WEIGHTS_TABLE, weights)
    scored = filter_labelled(df).withColumn("prediction", model.prediction())
    warehouse.replace(
        BASELINE_ERRORS_TABLE,
        scored.groupBy(SPLIT_COLUMN).agg(rmse(LABEL).alias("rmse")),
    )
    return model
