"""Regression metrics as aggregate expressions, evaluating any number of groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

METRIC_NAMES = (
    "example_count",
    "sum_on_target",
    "mean_on_target",
    "mean_absolute_error",
    "mean_squared_error",
    "root_mean_squared_error",
    "max_error",
    "r2_score",
    "mean_absolute_percentage_error",
)

# Avoids division by zero in the percentage error when the label is zero.
_LABEL_EPSILON = 2.0**-52


def rmse(label_col: str, prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = col(prediction_col) - col(label_col)
    return sqrt(avg(error * error))


def regression_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    label_col: str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute all ``METRIC_NAMES``, one row per group; ``r2_score`` is null for constant labels."""
    abs_error = F.abs(col(prediction_col) - col(label_col))
    mse = avg(abs_error * abs_error)
    aggregates = {
        "example_count": count("*").cast("double"),
        "sum_on_target": F.sum(label_col),
        "mean_on_target": avg(label_col),
        "mean_absolute_error": avg(abs_error),
        "mean_squared_error": mse,
        "root_mean_squared_error": sqrt(mse),
        "max_error": F.max(abs_error),
        "r2_score": when(
            F.min(label_col) < F.max(label_col), 1 - try_divide(mse, var_pop(label_col))
        ),
        "mean_absolute_percentage_error": avg(
            abs_error / greatest(F.abs(label_col), lit(_LABEL_EPSILON))
        ),
    }
    return predictions.groupBy(*keys).agg(
        *[aggregates[name].alias(name) for name in METRIC_NAMES]
    )


def unpivot_metrics(metrics: DataFrame, prefix_col: str) -> DataFrame:
    """Unpivot the metric columns into rows with names such as ``val_r2_score``.

    ``prefix_col`` supplies the name prefix and is dropped. All other columns are kept.
    """
    id_cols = [name for name in metrics.columns if name not in METRIC_NAMES]
    unpivoted = metrics.unpivot(id_cols, list(METRIC_NAMES), "metric", "metric_value")
    return unpivoted.withColumn("metric", concat_ws("_", prefix_col, "metric")).drop(
        prefix_col
    )
