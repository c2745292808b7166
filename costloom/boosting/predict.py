"""Compute model predictions as DataFrame columns, without a shuffle.

Features are matched case-insensitively to numeric columns, excluding the label. A feature that is
null, NaN or absent from the schema is treated as missing and routed by ``missing_left``.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, posexplode
from pyspark.sql.types import ArrayType, NumericType

from costloom.boosting import kernels
from costloom.boosting.model import Node, TreeModel, flatten
from costloom.functions.values import sql_name
from costloom.schema import DOUBLE, LABEL

# Above this, the generated method is too large for the JVM to compile and an Arrow UDF is faster.
_MAX_INLINED_NODES = 160


def with_prediction(
    df: DataFrame, model: TreeModel, output_col: str = "prediction"
) -> DataFrame:
    """Add a column with the model's prediction for each row."""
    [prediction] = prediction_columns(df, [model])
    return df.withColumn(output_col, prediction)


def explode_predictions(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Return one row per input row and model, adding the index ``model_no`` and ``prediction``."""
    predictions = posexplode(_build_udf_predictions(df, models)).alias(
        "model_no", "prediction"
    )
    return df.select("*", predictions)


def prediction_columns(df: DataFrame, models: Sequence[TreeModel]) -> list[Column]:
    """Build a prediction column per model, using SQL for small models and NumPy for large ones."""
    if sum(len(model.nodes) for model in models) <= _MAX_INLINED_NODES:
        return [_build_sql_prediction(df, model) for model in models]
    predictions = _build_udf_predictions(df, models)
    return [predictions[i] for i in range(len(models))]


def _inputs(df: DataFrame, features: Iterable[str]) -> dict[str, str]:
    """Map each feature to a SQL expression that casts it to double, or is null if it is missing."""
    column_exprs = {}
    for field in df.schema:
        if isinstance(field.dataType, NumericType) and field.name.lower() != LABEL:
            cast_expr = f"double({sql_name(field.name)})"
            can_be_nan = field.dataType.typeName() in ("float", "double")
            column_exprs[field.name.lower()] = (
                f"nanvl({cast_expr}, NULL)" if can_be_nan else cast_expr
            )
    return {
        feature: column_exprs.get(feature, "double(NULL)")
        for feature in sorted(features)
    }


def _build_sql_prediction(df: DataFrame, model: TreeModel) -> Column:
    feature_exprs = _inputs(df, model.split_features())

    def build_node_sql(tree: dict[int, Node], node_no: int) -> str:
        node = tree[node_no]
        if node.feature is None:
            return _to_double_literal(node.leaf_value)
        value = feature_exprs[node.feature.lower()]
        threshold = _to_double_literal(node.threshold)
        left = build_node_sql(tree, node.left_no)
        right = build_node_sql(tree, node.right_no)
        # A comparison with null takes the else branch.
        if node.missing_left:
            return f"if({value} >= {threshold}, {right}, {left})"
        return f"if({value} < {threshold}, {left}, {right})"

    tree_exprs = [
        build_node_sql({node.node_no: node for node in tree}, 0)
        for tree in model.trees()
    ]
    return expr(" + ".join([_to_double_literal(model.base_score), *tree_exprs]))


def _to_double_literal(value: float) -> str:
    return f"{value!r}D" if np.isfinite(value) else f"double('{value}')"


def _build_udf_predictions(df: DataFrame, models: Sequence[TreeModel]) -> Column:
    feature_exprs = _inputs(
        df, set().union(*[model.split_features() for model in models])
    )
    if not feature_exprs:
        return array(*[_build_sql_prediction(df, model) for model in models])
    flat_models = [
        (
            model.base_score,
            [flatten(tree, list(feature_exprs)) for tree in model.trees()],
        )
        for model in models
    ]

    @arrow_udf(ArrayType(DOUBLE))
    def predict(values: pa.Array) -> pa.Array:
        columns = [column.to_numpy(zero_copy_only=False) for column in values.flatten()]
        matrix = kernels.build_input_matrix(np.column_stack(columns))
        predictions = np.column_stack(
            [kernels.predict(*model, matrix) for model in flat_models]
        )
        offsets = np.arange(0, predictions.size + 1, len(flat_models), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    return predict(expr(f"struct({', '.join(feature_exprs.values())})"))
