"""Compute each feature's lower bin edges, which are its candidate split thresholds.

Binning depends only on a feature's data type, never on the data volume. An integral feature, such
as a count, can be split at each distinct value. Other features are quantized to a fixed grid
whose points are less than 1% apart.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, posexplode, try_divide, when

from costloom.boosting.model import TreeModel
from costloom.errors import JobError
from costloom.functions.values import is_finite, coalesce_zero

_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")
# Grid points are the numbers with at most this many significant bits.
_GRID_BITS = 8
# It would take over two trillion events to produce this many distinct counts.
_MOST_EDGES = 2**21


def learned_edges(cells: DataFrame, types: Sequence[str]) -> list[np.ndarray]:
    """Compute bin edges from the ``inputs`` array column, given the features' original types."""
    values_df = cells.select(posexplode("inputs").alias("feature", "value"))
    is_integral = lit([dtype in _INTEGRAL_TYPES for dtype in types])[col("feature")]
    step = F.pow(2, floor(log2(F.abs("value"))) - (_GRID_BITS - 1))
    quantized = coalesce_zero(floor(try_divide("value", step)) * step)
    candidates_df = values_df.filter(is_finite("value")).select(
        "feature", when(is_integral, col("value")).otherwise(quantized).alias("point")
    )
    edges_table = candidates_df.distinct().limit(_MOST_EDGES + 1).toArrow()
    if edges_table.num_rows > _MOST_EDGES:
        raise JobError(
            "a feature of whole numbers has too many values; cast it to double"
        )
    feature_indices = edges_table["feature"].to_numpy()
    edges = edges_table["point"].to_numpy()
    return [
        np.append(-np.inf, np.sort(edges[feature_indices == i])[1:])
        for i in range(len(types))
    ]


def get_model_bin_edges(model: TreeModel, features: Sequence[str]) -> list[np.ndarray]:
    """Return a fitted model's thresholds as edges, so examples in a bin follow the same splits."""
    thresholds = {feature.lower(): [-np.inf] for feature in features}
    for node in model.nodes:
        if node.feature is not None:
            thresholds[node.feature.lower()].append(node.threshold)
    return [np.unique(values) for values in thresholds.values()]
