"""Exact Shapley values for tree model predictions, using the full population as background data.

A naive computation would cross join all patients. However, each leaf is an axis-aligned box, so a
patient can be reduced to a *pattern*: a bitmask of the features that fall within the leaf's bounds.
The first pass counts patterns per leaf. These counts determine each leaf's contribution per
pattern and feature, and the second pass sums those contributions for every patient.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, posexplode, struct
from pyspark.sql.types import ArrayType

from costloom.boosting.kernels import iter_box_bitmasks
from costloom.boosting.model import Node, TreeModel
from costloom.boosting.predict import with_prediction
from costloom.schema import DOUBLE, FEATURES, PATIENT_KEY


class _Leaf(NamedTuple):
    value: float
    low: np.ndarray
    high: np.ndarray


def compute_feature_contributions(
    population_df: DataFrame, model: TreeModel
) -> DataFrame:
    """Return one row per patient and feature, with its ``contribution`` to the prediction.

    ``population_df`` must have ``patientid`` and five non-null count features, and is read twice.
    A patient's contributions sum to ``prediction`` minus ``base_value``, the mean prediction.
    """
    leaves = [leaf for tree in model.trees() for leaf in _iter_reachable_leaves(tree)]
    values = np.array([leaf.value for leaf in leaves])
    boxes = [leaf[1:] for leaf in leaves]
    num_features = len(FEATURES)
    counts = _pattern_counts(population_df, boxes)
    effects = _shapley_values(counts) * values[:, None, None]
    base_value = model.base_score + values @ (
        counts[:, -1] / np.maximum(counts.sum(axis=1), 1)
    )

    @arrow_udf(ArrayType(DOUBLE))
    def sum_effects(features: pa.Array) -> pa.Array:
        totals = np.zeros((len(features), num_features))
        for leaf_effects, patterns in zip(
            effects, iter_box_bitmasks(features.flatten(), boxes), strict=True
        ):
            totals += leaf_effects.take(patterns, axis=0)
        offsets = np.arange(0, totals.size + 1, num_features, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, totals.ravel())

    exploded = posexplode(sum_effects(struct(*FEATURES))).alias(
        "feature_no", "contribution"
    )
    return (
        with_prediction(population_df, model)
        .select("*", exploded)
        .select(
            PATIENT_KEY,
            lit(list(FEATURES))[col("feature_no")].alias("feature"),
            array(*FEATURES)[col("feature_no")].alias("feature_value"),
            "contribution",
            lit(float(base_value)).alias("base_value"),
            "prediction",
        )
    )


def _iter_reachable_leaves(tree: Sequence[Node]) -> Iterator[_Leaf]:
    """Yield the leaves that are reachable when all inputs except the count features are missing."""
    nodes_by_no = {node.node_no: node for node in tree}
    queue = [(0, np.full(len(FEATURES), -np.inf), np.full(len(FEATURES), np.inf))]
    for node_no, low, high in queue:
        node = nodes_by_no[node_no]
        if node.feature is None:
            yield _Leaf(node.leaf_value, low, high)
        elif node.feature.lower() in FEATURES:
            threshold = np.where(
                np.array(FEATURES) == node.feature.lower(), node.threshold, np.nan
            )
            queue.append((node.left_no, low, np.fmin(high, threshold)))
            queue.append((node.right_no, np.fmax(low, threshold), high))
        else:
            queue.append(
                (node.left_no if node.missing_left else node.right_no, low, high)
            )


def _pattern_counts(population_df: DataFrame, boxes: Sequence[tuple]) -> np.ndarray:
    """Count patients per leaf and pattern."""
    shape = len(boxes), 2 ** len(FEATURES)

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for leaf_totals, patterns in zip(
                totals, iter_box_bitmasks(batch.columns, boxes), strict=True
            ):
                leaf_totals += np.bincount(patterns, minlength=shape[1])
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "size": totals[totals > 0]}
        )

    counts = np.zeros(shape, np.int64)
    partial_df = population_df.select(*FEATURES).mapInArrow(
        count_patterns, "place long, size long"
    )
    for flat_index, count in partial_df.groupBy("place").sum("size").collect():
        counts.flat[flat_index] = count
    return counts


def _shapley_values(counts: np.ndarray) -> np.ndarray:
    """Return Shapley values of the probability of reaching a leaf, by leaf, pattern and feature."""
    num_features = len(FEATURES)
    subsets = np.arange(counts.shape[1])
    # With a subset's features replaced, a background row reaches the leaf only if its remaining
    # features are within the leaf's bounds.
    match_counts = counts @ (subsets[:, None] | subsets == subsets[-1])
    match_rates = match_counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probabilities = (subsets[:, None] & subsets == subsets) * match_rates[:, None, :]
    values = np.zeros((*counts.shape, num_features))
    for i in range(num_features):
        for subset in subsets[subsets & 1 << i == 0].tolist():
            gain = probabilities[:, :, subset | 1 << i] - probabilities[:, :, subset]
            values[:, :, i] += gain / (
                num_features * math.comb(num_features - 1, subset.bit_count())
            )
    return values
