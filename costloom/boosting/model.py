"""Plain data structures for boosted-tree models, matching the model registry schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

from costloom.boosting.kernels import FlatTree


class Node(NamedTuple):
    """A tree node. Splits route values below ``threshold`` left; leaves have no ``feature``."""

    tree_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    left_no: int | None = None
    right_no: int | None = None
    missing_left: bool | None = None
    gain: float | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that predicts ``base_score`` plus the leaf value from each tree.

    ``inputs`` holds the name and data type of each column the model was trained on.
    """

    inputs: tuple[tuple[str, str], ...]
    base_score: float
    nodes: tuple[Node, ...]

    @classmethod
    def from_row(cls, row: Row) -> "TreeModel":
        """Build a model from a row of the model registry or run store."""
        inputs = tuple(tuple(entry) for entry in row.model_inputs)
        return cls(
            inputs, row.base_score, tuple(Node(**node.asDict()) for node in row.nodes)
        )

    def columns(self) -> tuple[list, float, list]:
        """Return the values for the ``model_inputs``, ``base_score`` and ``nodes`` columns."""
        return list(self.inputs), self.base_score, [tuple(node) for node in self.nodes]

    def trees(self) -> list[list[Node]]:
        """Return the nodes grouped by tree, in ascending ``tree_no`` order."""
        sorted_nodes = sorted(self.nodes, key=attrgetter("tree_no", "node_no"))
        return [list(tree) for _, tree in groupby(sorted_nodes, attrgetter("tree_no"))]

    def split_features(self) -> set[str]:
        """Return the lowercase names of the features used in splits."""
        return {node.feature.lower() for node in self.nodes if node.feature is not None}

    def followed_by(self, other: "TreeModel") -> "TreeModel":
        """Return a combined model that sums the predictions of this model and ``other``."""
        tree_offset = max((node.tree_no for node in self.nodes), default=-1) + 1
        new_nodes = tuple(
            node._replace(tree_no=tree_offset + node.tree_no) for node in other.nodes
        )
        existing_names = {name.lower() for name, _ in self.inputs}
        new_inputs = tuple(
            entry for entry in other.inputs if entry[0].lower() not in existing_names
        )
        base_score = self.base_score + other.base_score
        return TreeModel(self.inputs + new_inputs, base_score, self.nodes + new_nodes)


def traverse_breadth_first(tree: Iterable[Node]) -> list[Node]:
    """Return the nodes reachable from the root (node 0) in breadth-first, left-to-right order."""
    nodes_by_number = {node.node_no: node for node in tree}
    ordered_nodes = [nodes_by_number[0]]
    for node in ordered_nodes:
        if node.feature is not None:
            ordered_nodes += [
                nodes_by_number.pop(node.left_no),
                nodes_by_number.pop(node.right_no),
            ]
    return ordered_nodes


def flatten(
    tree: Iterable[Node], features: Sequence[str], edges: Sequence[np.ndarray] = ()
) -> FlatTree:
    """Convert a tree to breadth-first arrays for evaluation on an input matrix of ``features``.

    If per-feature ``edges`` are given, the matrix must hold bin indices instead of raw values.
    """
    ordered_nodes = traverse_breadth_first(tree)
    feature_names = [feature.lower() for feature in features]
    num_nodes = len(ordered_nodes)
    column = np.zeros(num_nodes, np.intp)
    left = np.arange(num_nodes)
    depth = [0] * num_nodes
    threshold = np.full(num_nodes, np.nan)
    value = np.zeros(num_nodes)
    child_idx = 1
    for i, node in enumerate(ordered_nodes):
        if node.feature is None:
            value[i] = node.leaf_value
            continue
        feature_idx = feature_names.index(node.feature.lower())
        column[i] = (
            feature_idx if node.missing_left else len(feature_names) + feature_idx
        )
        threshold[i] = (
            edges[feature_idx].searchsorted(node.threshold) if edges else node.threshold
        )
        left[i] = child_idx
        depth[child_idx] = depth[child_idx + 1] = depth[i] + 1
        child_idx += 2
    return FlatTree(column, threshold, left, value, depth[-1])
