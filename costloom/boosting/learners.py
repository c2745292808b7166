"""Learners that build tree nodes and leaf values from the results of each pass."""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from costloom.boosting.cells import PassResult, AggregatedExamples, PassRequest
from costloom.boosting.kernels import L2_PENALTY, FlatTree, Split
from costloom.boosting.model import Node, TreeModel, traverse_breadth_first

LEARNING_RATE = 0.3
EARLY_STOPPING_ROUNDS = 5
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class Plan:
    """Training configuration for one model.

    With ``validate`` groups, boosting stops early after ``patience`` trees without improvement.
    ``base_score`` is the initial prediction and defaults to the mean training label.
    """

    n_estimators: int
    max_depth: int
    max_leaves: int | None = None
    learning_rate: float = LEARNING_RATE
    train: tuple[Hashable, ...] = ("train",)
    validate: tuple[Hashable, ...] = ()
    patience: int = EARLY_STOPPING_ROUNDS
    base_score: float | None = None

    def __post_init__(self):
        if min(self.n_estimators, self.max_depth, self.patience, self.leaf_limit) < 1:
            raise ValueError(
                f"tree count, depth, leaves and patience must be positive: {self}"
            )

    @property
    def leaf_limit(self) -> int:
        """The maximum number of leaves per tree."""
        full_tree_leaves = 2**self.max_depth
        return (
            full_tree_leaves
            if self.max_leaves is None
            else min(self.max_leaves, full_tree_leaves)
        )

    def sequence(self) -> "Plan":
        """Return a key shared by plans that grow the same trees but may stop at different points."""
        return replace(self, n_estimators=1, patience=1, max_leaves=self.leaf_limit)


class EvalMetrics(NamedTuple):
    """Training and validation RMSE after a boosting round."""

    train_rmse: float
    val_rmse: float


def _leaf_value(sums: Sequence[float], learning_rate: float) -> float:
    count, residual_sum = sums
    return float(learning_rate * residual_sum / (count + L2_PENALTY))


class BoostingLearner:
    """Grows boosted trees for one set of hyperparameters, one level per pass."""

    def __init__(self, cells: AggregatedExamples, plan: Plan):
        self._cells, self._plan = cells, plan
        self.validated = cells.size(plan.validate) > 0
        self.base_score = plan.base_score
        if self.base_score is None:
            self.base_score = cells.mean_label(plan.train)
        self.trees: list[list[Node]] = []
        self.flat_trees: list[FlatTree] = []
        self.curve: list[EvalMetrics] = []
        self._start_tree()

    def ask(self) -> PassRequest:
        # The pass that splits a root also evaluates the previously completed trees.
        validation_groups = self._plan.validate if self._depth == 0 else ()
        return PassRequest(
            self._cells.flatten(self._nodes),
            self._open,
            self._plan.train,
            validation_groups,
        )

    def learn(self, result: PassResult) -> None:
        if self._depth == 0:
            self._measure(result)
            self._nodes = [self._leaf(0, result.totals[0])]
        splits = dict(zip(self._open, result.splits, strict=True))
        candidates = [
            node_no for node_no, split in splits.items() if split.gain > _MIN_SPLIT_GAIN
        ]
        # If the leaf limit does not allow every split at this level, keep the highest-gain ones.
        leaf_budget = self._plan.leaf_limit - (len(self._nodes) + 1) // 2
        nodes_to_split = sorted(candidates, key=lambda node_no: -splits[node_no].gain)[
            :leaf_budget
        ]

        first_child = len(self._nodes)
        for node_no in sorted(nodes_to_split):
            self._split(node_no, splits[node_no])
        self._open = list(range(first_child, len(self._nodes)))
        self._depth += 1
        if (
            len(nodes_to_split) in (0, leaf_budget)
            or self._depth == self._plan.max_depth
        ):
            self.trees.append(self._nodes)
            self.flat_trees.append(self._cells.flatten(self._nodes))
            self._start_tree()

    def _start_tree(self) -> None:
        self._nodes = [Node(len(self.trees), 0, leaf_value=0.0)]
        self._open = [0]
        self._depth = 0

    def _measure(self, result: PassResult) -> None:
        if self.validated and self.trees:
            train_mse = result.train_squared_error / self._cells.size(self._plan.train)
            val_mse = result.validation_squared_error / self._cells.size(
                self._plan.validate
            )
            self.curve.append(EvalMetrics(math.sqrt(train_mse), math.sqrt(val_mse)))

    def _leaf(self, node_no: int, sums: Sequence[float]) -> Node:
        value = _leaf_value(sums, self._plan.learning_rate)
        return Node(len(self.trees), node_no, leaf_value=value)

    def _split(self, node_no: int, split: Split) -> None:
        left_no = len(self._nodes)
        self._nodes[node_no] = Node(
            tree_no=len(self.trees),
            node_no=node_no,
            feature=self._cells.features[split.feature],
            threshold=float(self._cells.edges[split.feature][split.edge]),
            left_no=left_no,
            right_no=left_no + 1,
            missing_left=split.missing_left,
            gain=split.gain,
        )
        self._nodes += [
            self._leaf(left_no, split.left),
            self._leaf(left_no + 1, split.right),
        ]


class LeafRefitLearner:
    """Refits a model's leaf values, one tree per pass, preserving the tree structure."""

    def __init__(
        self, cells: AggregatedExamples, model: TreeModel, train: Sequence[Hashable]
    ):
        self._cells, self._train = cells, train
        self.remaining = model.trees()
        self.base_score = model.base_score
        self.flat_trees: list[FlatTree] = []
        self.nodes: list[Node] = []
        self.leaf_sizes: dict[tuple[int, int], int] = {}

    def ask(self) -> PassRequest:
        tree = self.remaining[0]
        leaf_indices = [
            i
            for i, node in enumerate(traverse_breadth_first(tree))
            if node.feature is None
        ]
        return PassRequest(self._cells.flatten(tree), leaf_indices, self._train)

    def learn(self, result: PassResult) -> None:
        tree = self.remaining.pop(0)
        leaf_numbers = [
            node.node_no
            for node in traverse_breadth_first(tree)
            if node.feature is None
        ]
        sums_by_leaf = dict(zip(leaf_numbers, result.totals, strict=True))
        for i, node in enumerate(tree):
            if node.feature is None:
                leaf_sums = sums_by_leaf.get(node.node_no, (0.0, 0.0))
                self.leaf_sizes[node.tree_no, node.node_no] = int(leaf_sums[0])
                tree[i] = node._replace(
                    leaf_value=_leaf_value(leaf_sums, LEARNING_RATE)
                )
        self.nodes += tree
        self.flat_trees.append(self._cells.flatten(tree))
