"""Distributed training data and the passes that aggregate residuals over it.

Under squared error, examples with identical features reduce to three sufficient statistics: their
count, label sum and sum of squared label deviations. Examples are therefore pre-aggregated into
one row, called a cell, per distinct feature vector. This is lossless, collapses duplicates and
common profiles, and removes skew.

Training makes a hundred or more passes over the cells, so they are binned once, via Arrow, into
NumPy blocks that are written to shared storage. Passes run on a cached RDD of these blocks, which
avoids query planning on each pass. Predictions are only cached, and are recomputed from the trees
if a partition is lost.

Histogram data grows with the number of tasks and bins, so merging and split finding happen on the
executors. Only ten numbers per open node are collected to the driver. Every task in every pass
also reports a few kilobytes of metrics, so the task count is based on the number of cells and
cores rather than on the partitioning of the much larger source tables.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit, var_pop

from costloom.boosting import kernels
from costloom.boosting.model import Node, flatten
from costloom.functions.values import deterministic_sum
from costloom.session import run_concurrently, materialize

CELLS_PER_TASK_SETTING = "spark.costloom.cellsPerTask"
_CELLS_PER_TASK = 50_000
# Once every core has a task, task size grows by up to this factor before more tasks are added.
_TASK_GROWTH = 32

# Every pass re-evaluates the trees a learner has added since its last prediction snapshot.
_TREES_PER_SNAPSHOT = 6
# Each snapshot derives from the previous one. Reset after this many to keep the RDD lineage short.
_LONGEST_LINEAGE = 16
# Maximum number of partial sums merged per key at each level of the tree reduction.
_FAN_IN = 32


class PassResult(NamedTuple):
    """The result of one pass over the data for one learner.

    For each open node, ``totals`` holds the example count and residual sum, and ``splits`` holds
    the split with the highest gain.
    """

    train_squared_error: float
    validation_squared_error: float
    totals: Sequence[Sequence[float]]
    splits: Sequence[kernels.Split]


class PassRequest(NamedTuple):
    """The tree nodes a learner needs statistics for, and the groups to aggregate over."""

    tree: kernels.FlatTree
    open_nodes: list[int]
    train: Sequence[Hashable]
    validate: Sequence[Hashable] = ()


class Learner(Protocol):
    """A model in training that requests statistics on each pass and builds trees from them."""

    base_score: float
    flat_trees: list[kernels.FlatTree]

    def ask(self) -> PassRequest: ...

    def learn(self, result: PassResult) -> None: ...


class AggregatedExamples:
    """Examples from the given groups (splits or folds), aggregated by group and feature vector.

    ``find_edges`` receives only the ``fitted`` groups' cells and returns each feature's bin edges.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        group: str,
        fitted: Sequence[Hashable],
        held_out: Sequence[Hashable],
        find_edges: Callable[[DataFrame], list[np.ndarray]],
    ):
        self.features = list(features)
        self._groups = [*fitted, *held_out]
        cells = materialize(self._aggregate(examples, label, group))
        train_cells = cells.filter(col("group") < len(fitted))
        self._totals, self.edges = run_concurrently(
            examples.sparkSession,
            [partial(_totals, cells), partial(find_edges, train_cells)],
        )
        self._widths = [len(edges) + 1 for edges in self.edges]
        input_cols = [
            col("inputs")[i].alias(f"input_{i}") for i in range(len(features))
        ]
        num_tasks = _get_max_tasks(
            examples.sparkSession, self._total("cells", self._groups)
        )
        coalesced_df = cells.select(
            "group", "size", "total", "spread", *input_cols
        ).coalesce(num_tasks)
        blocks_df = coalesced_df.mapInArrow(
            partial(kernels.pack, edges=self.edges), "block binary"
        )
        self._bare_blocks = self._blocks = materialize(blocks_df).rdd.map(
            kernels.unpack
        )
        self._learner_numbers: dict[Learner, int] = {}
        self._stored_trees: dict[Learner, int] = {}
        self._lineage = 0

        # Boosting never increases the squared error, so no residual sum can exceed this bound.
        # Below it, sums of multiples of the unit are exact and therefore order-independent, so
        # two splits that partition the examples identically have exactly the same gain.
        bound = math.sqrt(self.size(fitted)) * math.sqrt(self._total("squares", fitted))
        self._unit = math.ulp(2 * max(bound, 1.0))

    def size(self, groups: Sequence[Hashable]) -> float:
        """Return the number of examples in the given groups."""
        return self._total("size", groups)

    def mean_label(self, groups: Sequence[Hashable]) -> float:
        """Return the mean label of the given groups, which must contain at least one example."""
        return self._total("total", groups) / self.size(groups)

    def flatten(self, tree: Sequence[Node]) -> kernels.FlatTree:
        """Flatten a tree for evaluation on bin indices. Its thresholds must be bin edges."""
        return flatten(tree, self.features, self.edges)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the cells on the executors for a series of passes; lost partitions are reread."""
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield
        finally:
            self._forget_predictions()

    def teach(self, learners: Sequence[Learner]) -> None:
        """Run one pass over the cells and update each learner with the statistics it requested."""
        uncached_tree_counts = [
            len(learner.flat_trees) - self._stored_trees.get(learner, 0)
            for learner in learners
        ]
        if max(uncached_tree_counts) >= _TREES_PER_SNAPSHOT:
            self._snapshot(learners)
        requests = [self._request(learner) for learner in learners]
        widths = self._widths

        sum_partition = partial(
            kernels.partial_sums, requests=requests, widths=widths, unit=self._unit
        )
        sums = _reduce_by_learner(
            self._blocks.mapPartitionsWithIndex(sum_partition), len(learners)
        )
        summaries = sums.mapValues(partial(kernels.summarize, widths=widths))
        results = {
            learner_no: summary for (learner_no, _), summary in summaries.collect()
        }
        # Otherwise shuffle files from hundreds of passes would accumulate until garbage collection.
        summaries.cleanShuffleDependencies()
        for learner, request in zip(learners, requests, strict=True):
            *stats, splits = (
                results[request.learner_no] if results else self._empty_summary(request)
            )
            learner.learn(
                PassResult(*stats, [kernels.Split(*split) for split in splits])
            )

    def _empty_summary(self, request: kernels.HistogramRequest) -> tuple:
        sums = np.zeros(2 + 2 * len(request.open_nodes) * sum(self._widths))
        return kernels.summarize(sums, self._widths)

    def _aggregate(self, examples: DataFrame, label: str, group: str) -> DataFrame:
        input_cols = [col(feature).cast("double") for feature in self.features]
        agg_exprs = {
            "size": count("*").cast("double"),
            "total": deterministic_sum(label),
            "spread": var_pop(label) * count("*"),
            "inputs": array(*input_cols),
        }
        group_idx = array_position(lit(self._groups), col(group)) - 1
        return (
            examples.filter(col(group).isin(self._groups))
            .groupBy(group_idx.alias("group"), *input_cols)
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .select("group", *agg_exprs)
        )

    def _numbers(self, groups: Sequence[Hashable]) -> list[int]:
        return [self._groups.index(name) for name in groups]

    def _total(self, column: str, groups: Sequence[Hashable]) -> float:
        group_indices = self._numbers(groups)
        return sum(row[column] for row in self._totals if row.group in group_indices)

    def _request(self, learner: Learner) -> kernels.HistogramRequest:
        num_cached_trees = self._stored_trees.get(learner, 0)
        pass_request = learner.ask()
        return kernels.HistogramRequest(
            learner_no=self._learner_numbers.setdefault(
                learner, len(self._learner_numbers)
            ),
            base_score=learner.base_score,
            recent_trees=learner.flat_trees[num_cached_trees:],
            tree=pass_request.tree,
            open_nodes=pass_request.open_nodes,
            train=self._numbers(pass_request.train),
            validate=self._numbers(pass_request.validate),
        )

    def _snapshot(self, learners: Sequence[Learner]) -> None:
        """Cache the given learners' predictions, replacing all previously cached predictions."""
        if self._lineage == _LONGEST_LINEAGE:
            self._forget_predictions()
        requests = [self._request(learner) for learner in learners]
        updated_blocks = self._blocks.map(
            partial(kernels.store_predictions, requests=requests)
        )
        updated_blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        self._blocks.unpersist()
        self._blocks, self._lineage = updated_blocks, self._lineage + 1
        self._stored_trees = {learner: len(learner.flat_trees) for learner in learners}

    def _forget_predictions(self) -> None:
        self._blocks.unpersist()
        self._blocks, self._lineage, self._stored_trees = self._bare_blocks, 0, {}


def _get_max_tasks(spark: SparkSession, cell_count: float) -> int:
    """Return the maximum number of tasks for a pass over ``cell_count`` cells."""
    target_tasks = cell_count / int(
        spark.conf.get(CELLS_PER_TASK_SETTING, str(_CELLS_PER_TASK))
    )
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(max(1, min(target_tasks, num_cores), target_tasks / _TASK_GROWTH))


def _reduce_by_learner(sums: RDD, learner_count: int) -> RDD:
    """Tree-reduce partial sums keyed by (learner, partition) to one total per learner."""
    num_partitions = max_tasks = sums.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        rekeyed_sums = sums.map(partial(kernels.to_wider_part, fan_in=_FAN_IN))
        num_tasks = min(num_partitions * learner_count, max_tasks)
        sums = rekeyed_sums.groupByKey(num_tasks).mapValues(kernels.add_in_order)
    return sums


def _totals(cells: DataFrame) -> list[Row]:
    totals_df = cells.groupBy("group").agg(
        count("*").alias("cells"),
        F.sum("size").alias("size"),
        deterministic_sum("total").alias("total"),
        F.expr("sum(spread + total * total / size) AS squares"),
    )
    return sorted(totals_df.collect())
