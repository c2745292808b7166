"""Executor-side kernels for tree traversal, residual aggregation and split finding on row blocks.

This module is pickled by value into each task's closure, so the package does not need to be
installed on the executors. It must therefore not import anything from the package.
"""

import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

L2_PENALTY = 1.0

_BATCHES_PER_BLOCK = 8


class FlatTree(NamedTuple):
    """A tree as node-indexed arrays. A right child is at ``left + 1``; a leaf points to itself."""

    column: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int


class Block(NamedTuple):
    """A batch of cells from one group, with their binned input matrix and label statistics.

    ``stored`` maps each learner number to the cached predictions of that learner's earlier trees.
    """

    group: int
    bins: np.ndarray
    size: np.ndarray
    total: np.ndarray
    spread: float
    stored: Mapping[int, np.ndarray]


class HistogramRequest(NamedTuple):
    """A request for one learner's squared errors and a histogram for each open node of a tree.

    ``recent_trees`` are the completed trees not yet included in the blocks' cached predictions.
    """

    learner_no: int
    base_score: float
    recent_trees: Sequence[FlatTree]
    tree: FlatTree
    open_nodes: Sequence[int]
    train: Sequence[int]
    validate: Sequence[int]


class Split(NamedTuple):
    """A candidate node split. ``left`` and ``right`` are (example count, residual sum) pairs."""

    gain: float
    feature: int
    edge: int
    missing_left: bool
    left: Sequence[float]
    right: Sequence[float]


def build_input_matrix(
    values: np.ndarray,
    left_fill: float = np.nan,
    right_fill: float | np.ndarray = np.inf,
) -> np.ndarray:
    """Duplicate the columns, routing missing values left in the first copy, right in the second."""
    is_missing = np.isnan(values)
    return np.hstack(
        [
            np.where(is_missing, left_fill, values),
            np.where(is_missing, right_fill, values),
        ]
    )


def find_leaf_indices(tree: FlatTree, inputs: np.ndarray) -> np.ndarray:
    """Return the index of the leaf reached by each row of the input matrix."""
    flat_inputs = inputs.ravel()
    row_offsets = np.arange(len(inputs)) * inputs.shape[1]
    node_indices = tree.left[0] + (inputs[:, tree.column[0]] >= tree.threshold[0])
    for _ in range(tree.depth - 1):
        values = flat_inputs.take(row_offsets + tree.column.take(node_indices))
        node_indices = tree.left.take(node_indices) + (
            values >= tree.threshold.take(node_indices)
        )
    return node_indices


def predict(
    base_score: float | np.ndarray, trees: Iterable[FlatTree], inputs: np.ndarray
) -> np.ndarray:
    """Return ``base_score`` plus the leaf value from every tree for each input row."""
    predictions = np.zeros(len(inputs)) + base_score
    for tree in trees:
        predictions += tree.value.take(find_leaf_indices(tree, inputs))
    return predictions


def iter_box_bitmasks(
    columns: Sequence[pa.Array], boxes: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[np.ndarray]:
    """For each box, yield per-row bitmasks of the columns within its ``[lower, upper)`` bounds."""
    inputs = np.column_stack([column.to_numpy() for column in columns]).astype(float)
    bits = 1 << np.arange(len(columns))
    for lower, upper in boxes:
        yield ((inputs >= lower) & (inputs < upper)) @ bits


def pack(
    cells: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin (group, size, total, spread, inputs...) cells and yield one row per pickled ``Block``.

    Missing values go in an extra bin after each feature's last regular bin.
    """
    missing_bins = np.array([len(feature_edges) for feature_edges in edges])
    for batches in batched(cells, _BATCHES_PER_BLOCK):
        groups, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        for group in np.unique(groups):
            size, total, spread, *inputs = (
                column[groups == group] for column in columns
            )
            bins = [
                np.where(
                    np.isnan(values),
                    np.nan,
                    np.searchsorted(feature_edges, values, "right") - 1,
                )
                for feature_edges, values in zip(edges, inputs, strict=True)
            ]
            bin_matrix = build_input_matrix(np.column_stack(bins), -1, missing_bins)
            downcast_bins = bin_matrix.astype(
                np.min_scalar_type(-missing_bins.max() - 1)
            )
            block = Block(int(group), downcast_bins, size, total, spread.sum(), {})
            yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})


def unpack(row: Sequence[bytes]) -> Block:
    """Deserialize a block from a row produced by ``pack``."""
    return Block(*pickle.loads(row[0]))


def store_predictions(block: Block, requests: Sequence[HistogramRequest]) -> Block:
    """Return a copy of the block holding current predictions for the requested learners only."""
    return block._replace(
        stored={
            request.learner_no: _predict_block(block, request) for request in requests
        }
    )


def partial_sums(
    part: int,
    blocks: Iterable[Block],
    requests: Sequence[HistogramRequest],
    widths: list[int],
    unit: float,
) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
    """Sum ``compute_residual_sums`` over a partition, keyed by (learner number, partition)."""
    totals = {}
    for block in blocks:
        for request in requests:
            key = request.learner_no, part
            totals[key] = totals.get(key, 0.0) + compute_residual_sums(
                block, request, widths, unit
            )
    return totals.items()


def compute_residual_sums(
    block: Block, request: HistogramRequest, widths: Sequence[int], unit: float
) -> np.ndarray:
    """Return the training and validation squared errors, followed by the flattened histogram.

    The histogram holds the example count and residual sum per open node and bin, with the bins
    of all features concatenated. Residuals are rounded to a multiple of ``unit``.
    """
    errors = np.zeros(2)
    histogram = np.zeros((2, len(request.open_nodes), sum(widths)))
    is_train = block.group in request.train
    if is_train or block.group in request.validate:
        residual = block.total - block.size * _predict_block(block, request)
        errors[0 if is_train else 1] = block.spread + np.sum(
            residual * residual / block.size
        )
    if is_train:
        _accumulate_histograms(
            _split_by_feature(histogram, widths),
            block,
            request,
            np.rint(residual / unit) * unit,
        )
    return np.concatenate([errors, histogram.ravel()])


def to_wider_part(entry: tuple[tuple[int, int], np.ndarray], fan_in: int) -> tuple:
    """Re-key a partition's sums so that up to ``fan_in`` adjacent partitions share a key."""
    (learner_no, part), sums = entry
    return (learner_no, part // fan_in), (part, sums)


def add_in_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Add partial sums in partition order so that floating-point rounding is deterministic."""
    return sum(sums for _, sums in sorted(parts, key=itemgetter(0)))


def summarize(
    sums: np.ndarray, widths: Sequence[int]
) -> tuple[float, float, list, list]:
    """Return both errors and each node's totals and best ``Split`` from merged residual sums."""
    histograms = _split_by_feature(sums[2:].reshape(2, -1, sum(widths)), widths)
    totals = histograms[0].sum(axis=-1).T.tolist()
    # Use plain tuples, since a named tuple would be pickled with a copy of its class.
    return (
        *sums[:2].tolist(),
        totals,
        [tuple(split) for split in _find_best_splits(histograms)],
    )


def _split_by_feature(histogram: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    return np.split(histogram, np.cumsum(widths)[:-1], axis=-1)


def _structure_score(sums: np.ndarray) -> np.ndarray:
    count, residual_sum = sums
    return residual_sum * residual_sum / (count + L2_PENALTY)


def _find_best_splits(histograms: Sequence[np.ndarray]) -> list[Split]:
    """Find each node's highest-gain split, breaking ties by earliest feature, then lowest edge."""
    bin_counts = [histogram.shape[-1] - 1 for histogram in histograms]
    prefix_sums = np.dstack(
        [hist[..., :-1].cumsum(axis=-1) - hist[..., :-1] for hist in histograms]
    )
    missing_sums = np.dstack([hist[..., -1] for hist in histograms]).repeat(
        bin_counts, axis=-1
    )
    left = np.stack([prefix_sums, prefix_sums + missing_sums], axis=-1)
    parent = histograms[0].sum(axis=-1)[..., None, None]
    right = parent - left
    gains = _structure_score(left) + _structure_score(right) - _structure_score(parent)
    gains[(left[0] == 0) | (right[0] == 0)] = -np.inf

    splits = []
    feature_offsets = np.cumsum([0, *bin_counts])
    for node_idx, node_gains in enumerate(gains):
        bin_idx, missing_left = np.unravel_index(node_gains.argmax(), node_gains.shape)
        child_sums = [
            side[:, node_idx, bin_idx, missing_left].tolist() for side in (left, right)
        ]
        if missing_sums[0, node_idx, bin_idx] == 0:
            # The feature has no missing values at this node, so default to the larger child.
            missing_left = child_sums[0][0] >= child_sums[1][0]
        feature_idx = int(feature_offsets.searchsorted(bin_idx, "right") - 1)
        edge_idx = int(bin_idx - feature_offsets[feature_idx])
        splits.append(
            Split(
                float(node_gains.max()),
                feature_idx,
                edge_idx,
                bool(missing_left),
                *child_sums,
            )
        )
    return splits


def _predict_block(block: Block, request: HistogramRequest) -> np.ndarray:
    base_predictions = block.stored.get(request.learner_no, request.base_score)
    return predict(base_predictions, request.recent_trees, block.bins)


def _accumulate_histograms(
    histograms: Sequence[np.ndarray],
    block: Block,
    request: HistogramRequest,
    residual: np.ndarray,
) -> None:
    # Rows outside the open nodes are indexed past the end of the histogram and discarded.
    num_open_nodes = len(request.open_nodes)
    slot_by_node = np.full(len(request.tree.left), num_open_nodes)
    slot_by_node[request.open_nodes] = range(num_open_nodes)
    row_slots = slot_by_node.take(find_leaf_indices(request.tree, block.bins))
    for column, histogram in enumerate(histograms, len(histograms)):
        flat_indices = row_slots * histogram.shape[-1] + block.bins[:, column]
        for sums, weights in zip(histogram, (block.size, residual), strict=True):
            sums[:] = np.bincount(flat_indices, weights, sums.size)[
                : sums.size
            ].reshape(sums.shape)
