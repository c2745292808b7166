"""Per-shard Burrows-Wheeler transforms (BWTs), merged without re-sorting their suffixes.

The merge uses the interleave refinement of Holt and McMillan (2014). Following Egidi and Manzini
(2017), the pass in which two adjacent rotations first differ gives the length of their longest
common prefix (LCP).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from costloom.llm.arrays import run_start_mask, lengths_to_offsets

# A position and three ranks must fit in one 64-bit sort key.
SHARD_BYTES = 2**16

_KEY_BITS = 48


class BwtResult(NamedTuple):
    """The start offsets of a shard's sorted rotations, and the byte preceding each."""

    starts: np.ndarray
    last: np.ndarray


def compute_bwt(shard: np.ndarray, depth: int) -> BwtResult:
    """Sort the rotations of a shard by at least their first ``depth`` bytes.

    Each iteration packs the ranks of several shorter prefixes into one sort key.
    """
    if not 0 < len(shard) <= SHARD_BYTES:
        raise ValueError(f"a shard holds 1 to {SHARD_BYTES} bytes")
    positions = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    prefix_len = 1
    while True:
        keys = positions.copy()
        for step in range(_KEY_BITS // rank_bits):
            keys |= np.roll(ranks, -step * prefix_len) << np.uint64(
                64 - (step + 1) * rank_bits
            )
        keys.sort()
        starts = keys.astype(np.uint16).astype(np.intp)
        prefix_len *= _KEY_BITS // rank_bits
        if prefix_len >= depth:
            return BwtResult(starts, shard[starts - 1])
        ranks[starts], rank_bits = (
            np.cumsum(run_start_mask(keys >> np.uint64(16))) - 1,
            16,
        )


def merge_bwts(
    transforms: Sequence[BwtResult], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rotations of all shards, ordering them by their first ``depth`` bytes.

    Returns their start offsets in the concatenated shards and the LCP array: each rotation's
    common prefix length with its predecessor, capped at ``depth``. The interleave starts in
    shard order. Each pass stably sorts it by the byte preceding each rotation, which extends
    the sorted prefix by one byte. The original text is never read.
    """
    offsets = lengths_to_offsets([len(shard.last) for shard in transforms])
    last_column = np.concatenate([shard.last for shard in transforms])
    starts, lf_mapping = np.empty((2, len(last_column)), np.int32)
    for shard, offset in zip(transforms, offsets, strict=False):
        rows = offset + np.arange(len(shard.last))
        starts[rows] = offset + shard.starts
        lf_mapping[offset + np.argsort(shard.last, kind="stable")] = rows

    interleave = np.arange(len(last_column), dtype=np.int32)
    is_block_start = run_start_mask(np.sort(last_column, kind="stable"))
    block_ids = np.zeros(len(last_column), np.int32)
    lcp = np.zeros(len(last_column), np.min_scalar_type(depth))
    for _ in range(depth):
        sort_order = np.argsort(last_column.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave.take(sort_order))
        is_block_start |= run_start_mask(block_ids.take(sort_order))
        lcp += ~is_block_start
        np.cumsum(is_block_start, out=block_ids)
    return starts.take(interleave), lcp
