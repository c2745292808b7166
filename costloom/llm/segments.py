"""Partition-based signatures for shingle sets; similar sets always share one (Deng et al., 2015).

Shingles are hash-partitioned into segments, whose number depends on the set's size band. Two sets
that differ in at most ``h`` shingles cannot differ in ``h + 1`` segments, so a set can probe for
matches with any ``h + 1`` *units*. A segment's first unit matches sets with an identical subset in
that segment, and its second also matches subsets that differ by one added or deleted shingle.
"""

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa

from costloom.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from costloom.llm.repeats import make_record_dtype
from costloom.llm.words import hash_strings, split_words

# Signature kinds: the subset in a one-unit segment, the subset in a two-unit segment, a two-unit
# subset with one shingle deleted, and a record that only carries the set size.
SUBSET, OPEN_SUBSET, DELETION, SET_SIZE = range(4)

# ``home`` is true in the set's own size band and false in lower bands, which it only probes.
# ``spare`` is the number of units the set can skip in that band.
SIGNATURE_DTYPE = make_record_dtype(
    size="<i4", spare="<i4", segment="<i4", kind="i1", band="i2", home="?"
)

_BAND_RATIO = 1.5


def signatures(
    batch: pa.RecordBatch, n: int, threshold: Fraction, neighbourhood_share: float
) -> np.ndarray:
    """Build each text's signatures for its own size band and lower bands that may hold matches."""
    doc_ids = batch["doc_id"].to_numpy()
    shingles, sizes = shingle_sets(batch["text"], n)
    band_bounds = _band_upper_bounds(sizes.max())
    home_bands = np.searchsorted(band_bounds, sizes)
    min_bands = np.searchsorted(
        band_bounds, -(-sizes * threshold.numerator // threshold.denominator)
    )

    size_records = np.zeros(len(sizes), SIGNATURE_DTYPE)
    size_records["key"], size_records["doc_id"], size_records["size"] = (
        mix64(doc_ids),
        doc_ids,
        sizes,
    )
    size_records["kind"], size_records["keep"] = SET_SIZE, True
    signature_arrays = [size_records]
    for band_offset in count():
        is_active = (sizes > 0) & (home_bands - band_offset >= min_bands)
        if not is_active.any():
            return np.concatenate(signature_arrays)
        template = size_records[is_active]
        template["keep"], template["band"], template["home"] = (
            False,
            home_bands[is_active] - band_offset,
            band_offset == 0,
        )
        active_shingles = shingles[np.repeat(is_active, sizes)]
        upper_bounds = band_bounds[template["band"]]
        signature_arrays += _build_band_signatures(
            template, active_shingles, upper_bounds, threshold, neighbourhood_share
        )


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    words = split_words(texts)
    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    starts = lengths_to_offsets(words.counts + n - 1)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for position, multiplier in enumerate(mix64(np.arange(n)) | np.uint64(1)):
        hashes += padded[position : position + len(hashes)] * multiplier
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    hashes = mix64(hashes[concat_ranges(starts[:-1], counts)])

    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], np.diff(lengths_to_offsets(distinct_mask)[offsets])


def _band_upper_bounds(max_size: int) -> np.ndarray:
    bounds = [1]
    while bounds[-1] < max_size:
        bounds.append(int(bounds[-1] * _BAND_RATIO) + 1)
    return np.array(bounds)


def _build_band_signatures(
    sets: np.ndarray,
    shingles: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: Fraction,
    neighbourhood_share: float,
) -> list[np.ndarray]:
    """Build each set's subset and deletion signatures for the band ending at its upper bound."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes = sets["size"].astype(np.int64)
    n_segments = upper_bounds * (denominator - numerator) // numerator + 1
    max_differences = (
        (sizes + np.minimum(sizes, upper_bounds))
        * (denominator - numerator)
        // (denominator + numerator)
    )

    # Segments are hash ranges, so each segment's shingles are contiguous in sorted order.
    segment_offsets = lengths_to_offsets(n_segments)
    local_segments = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
        n_segments, sizes
    ) >> 31
    global_segments = np.repeat(segment_offsets[:-1], sizes) + local_segments
    segment_sizes = np.bincount(global_segments, minlength=segment_offsets[-1])
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles))])

    subsets = sets.take(lengths_to_parent_indices(n_segments))
    segment_ids = concat_ranges(0, n_segments)
    hash_sums = np.diff(prefix_sums[lengths_to_offsets(segment_sizes)]) + mix64(
        segment_ids << 16 | subsets["band"]
    )
    allows_deletions = segment_ids < np.repeat(
        n_segments * neighbourhood_share, n_segments
    )
    # Skip single-shingle segments: a deletion would only produce the empty-segment hot key.
    has_deletions = allows_deletions & (segment_sizes > 1)
    n_units = n_segments + np.add.reduceat(
        has_deletions, segment_offsets[:-1], dtype=np.int64
    )
    subsets["key"], subsets["segment"] = mix64(hash_sums), segment_ids
    subsets["kind"] = np.where(has_deletions, OPEN_SUBSET, SUBSET)
    subsets["spare"] = np.repeat(n_units - max_differences - 1, n_segments)

    deleted_indices = np.flatnonzero(has_deletions[global_segments])
    deletions = subsets.take(global_segments[deleted_indices])
    deletions["key"] = mix64(
        hash_sums[global_segments[deleted_indices]] - mix64(shingles[deleted_indices])
    )
    deletions["kind"] = DELETION
    return [subsets, deletions]
