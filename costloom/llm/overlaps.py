"""Exact Jaccard similarity between two bounded groups of texts."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from costloom.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from costloom.llm.words import split_words

_SHINGLES_PER_PRODUCT = 1024


def compute_similarity_mask(
    texts: pa.Array, is_right: np.ndarray, n: int, threshold: Fraction
) -> np.ndarray:
    """Return a left-by-right mask of pairs meeting the Jaccard threshold, given non-empty texts."""
    encoded_texts = texts.dictionary_encode()
    text_codes = encoded_texts.indices.to_numpy()
    left_codes = text_codes[~is_right]
    right_codes = text_codes[is_right]
    shingle_ids, text_indices = _encode_shingles(encoded_texts.dictionary, n)
    set_sizes = np.bincount(text_indices, minlength=len(encoded_texts.dictionary))

    # Shingles unique to one text are in no intersection, and those shared by all are in every one.
    doc_freq = np.bincount(shingle_ids)
    intersection = np.full(
        (len(left_codes), len(right_codes)),
        np.count_nonzero(doc_freq == len(set_sizes)),
    )
    is_informative = ((doc_freq > 1) & (doc_freq < len(set_sizes)))[shingle_ids]
    text_indices = text_indices[is_informative]
    chunk_ids, chunk_offsets = np.divmod(
        np.cumsum(run_start_mask(shingle_ids[is_informative])) - 1,
        _SHINGLES_PER_PRODUCT,
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)), len(chunk_ids)]
    ):
        incidence = np.zeros((len(set_sizes), chunk_offsets[end - 1] + 1), np.float32)
        incidence[text_indices[start:end], chunk_offsets[start:end]] = 1
        intersection += (incidence[left_codes] @ incidence[right_codes].T).astype(
            np.int32
        )
    union = set_sizes[left_codes, None] + set_sizes[right_codes] - intersection
    meets_threshold = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return meets_threshold | (left_codes[:, None] == right_codes)


def _encode_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs as two arrays, sorted by shingle id.

    Shingles are dictionary-encoded one word at a time, so unlike hashes their ids cannot collide.
    """
    words = split_words(texts)
    text_offsets = lengths_to_offsets(words.counts + n - 1)
    padded_codes = np.zeros(text_offsets[-1], np.int64)
    padded_codes[concat_ranges(text_offsets[:-1], words.counts)] = words.codes + 1
    shingle_counts = np.maximum(words.counts - n + 1, words.counts > 0)
    shingle_starts = concat_ranges(text_offsets[:-1], shingle_counts)
    shingle_ids = padded_codes[shingle_starts]
    for position in range(1, n):
        extended_ids = (
            shingle_ids * (len(words.vocabulary) + 1)
            + padded_codes[shingle_starts + position]
        )
        shingle_ids = (
            pa.array(extended_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    pair_keys = np.sort(
        shingle_ids * len(texts) + lengths_to_parent_indices(shingle_counts)
    )
    return np.divmod(pair_keys[run_start_mask(pair_keys)], len(texts))


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per id, preserving the connected components of the input edges."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    labels = np.arange(len(ids))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    is_non_root = ids[labels] != ids
    return ids[is_non_root], ids[labels][is_non_root]
