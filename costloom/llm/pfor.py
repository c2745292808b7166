"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values in the following little-endian layout:

    minimum     4 bytes, subtracted from every value
    width       1 byte, the bit width of the chosen percentile of the deltas
    n_outliers  1 byte, the number of deltas that need more than ``width`` bits
    high_size   1 byte, the number of bytes needed for the high bits of the largest outlier
    low bits    ``width`` bit planes of 128 bits, least significant first
    outliers    their positions in the block, 1 byte each, followed by their high bits
"""

import math

import numpy as np

from costloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_outliers", "u1"), ("high_size", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size, padding the last block with the last value."""
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    width = _bit_length(
        sorted_deltas[:, max(math.ceil(percentile / 100 * BLOCK_SIZE), 1) - 1]
    )
    high_bits = deltas >> width[:, None].astype(np.uint32)
    block_indices, positions = np.nonzero(high_bits)
    n_outliers = np.bincount(block_indices, minlength=len(blocks))
    high_size = (_bit_length(sorted_deltas[:, -1]) - width + 7) // 8

    sizes = _HEADER_DTYPE.itemsize + _PLANE_BYTES * width + n_outliers * (1 + high_size)
    starts = lengths_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [minimum, width, n_outliers, high_size], dtype=_HEADER_DTYPE
    )
    data[_span_indices(starts, _HEADER_DTYPE.itemsize).ravel()] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    for bit in range(width.max(initial=0)):
        plane = np.packbits((deltas & np.uint32(1 << bit)) != 0, bitorder="little")
        has_plane = width > bit
        data[_bit_plane_indices(starts[has_plane], bit)] = plane.reshape(
            -1, _PLANE_BYTES
        )[has_plane]
    position_offsets, high_offsets = _outlier_offsets(
        starts, width, n_outliers, high_size
    )
    data[position_offsets] = positions
    for byte in range(high_size.max(initial=0)):
        has_byte = high_size[block_indices] > byte
        data[high_offsets[has_byte] + byte] = (
            high_bits[block_indices, positions][has_byte] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` into a flat array of values."""
    headers = data[_span_indices(starts, _HEADER_DTYPE.itemsize).ravel()].view(
        _HEADER_DTYPE
    )
    width, n_outliers, high_size = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in range(width.max(initial=0)):
        plane = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
        plane[width > bit] = data[_bit_plane_indices(starts[width > bit], bit)]
        deltas |= np.unpackbits(plane, bitorder="little").reshape(
            -1, BLOCK_SIZE
        ) << np.uint32(bit)
    block_indices = lengths_to_parent_indices(n_outliers)
    position_offsets, high_offsets = _outlier_offsets(
        starts, width, n_outliers, high_size
    )
    high_bits = np.zeros(len(block_indices), np.uint32)
    for byte in range(high_size.max(initial=0)):
        has_byte = high_size[block_indices] > byte
        high_bits[has_byte] |= data[high_offsets[has_byte] + byte] << np.uint32(
            8 * byte
        )
    deltas[block_indices, data[position_offsets]] |= high_bits << width[
        block_indices
    ].astype(np.uint32)
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_plane_indices(starts: np.ndarray, bit: int) -> np.ndarray:
    return _span_indices(
        starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit, _PLANE_BYTES
    )


def _outlier_offsets(
    starts: np.ndarray, width: np.ndarray, n_outliers: np.ndarray, high_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of each outlier's position and of its high bits."""
    section_starts = starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * width
    block_indices = lengths_to_parent_indices(n_outliers)
    rank = concat_ranges(0, n_outliers)
    return (
        section_starts[block_indices] + rank,
        (section_starts + n_outliers)[block_indices] + rank * high_size[block_indices],
    )
