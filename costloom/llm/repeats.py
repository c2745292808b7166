"""Find duplicates among the mostly unique hashed keys extracted from a corpus.

Each document yields hundreds of keys. Stored as rows they would be several times larger than the
corpus, so they are shuffled as compressed blocks, and only records with duplicate keys become
rows. Duplicates within a block are flagged locally: one record per key is routed by that key to
be matched against other blocks, and the rest are salted across buckets to avoid hot-key skew.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.llm.arrays import (
    from_byte_buffers,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from costloom.session import staged

_BUCKET_RECORDS = 500_000
# Maximum fan-out per shuffle; splitting a batch further makes blocks too small to compress.
# Higher bucket counts use multi-pass radix partitioning, with one shuffle per digit.
_MOST_BLOCKS = 2048
# Keys are truncated to a width at which one unique key in 2 ** 14 is a false-positive duplicate.
_SPARE_KEY_BITS = 14
_BLOCK_SCHEMA = "bucket long, block binary"


def make_record_dtype(**fields: str) -> np.dtype:
    """Build a record dtype with a hashed ``key``, ``doc_id``, a ``keep`` flag and ``fields``."""
    return np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("keep", "?"), *fields.items()])


@contextmanager
def repeated_records(
    texts: DataFrame,
    draw: Callable[[pa.RecordBatch], np.ndarray],
    kind: np.dtype,
    expected: float,
    batch_bytes: int = 2**21,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of the records from ``draw`` that have a duplicate key or ``keep`` set.

    ``expected`` is the estimated total record count. Returned keys are truncated, so equal keys
    are only candidate matches, which the caller must verify.
    """
    n_buckets = max(expected / _BUCKET_RECORDS, 2)
    n_digits = math.ceil(math.log(n_buckets, _MOST_BLOCKS))
    base = math.ceil(n_buckets ** (1 / n_digits))
    key_mask = 2 ** min(math.ceil(expected).bit_length() + _SPARE_KEY_BITS, 62) - 1
    schema = from_arrow_schema(_to_arrow_table(np.zeros(0, kind)).schema)

    def extract_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, batch_bytes):
            records = draw(batch)
            records["key"] &= key_mask
            initial_bucket = (
                int(mix64(batch["doc_id"].to_numpy()[:1])[0]) % base**n_digits
            )
            yield _partition_records(records, initial_bucket, 0, base)

    def make_repartitioner(digit: int) -> Callable:
        def repartition_blocks(blocks: pa.Table) -> pa.Table:
            return pa.table(
                _partition_records(
                    _unpack_blocks(blocks, kind),
                    blocks["bucket"][0].as_py(),
                    digit,
                    base,
                )
            )

        return repartition_blocks

    def select_candidates(blocks: pa.Table) -> pa.Table:
        records = _unpack_blocks(blocks, kind)
        _mark_duplicates(records)
        return _to_arrow_table(records[records["keep"]])

    # A record's bucket depends on its batch, so sort to keep task retries deterministic.
    partitioned = texts.sortWithinPartitions("doc_id").mapInArrow(
        extract_and_partition, _BLOCK_SCHEMA
    )
    for digit in range(1, n_digits):
        partitioned = partitioned.groupBy("bucket").applyInArrow(
            make_repartitioner(digit), _BLOCK_SCHEMA
        )
    with staged(
        partitioned.groupBy("bucket").applyInArrow(select_candidates, schema)
    ) as candidates:
        yield candidates


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Set ``keep`` on records with duplicate keys; return the indices of all but one per key."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~run_start_mask(keys[order]))
    records["keep"][order[duplicate_positions]] = True
    records["keep"][order[duplicate_positions - 1]] = True
    return order[duplicate_positions]


def _partition_records(
    records: np.ndarray, bucket: int, digit: int, base: int
) -> pa.RecordBatch:
    """Radix-partition records into compressed blocks, changing only one digit of ``bucket``."""
    duplicate_indices = _mark_duplicates(records)
    partition_keys = records["key"].copy()
    partition_keys[duplicate_indices] ^= mix64(
        records["doc_id"][duplicate_indices] + duplicate_indices
    ).view(np.int64)
    place_value = base**digit
    digit_values = (partition_keys // place_value % base).astype(np.uint16)
    sorted_records = records.take(np.argsort(digit_values, kind="stable"))
    # Transpose into byte planes for compression: adjacent records often match at the same offset.
    planes = sorted_records.view(np.uint8).reshape(-1, records.itemsize).T
    counts = np.bincount(digit_values)
    offsets = lengths_to_offsets(counts)
    nonempty_digits = np.flatnonzero(counts)
    codec = pa.Codec("zstd", 1)
    blocks = [
        counts[value].astype("<i8").tobytes()
        + codec.compress(
            planes[:, offsets[value] : offsets[value + 1]].tobytes(), asbytes=True
        )
        for value in nonempty_digits
    ]
    buckets = bucket + (nonempty_digits - bucket // place_value % base) * place_value
    return pa.record_batch({"bucket": buckets, "block": pa.array(blocks, pa.binary())})


def _unpack_blocks(blocks: pa.Table, kind: np.dtype) -> np.ndarray:
    """Decompress blocks into records, in a deterministic order regardless of block order."""
    codec = pa.Codec("zstd")
    planes = []
    for block in sorted(blocks["block"].to_pylist()):
        size = int.from_bytes(block[:8], "little") * kind.itemsize
        data = np.frombuffer(codec.decompress(block[8:], size), np.uint8)
        planes.append(data.reshape(kind.itemsize, -1))
    return np.ascontiguousarray(np.hstack(planes).T).view(kind).ravel()


def _to_arrow_table(records: np.ndarray) -> pa.Table:
    """Convert records to an Arrow table, dropping ``keep`` and casting raw bytes to binary."""
    columns = {
        name: records[name].copy() for name in records.dtype.names if name != "keep"
    }
    for name, values in columns.items():
        if values.dtype.kind == "V":
            offsets = values.itemsize * np.arange(len(values) + 1)
            columns[name] = from_byte_buffers(values.view(np.uint8), offsets).cast(
                pa.binary()
            )
    return pa.table(columns)
