"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of ``n`` tokens costs ``n`` in the dense
layers and a multiple of ``n * n`` in attention. Sequences of equal length can therefore vary
widely in cost, and the most expensive one becomes the straggler for its whole training step.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Iterator, NamedTuple, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, pmod, substring, transform, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.llm.arrays import lengths_to_offsets, slice_by_size, rebatch_by_text_size
from costloom.llm.corpus import count_text_bytes, prepare_texts
from costloom.llm.tokenizing import ID_TYPE, make_encoder_factory

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_padding": pa.int64(),
        "cost": pa.float64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "ids": pa.binary(),
    }
)
_POOL_DOCUMENTS = 2**17
# With more pools than this, a task packs several pools sequentially.
_MAX_TASKS = 2**16
_TOKENS_PER_BATCH = 2**19


@dataclass(frozen=True)
class CostModel:
    """Estimated training cost of a piece. By default, attention adds one sixth at 2,048 tokens."""

    linear: float = 1.0
    quadratic: float = 1 / 12_288

    def __call__(self, length: int) -> float:
        return length * (self.linear + self.quadratic * length)


class Piece(NamedTuple):
    """A contiguous span of tokens from the document at index ``document`` in a pool."""

    document: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    cost_model: CostModel = CostModel(),
    pad_id: int = 0,
    pool_bytes: int = 2**24,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Documents are hash-partitioned by id into pools of about ``pool_bytes`` of text, which are
    tokenized and balanced independently. This mixes sources and makes the result independent of
    the input partitioning. Every token appears in exactly one sequence, and each pool's padding
    totals less than one sequence.

    Returns one row per sequence with ``sequence_id`` (unique but not consecutive), ``n_tokens``,
    ``n_padding``, ``cost``, ``pieces`` and ``ids`` (little-endian unsigned 32-bit integers). Token
    ids are padded to ``capacity`` unless their count is a power of two. Each document ends with
    ``end_id``, so an empty document contains only that token. Documents of equal length are
    placed in ascending id order.

    Rows with a null id are dropped, and duplicate ids keep the greatest text. Null text is treated
    as empty, long text is not truncated, and other columns are ignored. Empty input produces an
    empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = prepare_texts(docs)
    n_pools = math.ceil(
        max(count_text_bytes(texts) / pool_bytes, texts.count() / _POOL_DOCUMENTS, 1)
    )
    encoder_factory = make_encoder_factory(docs.sparkSession, tokenizer_file, end_id)

    # Spark detects the iterator UDF variant from these exact ``typing`` annotations.
    def pack_pool(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoder, tokens_by_doc = encoder_factory(), {}
        for batch in rebatch_by_text_size(batches):
            ids, lengths = encoder.encode(batch["text"])
            token_arrays = np.split(
                ids.astype(np.min_scalar_type(ids.max())),
                lengths_to_offsets(lengths)[1:-1],
            )
            tokens_by_doc.update(
                zip(batch["doc_id"].to_pylist(), token_arrays, strict=True)
            )
        documents = sorted(tokens_by_doc.items())
        sequences = pack_balanced(
            [len(ids) for _, ids in documents], capacity, cost_model
        )
        for batch_slice in slice_by_size(
            np.full(len(sequences), capacity), _TOKENS_PER_BATCH
        ):
            records = [
                {
                    "sequence_id": seq_index * n_pools + key[0].as_py(),
                    "cost": sum(cost_model(piece.length) for piece in pieces),
                    **_assemble_sequence(pieces, documents, capacity, pad_id),
                }
                for seq_index, pieces in enumerate(
                    sequences[batch_slice], batch_slice.start
                )
            ]
            yield pa.RecordBatch.from_pylist(records, _SEQUENCE_SCHEMA)

    pools = texts.withColumn("pool", pmod(xxhash64("doc_id"), lit(n_pools)).cast("int"))
    partitioned = pools.repartitionById(min(n_pools, _MAX_TASKS), "pool")
    return partitioned.groupBy("pool").applyInArrow(
        pack_pool, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own token ``ids``.

    ``start`` is the piece's position in its document of ``doc_tokens`` tokens, and ``offset`` is
    its position in the sequence.
    """
    bytes_per_id = ID_TYPE.itemsize
    pieces_with_ids = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            substring(
                "ids",
                bytes_per_id * piece["offset"] + 1,
                bytes_per_id * piece["length"],
            ),
        ),
    )
    return sequences.select("sequence_id", inline(pieces_with_ids))


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_model: CostModel
) -> list[list[Piece]]:
    """Pack documents, longest first, into the fewest possible sequences while balancing cost.

    Each document goes to the lowest-cost sequence it fits in. If it fits in none, its prefix
    fills the sequence with the most free space and the remainder is requeued.
    """
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending_docs = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    heapq.heapify(pending_docs)
    # Lengths are non-increasing, so a sequence with room for one document fits any later one.
    cost_heap = []
    space_heap = [(-capacity, 0.0, seq_index) for seq_index in range(len(sequences))]
    while pending_docs:
        neg_length, doc_index, start = heapq.heappop(pending_docs)
        while space_heap and space_heap[0][0] <= neg_length:
            neg_space, seq_cost, seq_index = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, neg_space, seq_index))
        if cost_heap:
            seq_cost, neg_space, seq_index = heapq.heappop(cost_heap)
        else:
            neg_space, seq_cost, seq_index = heapq.heappop(space_heap)
            heapq.heappush(
                pending_docs, (neg_length - neg_space, doc_index, start - neg_space)
            )
        length = -max(neg_length, neg_space)
        sequences[seq_index].append(Piece(doc_index, start, length))
        if neg_space + length:
            heapq.heappush(
                space_heap,
                (neg_space + length, seq_cost + cost_model(length), seq_index),
            )
    return sequences


def _assemble_sequence(
    pieces: list[Piece],
    documents: list[tuple[int, np.ndarray]],
    capacity: int,
    pad_id: int,
) -> dict:
    ids = np.full(capacity, pad_id, ID_TYPE)
    piece_records, n_tokens = [], 0
    for doc_index, start, length in pieces:
        doc_id, tokens = documents[doc_index]
        ids[n_tokens : n_tokens + length] = tokens[start : start + length]
        piece_records.append((doc_id, start, length, len(tokens), n_tokens))
        n_tokens += length
    padded_length = n_tokens if n_tokens.bit_count() == 1 else capacity
    return {
        "n_tokens": n_tokens,
        "n_padding": padded_length - n_tokens,
        "pieces": piece_records,
        "ids": ids[:padded_length].tobytes(),
    }
