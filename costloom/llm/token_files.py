"""Store a corpus as a single stream of token ids in compressed binary shards.

A folder contains ``shards/*.pfor`` and the Parquet table ``manifest``, which lists each shard with
its ``start`` offset in the stream. The shard layout uses little-endian 64-bit integers:

    blocks       128 ids each, see ``pfor``
    block index  the byte offset of every block, plus the end offset of the last
    documents    ``doc_id`` and ``n_tokens`` for each document
    trailer      the block count, the document count, and the magic bytes ``PFORIDS1``

Every task attempt writes shards under unique names, and only the shards listed in the manifest
that Spark commits are valid. Orphaned files from a lost executor are therefore never read.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from costloom.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    slice_by_size,
    rebatch_by_text_size,
)
from costloom.llm.corpus import prepare_texts
from costloom.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from costloom.llm.tokenizing import ID_TYPE, make_encoder_factory
from costloom.operators.running import with_positions
from costloom.session import materialize
from costloom.sources import filesystem

_MAGIC = b"PFORIDS1"
_TRAILER_FORMAT = "<qq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_SHARD_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_READ = 2**19


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = 2**26,
) -> DataFrame:
    """Write the token ids of all documents in ascending ``doc_id`` order and return the manifest.

    Each document ends with ``end_id``, so an empty document contains only that id. Each block is
    packed at the bit width that fits ``percentile`` percent of its ids. A shard is closed after
    the batch that brings it to ``shard_tokens`` tokens. The folder must be accessible to both
    Spark and PyArrow from every executor, and must not already contain a manifest.

    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Null texts
    are treated as empty, long texts are not truncated, and other columns are ignored. Empty input
    produces an empty manifest.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100")
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    filesystem.make_folder(spark, f"{folder}/shards")
    encoder_factory = make_encoder_factory(spark, tokenizer_file, end_id)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        text_batches = rebatch_by_text_size(batches)
        for first_batch in text_batches:
            shard_name = f"shards/{uuid.uuid4().hex}.pfor"
            fs, path = _resolve_filesystem(f"{folder}/{shard_name}")
            with fs.open_output_stream(path) as stream:
                writer = ShardWriter(stream, percentile)
                for batch in chain([first_batch], text_batches):
                    writer.add(
                        batch["doc_id"].to_numpy(), *encoder.encode(batch["text"])
                    )
                    if writer.n_tokens >= shard_tokens:
                        break
                shard_stats = writer.finish()
            yield pa.RecordBatch.from_pylist([{"file": shard_name, **shard_stats}])

    sorted_docs = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    shards = materialize(sorted_docs.mapInArrow(write_shards, _SHARD_SCHEMA))
    shards_with_offsets = with_positions(shards, [], ["first_doc_id"], col("n_tokens"))
    manifest = shards_with_offsets.select(
        *shards.columns, col("position").alias("start")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard, with its sizes and ``start`` offset in the stream."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(f"{folder}/{shard['file']}")
            with fs.open_input_file(path) as file:
                yield from ShardReader(file).documents(shard["start"])

    manifest = read_manifest(spark, folder)
    n_tasks = max(manifest.count(), 1)
    return manifest.repartitionByRange(n_tasks, "start").mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )


class ShardWriter:
    """Appends documents to a shard, buffering only the index and one partial block in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.n_tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, ID_TYPE)
        self._block_sizes = []
        self._documents = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.n_tokens += len(ids)
        self._documents.append(np.column_stack([doc_ids, lengths]))
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        """Flush buffered ids, write the footer, and return shard statistics for the manifest."""
        self._write_blocks(self._waiting)
        index = lengths_to_offsets(np.concatenate(self._block_sizes))
        documents = np.concatenate(self._documents)
        self._stream.write(np.concatenate([index, documents.ravel()]).astype("<i8"))
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, len(index) - 1, len(documents), _MAGIC)
        )
        return {
            "first_doc_id": int(documents[0, 0]),
            "n_documents": len(documents),
            "n_tokens": self.n_tokens,
            "n_bytes": self._stream.tell(),
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        if len(ids):
            data, block_sizes = encode_blocks(ids, self._percentile)
            self._stream.write(data)
            self._block_sizes.append(block_sizes)


class ShardReader:
    """Random-access reader for a shard's token ids, also usable by data loaders outside Spark."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete shard of token ids")
        n_blocks, n_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        footer_size = 8 * (n_blocks + 1 + 2 * n_documents)
        footer = np.frombuffer(
            file.read_at(footer_size, trailer_offset - footer_size), "<i8"
        )
        self._file = file
        self._index = footer[: n_blocks + 1]
        self.doc_ids, self.lengths = footer[n_blocks + 1 :].reshape(-1, 2).T

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        offsets = self._index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]

    def documents(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        """Yield batches in the ``read_tokens`` schema, given the shard's offset in the stream."""
        offsets = lengths_to_offsets(self.lengths)
        for rows in slice_by_size(self.lengths, _TOKENS_PER_READ):
            ids = self.read(offsets[rows.start], offsets[rows.stop]).astype(
                ID_TYPE, copy=False
            )
            byte_sizes = ID_TYPE.itemsize * self.lengths[rows]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[rows],
                    "start": shard_start + offsets[rows],
                    "n_tokens": self.lengths[rows],
                    "ids": from_byte_buffers(
                        ids.view(np.uint8), lengths_to_offsets(byte_sizes)
                    ).cast(pa.binary()),
                }
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
