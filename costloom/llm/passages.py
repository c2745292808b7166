"""Exact substring deduplication across documents, using merged suffix arrays.

Building one suffix array for the whole corpus would shuffle all its bytes once per prefix byte.
Instead, the corpus is partitioned into independent groups so that equal windows share a group:

1. Equal windows have the same minimizer: the minimum hash over their byte n-grams.
   Windows whose minimizer occurs in no other document cannot be duplicates and are pruned.
2. Each minimizer is assigned to one of the pages on which it occurs. Most minimizers of a
   duplicate passage map to the same page, so the passage is shuffled to that page's group intact.
3. Each task shards its passages, computes a BWT per shard, and merges the results (``bwt``).
   Suffixes with a long common prefix form an interval, in which only the lowest doc_id is kept.
4. Groups too large for one task are split. The first occurrences of each window within each part
   are then compared across parts by their raw bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from costloom.functions.values import coalesce_zero
from costloom.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_size,
    rebatch_by_text_size,
    find_true_runs,
)
from costloom.llm.bwt import SHARD_BYTES, merge_bwts, compute_bwt
from costloom.llm.corpus import find_exact_duplicates, prepare_texts, exclude_documents
from costloom.llm.joins import salt_skewed_keys
from costloom.llm.repeats import make_record_dtype, repeated_records
from costloom.operators.skew import lookup_join
from costloom.session import materialize, staged

_PAGE_BYTES = 4096
_MAX_GRAM_BYTES = 32
_HASH_BATCH_SIZE = 2**15
_RUN_DTYPE = make_record_dtype(start="<i4", n_windows="<i2")
_PASSAGE_SCHEMA = "doc_id long, start long, group long, text binary"
_MATCH_RESULT_SCHEMA = "doc_id long, start long, end long, text binary"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    merge_bytes: int = 2**17,
    group_bytes: int = 2**19,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a lower ``doc_id``.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Duplicates are
    detected on the original input, and repeats within one document are kept. Returns one row per
    document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (end-exclusive), and the
    ``kept`` bytes, which may split a character. Texts shorter than ``min_bytes`` are unchanged.

    Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    Null text is treated as empty, long text is not truncated, and other columns are ignored.
    Empty input returns no rows.

    About ``merge_bytes`` are merged at a time, and groups larger than ``group_bytes`` are split.
    Neither setting changes the result.
    """
    texts = prepare_texts(docs)
    exact_duplicates, n_bytes = find_exact_duplicates(texts)
    spans = find_duplicate_spans(
        exclude_documents(texts, exact_duplicates),
        n_bytes,
        min_bytes,
        merge_bytes,
        group_bytes,
    )
    full_doc_spans = exact_duplicates.select(
        "doc_id", lit(0).alias("start"), lit(2**62).alias("end")
    )
    spans_by_doc = (
        spans.unionByName(full_doc_spans)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(array("start", "end"))).alias("spans"))
    )

    def clean_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield _remove_spans(batch, min_bytes)

    texts_with_spans = texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return texts_with_spans.mapInArrow(clean_partition, _CLEANED_SCHEMA)


def find_duplicate_spans(
    texts: DataFrame, n_bytes: int, width: int, merge_bytes: int, group_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``end``) of windows found in lower IDs."""
    if not 1 <= width <= _PAGE_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {_PAGE_BYTES}")
    gram = min(math.ceil(0.6 * width), _MAX_GRAM_BYTES)
    extract_runs = partial(_find_minimizer_runs, width=width, gram=gram)
    with (
        repeated_records(
            texts, extract_runs, _RUN_DTYPE, 2 * n_bytes / (width - gram + 2)
        ) as runs,
        staged(_runs_to_spans(runs, width)) as candidate_spans,
    ):
        span_bytes = col("end") - col("start")
        [(total_bytes,)] = candidate_spans.agg(
            coalesce_zero(F.sum(span_bytes))
        ).collect()
        salted_spans = salt_skewed_keys(
            candidate_spans, ["group"], span_bytes, group_bytes, ["doc_id", "start"]
        )
        # Bucket small groups into one merge. Each part of a split group gets its own negative key.
        bucket_key = pmod(col("group"), lit(total_bytes // merge_bytes + 1))
        salted_key = xxhash64("group", "part").bitwiseOR(-(2**63))
        keyed_spans = salted_spans.withColumn(
            "group", when(col("n_parts") > 1, salted_key).otherwise(bucket_key)
        )
        match_results = (
            _extract_passages(texts, keyed_spans)
            .groupBy("group")
            .applyInArrow(
                lambda passages: _find_duplicates_in_group(passages, width),
                _MATCH_RESULT_SCHEMA,
            )
        )
        with staged(match_results) as staged_results:
            local_duplicates = staged_results.filter("text IS NULL").drop("text")
            cross_part_duplicates = _find_duplicates_across_parts(
                staged_results.filter("text IS NOT NULL"), width
            )
            return materialize(local_duplicates.unionByName(cross_part_duplicates))


def _runs_to_spans(runs: DataFrame, width: int) -> DataFrame:
    """Assign each run a ``group`` and merge each group's runs into (``doc_id``, ``start``, ``end``) spans."""
    paged_runs = runs.withColumn("page", floor(col("start") / _PAGE_BYTES))
    minimizer_groups = (
        paged_runs.groupBy("key")
        .agg(
            F.min(xxhash64("doc_id", "page")).alias("group"),
            (F.min("doc_id") < F.max("doc_id")).alias("in_several"),
        )
        .filter("in_several")
    )
    partition_cols = ["doc_id", "page", "group"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start")
    starts_new_span = coalesce(col("start") > lag("end").over(window_spec), lit(True))
    return (
        lookup_join(paged_runs, minimizer_groups, ["key"], "inner")
        .repartition("doc_id")
        .withColumn("end", col("start") + col("n_windows") + width - 1)
        .withColumn("stretch", count_if(starts_new_span).over(window_spec))
        .groupBy(*partition_cols, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "group", "start", "end")
    )


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per span, with its bytes in ``text``."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "group")).alias("stretches")
    )

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            data, offsets = to_byte_buffers(batch["text"])
            row_indices = lengths_to_parent_indices(
                batch["stretches"].value_lengths().to_numpy()
            )
            start, end, group = map(np.asarray, batch["stretches"].flatten().flatten())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start.astype(np.int64),
                    "group": group,
                    "text": _extract_byte_ranges(
                        data, offsets[row_indices] + start, end - start
                    ),
                }
            )

    return texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id").mapInArrow(
        slice_texts, _PASSAGE_SCHEMA
    )


def _find_duplicates_in_group(passages: pa.Table, width: int) -> pa.Table:
    """Return spans duplicated from a lower ID and, for split groups, unresolved spans with ``text``."""
    data, offsets = to_byte_buffers(passages["text"].combine_chunks())
    sizes = np.diff(offsets)
    shards = [
        compute_bwt(data[offsets[row_slice.start] : offsets[row_slice.stop]], width)
        for row_slice in slice_by_size(sizes, SHARD_BYTES - 2 * _PAGE_BYTES)
    ]
    suffix_array, lcp = merge_bwts(shards, width)
    interval_ids = np.cumsum(lcp < width)

    # BWT rotations cross passage boundaries, so keep only windows contained in a single passage.
    passage_indices = lengths_to_parent_indices(sizes)
    is_window = np.arange(len(data)) + width <= offsets[1:][passage_indices]
    doc_ids = passages["doc_id"].to_numpy()
    starts = passages["start"].to_numpy()
    is_valid_suffix = is_window[suffix_array]
    suffix_array = suffix_array[is_valid_suffix]
    is_interval_start = run_start_mask(interval_ids[is_valid_suffix])
    suffix_doc_ids = doc_ids[passage_indices[suffix_array]]
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_interval_start))
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = (
        suffix_doc_ids > min_doc_ids[np.cumsum(is_interval_start) - 1]
    )

    def build_spans(window_mask: np.ndarray, with_text: bool) -> pa.Table:
        run_passages, run_starts, run_ends = _find_runs_within_items(
            window_mask, offsets
        )
        length = run_ends - run_starts + width - 1
        start = starts[run_passages] + run_starts - offsets[run_passages]
        text = (
            _extract_byte_ranges(data, run_starts, length)
            if with_text
            else pa.nulls(len(run_starts), pa.binary())
        )
        return pa.table(
            {
                "doc_id": doc_ids[run_passages],
                "start": start,
                "end": start + length,
                "text": text,
            }
        )

    is_unresolved = is_window & ~is_duplicate & (passages["group"][0].as_py() < 0)
    return pa.concat_tables(
        [build_spans(is_duplicate, False), build_spans(is_unresolved, True)]
    )


def _find_duplicates_across_parts(unresolved_spans: DataFrame, width: int) -> DataFrame:
    """Return spans of windows that occur under a lower ID in another part of a split group."""
    record_dtype = make_record_dtype(start="<i4", window=f"V{width}")

    def extract_windows(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = to_byte_buffers(batch["text"])
        n_windows = np.diff(offsets) - width + 1
        window_starts = concat_ranges(offsets[:-1], n_windows)
        records = np.zeros(len(window_starts), record_dtype)
        records["key"] = mix64(_hash_grams(data, width)[window_starts])
        records["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), n_windows)
        records["start"] = concat_ranges(batch["start"].to_numpy(), n_windows)
        records["window"] = (
            sliding_window_view(data, width)[window_starts]
            .view(record_dtype["window"])
            .ravel()
        )
        return records

    [(total_bytes,)] = unresolved_spans.agg(
        coalesce_zero(F.sum(col("end") - col("start")))
    ).collect()
    with repeated_records(
        unresolved_spans,
        extract_windows,
        record_dtype,
        total_bytes,
        batch_bytes=2**24 // record_dtype.itemsize,
    ) as candidates:
        min_doc_ids = candidates.groupBy("window").agg(
            F.min("doc_id").alias("first_id")
        )
        duplicates = lookup_join(candidates, min_doc_ids, ["window"], "inner").filter(
            "doc_id > first_id"
        )
        return materialize(
            duplicates.select("doc_id", "start", (col("start") + width).alias("end"))
        )


def _hash_grams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes starting at each position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(gram + 8, np.uint8)])
    words = np.ndarray(len(data) + gram, "<u8", padded, strides=(1,))
    words = mix64(words & np.uint64(2 ** min(8 * gram, 64) - 1))
    hashes = np.zeros(len(data), np.uint64)
    for offset in [*range(0, gram - 8, 8), max(gram - 8, 0)]:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words[offset : offset + len(data)]
    return hashes


def _compute_minimizers(data: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Compute the minimum n-gram hash of each complete window of ``width`` bytes."""
    minimizers = np.zeros(len(data), np.uint64)
    n_grams = width - gram + 1
    for start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        chunk = data[start : start + _HASH_BATCH_SIZE + width - 1]
        hashes = _hash_grams(chunk, gram)[: len(chunk) - gram + 1]
        n_covered = 1
        while n_covered < n_grams:
            step = min(n_covered, n_grams - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        minimizers[start : start + len(hashes)] = hashes
    return minimizers


def _find_minimizer_runs(batch: pa.RecordBatch, width: int, gram: int) -> np.ndarray:
    """Return one record per run of consecutive windows with the same page and minimizer."""
    data, offsets = to_byte_buffers(batch["text"])
    minimizers = _compute_minimizers(data, width, gram)
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    n_pages = -(-n_windows // _PAGE_BYTES)
    boundaries = np.append(run_start_mask(minimizers), True)
    boundaries[offsets[:-1] + n_windows] = True
    boundaries[
        np.repeat(offsets[:-1], n_pages) + concat_ranges(0, n_pages) * _PAGE_BYTES
    ] = True
    boundaries = np.flatnonzero(boundaries)
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    runs = np.zeros(len(row_indices), _RUN_DTYPE)
    runs["key"], runs["doc_id"] = (
        mix64(minimizers[boundaries[:-1]]),
        batch["doc_id"].to_numpy()[row_indices],
    )
    runs["start"], runs["n_windows"] = boundaries[:-1] - offsets[row_indices], np.diff(
        boundaries
    )
    return runs[runs["start"] < n_windows[row_indices]]


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return from_byte_buffers(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).cast(pa.binary())


def _find_runs_within_items(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the item index, start and exclusive end of each maximal run of True within an item."""
    starts, ends = find_true_runs(np.insert(mask, offsets[1:], False))
    item_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    )
    return item_indices, starts - item_indices, ends - item_indices


def _remove_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Merge and remove each document's ``spans``, which must be sorted and may extend past its end."""
    sizes, removed_spans, cleaned_texts = [], [], []
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True):
        boundaries = []
        for start, end in spans if spans and len(text) >= width else []:
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, min(end, len(text))]
        sizes.append(len(text))
        removed_spans.append(list(batched(boundaries, 2)))
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in batched([0, *boundaries, None], 2)
            )
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "removed": pa.array(removed_spans, pa.list_(span_type)),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
    )
