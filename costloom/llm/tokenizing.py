"""Tokenize full texts, caching the token ids of recently seen words."""

import os
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from costloom.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 100
_SEPARATOR = " ^"
_PROBE_TEXT = "It's  a\ttest, O'Neil.\n\n 12 345 é \u0301x   so?! ΟΔΟΣ 字 \r\nend.\nA  "

# Each cache slot is a row of 16 integers: a word's bytes and length, its token count, and its
# token ids. The cache is direct-mapped: a word hashes to one slot and evicts the entry there.
_SLOT_BITS = 18
_KEY_NUMBERS, _MOST_IDS = 6, 9
_CACHE_SLOT_WIDTH = _KEY_NUMBERS + 1 + _MOST_IDS


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to the same ids as the ``tokenizers`` library without special tokens.

    Most tokenizers never merge across word boundaries, so a text's ids are the concatenation of
    its words' ids. This is checked on a probe text; if the check fails, texts are encoded whole.
    Encoders created with the same ``shared_state`` share one 16 MB cache.
    """

    def __init__(self, tokenizer: Tokenizer, shared_state: dict, end_id: int):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._cache = shared_state.setdefault(
            "cache", np.zeros((2**_SLOT_BITS, _CACHE_SLOT_WIDTH), ID_TYPE)
        )
        self._separator = self._ids(_SEPARATOR.encode())
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = np.frombuffer(
            " ".join([_PROBE_TEXT, *added_tokens, _SEPARATOR]).encode(), np.uint8
        )
        words = np.split(probe, np.flatnonzero(_find_word_boundaries(probe)))
        per_word_ids = np.concatenate([self._ids(word.tobytes()) for word in words])
        self.by_word = len(self._separator) == 1 and np.array_equal(
            per_word_ids, self._ids(bytes(probe))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and per-text counts."""
        data, offsets = to_byte_buffers(texts)
        boundaries = _find_word_boundaries(data) & self.by_word
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        codes = words.indices.to_numpy()
        id_buffer, starts, counts = self._look_up(words.dictionary)
        lengths = counts.take(codes)
        ids = id_buffer.take(concat_ranges(starts.take(codes), lengths))
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, offsets)
        ]
        return (
            np.insert(ids, token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each word's offset and count, encoding any cache misses."""
        data, offsets = to_byte_buffers(words)
        keys, slots, fits_key = _cache_keys(data, offsets)
        entries = self._cache.take(slots, axis=0)
        starts = np.arange(len(words)) * _CACHE_SLOT_WIDTH + _KEY_NUMBERS + 1
        counts = entries[:, _KEY_NUMBERS].astype(np.int64)
        is_miss = ~fits_key | (entries[:, :_KEY_NUMBERS] != keys).any(axis=1)

        can_batch = np.isin(data[offsets[:-1]], list(b" \n")) & self.by_word
        batch_misses = np.flatnonzero(is_miss & can_batch)
        single_misses = np.flatnonzero(is_miss & ~can_batch)
        word_batches = [
            *batched(
                words.take(batch_misses).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            ),
            *batched(words.take(single_misses).to_pylist(), 1),
        ]
        if not word_batches:
            return entries.ravel(), starts, counts
        encoded = [self._encode_words(batch) for batch in word_batches]
        miss_ids, miss_counts = map(np.concatenate, zip(*encoded, strict=True))
        misses = np.concatenate([batch_misses, single_misses])
        starts[misses], counts[misses] = (
            entries.size + lengths_to_offsets(miss_counts)[:-1],
            miss_counts,
        )
        id_buffer = np.concatenate(
            [entries.ravel(), miss_ids, np.zeros(_MOST_IDS, ID_TYPE)]
        )

        to_cache = misses[fits_key[misses] & (miss_counts <= _MOST_IDS)]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        ids = id_buffer[starts[to_cache, None] + np.arange(_MOST_IDS)]
        self._cache[slots[to_cache]] = np.column_stack(
            [keys[to_cache], counts[to_cache].astype(ID_TYPE), ids]
        )
        return id_buffer, starts, counts

    def _encode_words(self, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word counts. Batching words into one call halves the cost."""
        if len(words) > 1:
            ids = self._ids(_SEPARATOR.encode().join([*words, b""]))
            separator_indices = np.flatnonzero(ids == self._separator[0])
            if len(separator_indices) == len(words):
                return (
                    np.delete(ids, separator_indices),
                    np.diff(separator_indices, prepend=-1) - 1,
                )
        per_word_ids = [self._ids(word) for word in words]
        return np.concatenate(per_word_ids), np.array(
            [len(ids) for ids in per_word_ids]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries.

    A boundary is a space adjacent to visible ASCII, a line feed after visible ASCII, or a period
    or comma after a lowercase ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_space = data == ord(" ")
    is_punct = (data == ord(".")) | (data == ord(","))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (is_space | (data == ord("\n")))[1:] & is_visible[:-1] | is_punct[
        1:
    ] & is_lower[:-1]
    mask[:-2] |= is_space[:-1] & is_visible[1:]
    return mask


def _cache_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each word's cache key, its slot, and whether the whole word fits in the key."""
    width = _KEY_NUMBERS * ID_TYPE.itemsize
    sizes = np.diff(offsets)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    keys = windows[offsets[:-1]] * (np.arange(width) < sizes[:, None])
    keys[:, -1] = np.minimum(sizes, width)
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.view(np.uint64).T:
        hashes = mix64(hashes + column)
    return (
        keys.view(ID_TYPE),
        (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64),
        sizes < width,
    )


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a factory that creates an ``Encoder`` for a task. Only the driver reads the file."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast variable across tasks, which preserves the word cache.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))
    return lambda: Encoder(*broadcast_state.value, end_id)
