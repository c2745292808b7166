"""Word splitting and string hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from costloom.llm.arrays import lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: flat ``codes`` into a ``vocabulary``, plus per-text ``counts``."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split texts on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return TokenizedTexts(
        codes[is_nonempty],
        words.dictionary,
        np.diff(lengths_to_offsets(is_nonempty)[offsets]),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))
