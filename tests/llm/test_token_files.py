from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from costloom.llm import tokenizing
from costloom.llm.arrays import lengths_to_offsets
from costloom.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from costloom.llm.token_files import ShardReader, read_tokens, write_tokens
from costloom.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, random_text, texts_by_id

BYTE_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0 ́aZé字🙂Σ'^.,1",
    "  ",
    "'s",
    " ^",
    "the",
    "<|endoftext|>",
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=400),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(values, percentile):
    data, sizes = encode_blocks(np.array(values, np.uint32), percentile)
    assert (
        decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values
    )


def test_outliers_are_patched_without_increasing_bit_width():
    values = (1000 + np.arange(BLOCK_SIZE) % 8).astype(np.uint32)
    values[[5, 77]] = 60_000
    data, sizes = encode_blocks(values, 90)
    assert data[:7].tolist() == [232, 3, 0, 0, 3, 2, 2]
    assert sizes.tolist() == [7 + 3 * 16 + 2 * (1 + 2)]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("slot_bits", [3, 20], ids=["crowded cache", "roomy cache"])
def test_per_word_encoding_matches_tokenizers_library(monkeypatch, name, slot_bits):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", slot_bits)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer, {}, end_id=7)
    assert encoder.by_word

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    @example(["a" * 23, "a" * 24, "a" * 23 + "b", "a", "a\0", "1" * 20] * 2)
    def assert_encodings_match(texts):
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            tokens.tolist() for tokens in np.split(ids, lengths.cumsum()[:-1])
        ] == expected

    assert_encodings_match()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer, {}, end_id=0).encode(pa.array(["one\ntwo"]))
    assert (
        ids[:-1].tolist() == tokenizer.encode("one\ntwo", add_special_tokens=False).ids
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, as_if_huge):
    rng = Random(1)
    output_dir = tmp_path / "with space %41"
    rows = make_edge_case_rows() + [
        (n, random_text(rng, n)) for n in rng.sample(range(300), 100)
    ]
    manifest = write_tokens(
        documents(spark, rows), str(output_dir), tokenizer_path(BYTE_BPE_FILE), 0
    )
    # Simulate a partial file left by a lost executor.
    (output_dir / "shards" / "abandoned.pfor").write_bytes(b"half a file")

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    texts = texts_by_id(rows)
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts.values()
    ]
    offsets = accumulate(map(len, ids), initial=0)
    stored_rows = read_tokens(spark, str(output_dir)).orderBy("doc_id").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == list(zip(texts, offsets, map(len, ids), ids, strict=False))

    token_stream = np.concatenate(ids)
    shards = manifest.collect()
    assert len(shards) > 1
    for shard in shards:
        start = shard.n_tokens // 3
        stop = shard.n_tokens // 2 + 1
        with pa.OSFile(str(output_dir / shard.file)) as file:
            assert file.size() == shard.n_bytes
            actual = ShardReader(file).read(start, stop)
        assert actual.tolist() == token_stream[shard.start :][start:stop].tolist()


def test_writer_rolls_over_when_shard_is_full(spark, tmp_path):
    docs = documents(spark, {n: "word " * 450_000 for n in range(3)})
    manifest = write_tokens(
        docs, str(tmp_path), tokenizer_path(BYTE_BPE_FILE), 0, shard_tokens=1000
    )
    assert sorted(shard.start for shard in manifest.collect()) == [0, 450_002, 900_004]


def test_empty_input_round_trips_and_overwrite_is_rejected(
    spark, no_documents, tmp_path
):
    write_tokens(no_documents, str(tmp_path), tokenizer_path(BYTE_BPE_FILE), 0)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(no_documents, str(tmp_path), tokenizer_path(BYTE_BPE_FILE), 0)


def test_truncated_shard_is_rejected():
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(bytes(100)))
