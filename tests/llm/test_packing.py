from collections import defaultdict
from random import Random
from statistics import pstdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costloom.llm.packing import (
    CostModel,
    Piece,
    pack_balanced,
    pack_sequences,
    explode_pieces,
)
from costloom.llm.tokenizing import tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, random_text, texts_by_id

WORD_BPE_FILE = "word_bpe_49k.json"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths, capacity):
    sequences = pack_balanced(lengths, capacity, CostModel())
    assert len(sequences) == -(-sum(lengths) // capacity)
    assert all(
        0 < sum(piece.length for piece in sequence) <= capacity
        for sequence in sequences
    )
    tokens = [
        (doc, start + i)
        for sequence in sequences
        for doc, start, length in sequence
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]


def test_assigns_document_to_lowest_cost_sequence_rather_than_shortest():
    sequences = pack_balanced([6, 4, 3, 1], 10, CostModel(linear=0, quadratic=1))
    assert sequences == [
        [Piece(0, 0, 6)],
        [Piece(1, 0, 4), Piece(2, 0, 3), Piece(3, 0, 1)],
    ]


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    lengths = np.random.default_rng(0).lognormal(4.5, 0.8, 3000).astype(int) + 1
    cost_model = CostModel(linear=0, quadratic=1)
    sequences = pack_balanced(lengths.tolist(), 2048, cost_model)
    balanced_costs = [
        sum(cost_model(piece.length) for piece in sequence) for sequence in sequences
    ]
    boundaries = np.union1d(lengths.cumsum(), np.arange(0, lengths.sum(), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, cost_model(np.diff(boundaries))
    )
    assert pstdev(balanced_costs) < 0.8 * pstdev(sequential_costs.tolist())


def test_sequences_round_trip_regardless_of_partitioning(spark):
    rng = Random(1)
    path = tokenizer_path(WORD_BPE_FILE)
    rows = make_edge_case_rows() + [(n, random_text(rng, n)) for n in range(200)]
    docs_df = documents(spark, rows)
    packed_df = pack_sequences(
        docs_df, path, end_id=1, capacity=500, pad_id=3, pool_bytes=200_000
    )
    sequences = packed_df.orderBy("sequence_id").collect()
    repacked_df = pack_sequences(
        docs_df.coalesce(1), path, end_id=1, capacity=500, pad_id=3, pool_bytes=200_000
    )
    assert repacked_df.orderBy("sequence_id").collect() == sequences
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_padding for row in sequences) < 4 * 500
    for row in sequences:
        lengths = [piece.length for piece in row.pieces]
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == [
            0,
            *np.cumsum(lengths),
        ]
        assert (
            np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
            == [3] * row.n_padding
        )
        assert row.cost == pytest.approx(sum(map(CostModel(), lengths)))

    restored_tokens = defaultdict(list)
    pieces = explode_pieces(packed_df).orderBy("start").collect()
    for piece in pieces:
        assert piece.start == len(restored_tokens[piece.doc_id])
        restored_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(
        piece.doc_tokens == len(restored_tokens[piece.doc_id]) for piece in pieces
    )
    tokenizer = Tokenizer.from_file(path)
    assert restored_tokens == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts_by_id(rows).items()
    }


@pytest.mark.parametrize(("text", "sizes"), [("a b c", (4, 0)), ("a b", (3, 13))])
def test_pads_sequence_unless_length_is_power_of_two(spark, text, sizes):
    [row] = pack_sequences(
        documents(spark, {1: text}), tokenizer_path(WORD_BPE_FILE), 1, capacity=16
    ).collect()
    assert (row.n_tokens, row.n_padding) == sizes


def test_handles_empty_input(no_documents):
    assert (
        explode_pieces(
            pack_sequences(no_documents, tokenizer_path(WORD_BPE_FILE), 1)
        ).count()
        == 0
    )
