"""Tests for preference pair formatting. All chat turns are synthetic."""

from itertools import takewhile
from random import Random

import pytest

from costloom.llm.preferences import ChatTemplate, format_preferences
from tests.support import get_executed_plan

SIMPLE_TEMPLATE = ChatTemplate("<", ">", "$", "|")


def tables(spark, turns, pairs):
    turns = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    pairs = spark.createDataFrame(pairs, "chosen_id long, rejected_id long")
    return (
        df.selectExpr("*", "1 AS part", "2 AS side", "3 AS place")
        for df in (turns, pairs)
    )


def get_masked_texts(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_renders_shared_prefix_once_as_prompt(spark):
    shared_turns = [
        ("system", "Be brief."),
        ("user", "Hi 🙂"),
        ("assistant", "Hello."),
        ("user", "2+2?"),
    ]
    conversations = {
        1: [*shared_turns, ("assistant", "4 🙂")],
        2: [*shared_turns, ("assistant", "5"), ("user", "No")],
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    [row] = format_preferences(*tables(spark, turns, [(1, 2)])).collect()
    assert row.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in shared_turns
    )
    assert (row.prompt_turns, row.chosen) == (
        4,
        "<|im_start|>assistant\n4 🙂<|im_end|>\n",
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo<|im_end|>\n"
    )
    assert (get_masked_texts(row, "chosen"), get_masked_texts(row, "rejected")) == (
        ["4 🙂<|im_end|>"],
        ["5<|im_end|>"],
    )


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_matches_brute_force_regardless_of_chunk_size(spark, request, turns_per_row):
    if turns_per_row == 2:
        request.getfixturevalue("as_if_huge")
    rng = Random(1)
    base_turns = [("user", "q"), ("assistant", "é")] * 4
    conversations = {conv_id: base_turns[: rng.randint(1, 8)] for conv_id in range(25)}
    for messages in conversations.values():
        messages[rng.randrange(len(messages))] = rng.choice(
            [*base_turns, ("assistant", "q"), ("user", "")]
        )
    turns = [
        (conv_id, i + conv_id, *turn)
        for conv_id, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    pairs = sorted({(rng.randrange(25), rng.choice([0, 0, i % 25])) for i in range(60)})
    result_df = format_preferences(
        *tables(spark, turns, pairs), SIMPLE_TEMPLATE, turns_per_row
    )
    rows = result_df.orderBy("part").collect()

    for pair in pairs:
        parts = [row for row in rows if row[:2] == pair]
        chosen, rejected = (conversations[conv_id] for conv_id in pair)
        prefix_length = sum(takewhile(bool, map(tuple.__eq__, chosen, rejected)))
        assert sum(row.prompt_turns for row in parts) == prefix_length
        expected_turns = dict(
            prompt=chosen[:prefix_length],
            chosen=chosen[prefix_length:],
            rejected=rejected[prefix_length:],
        )
        for column, messages in expected_turns.items():
            assert "".join(row[column] for row in parts) == "".join(
                f"<{role}>{text}$|" for role, text in messages
            )
        for side in ("chosen", "rejected"):
            expected_targets = [
                f"{text}$" for role, text in expected_turns[side] if role == "assistant"
            ]
            assert [
                text for row in parts for text in get_masked_texts(row, side)
            ] == expected_targets


def test_handles_edge_case_turns_and_pairs(spark):
    long_text = "x" * 300_000
    turns = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "nobody's"),
    ]
    pairs = [(1, 1), (1, 1), (2, None), (9, 2), (9, None)]
    result_df = format_preferences(
        *tables(spark, turns, pairs), SIMPLE_TEMPLATE
    ).orderBy("chosen_id")
    assert [
        (*row[:2], row.prompt, row.chosen, row.rejected) for row in result_df.collect()
    ] == [
        (1, 1, "<unknown>$|<user>a$|<user>b$|", "", ""),
        (2, None, "", f"<assistant>{long_text}$|", ""),
        (9, 2, "", "", f"<assistant>{long_text}$|"),
    ]


def test_handles_empty_tables_and_avoids_python_udfs_and_cartesian_products(spark):
    result_df = format_preferences(*tables(spark, [], []))
    assert result_df.count() == 0
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian")
    )
