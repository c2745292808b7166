"""Preference pairs as training examples: one prompt, and a masked completion for either side.

Everything is done by SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    floor,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from costloom.operators.running import running_sum, with_running_aggregates
from costloom.operators.skew import find_hot_keys, lookup_join

_SIDES = ("chosen", "rejected")
_PAIR_KEYS = ["chosen_id", "rejected_id"]
_EMPTY_TURNS_SQL = "CAST(array() AS array<struct<role: string, text: string>>)"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written out, and whose turns a model learns from. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        ending = lit(self.end_of_turn + self.separator)
        written = transform(
            turns, lambda turn: concat(self.header(turn), turn["text"], ending)
        )
        return array_join(written, "")

    def loss_mask(self, turns: Column) -> Column:
        """The spans of ``render`` that hold a trained turn's text and its end marker."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["length"] + F.length(self.header(turn))
            end = start + F.length(turn["text"]) + len(self.end_of_turn)
            span = struct(start.alias("start"), end.alias("end"))
            longer = array_append(state["spans"], span)
            spans = when(turn["role"].isin(*self.trained_roles), longer).otherwise(
                state["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        none = expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)")
        empty = struct(lit(0).cast("long").alias("length"), none.alias("spans"))
        return aggregate(turns, empty, advance, lambda state: state["spans"])


def format_preferences(
    turns: DataFrame,
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair of conversations as their common ``prompt`` and what follows on each side.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``pairs`` names conversations
    as ``chosen_id`` and ``rejected_id``. The prompt is the longest run of leading turns that
    agree in role and text. Returns the two ids, ``part``, ``prompt_turns``, ``prompt``,
    ``chosen``, ``rejected``, and ``chosen_mask`` and ``rejected_mask``: the spans of each
    completion, in code points with exclusive ends, on which loss is taken.

    A pair has one row, with ``part`` 0, unless it runs to more than ``turns_per_row`` turns. It
    then goes on in further parts, whose strings are to be concatenated, so that no task has to
    hold a conversation of any length.

    Turns are ordered by number (null first), role and text. A null text is empty, a null role is
    ``unknown``, and a repeated turn or pair counts once. An unknown or null id is a conversation
    without turns, and a pair of two such has no row. Equal conversations have empty completions.
    Other columns are ignored, and empty tables give an empty result.
    """
    sides = "stack(2, 'chosen', chosen_id, 'rejected', rejected_id) AS (side, conv_id)"
    wanted = pairs.select(*_PAIR_KEYS).distinct().selectExpr(*_PAIR_KEYS, sides)
    both = (
        lookup_join(
            wanted,
            _group_conversation_turns(turns, turns_per_row),
            ["conv_id"],
            "inner",
        )
        .groupBy(struct(*_PAIR_KEYS).alias("pair"), "part")
        .agg(*[_get_side_turns(side).alias(side) for side in _SIDES])
    )
    shared = col("prompt_turns")
    rests = {side: F.slice(side, shared + 1, size(side)) for side in _SIDES}
    sizes = turns.groupBy("conv_id").agg(count("*").alias("n_turns"))
    has_parts = sizes.filter(col("n_turns") > turns_per_row).count() > 0
    return _with_prompt_turn_count(both, has_parts).select(
        "pair.*",
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *[template.render(rest).alias(side) for side, rest in rests.items()],
        *[
            template.loss_mask(rest).alias(f"{side}_mask")
            for side, rest in rests.items()
        ],
    )


def _group_conversation_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Each conversation's ordered ``turns``, in parts of bounded length."""
    tidy = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    numbered = with_running_aggregates(
        tidy,
        ["conv_id"],
        ["turn", "role", "text"],
        {"place": running_sum(lit(1))},
        hot=find_hot_keys(tidy, ["conv_id"]),
        merge_ties=[count("*").alias("n_copies")],
    )
    ordered = sort_array(collect_list(struct("place", "role", "text")))
    part = floor((col("place") - 1) / turns_per_row).alias("part")
    return numbered.groupBy("conv_id", part).agg(
        transform(ordered, lambda turn: turn.dropFields("place")).alias("turns")
    )


def _get_side_turns(side: str) -> Column:
    own = first(when(col("side") == side, col("turns")), ignorenulls=True)
    return coalesce(own, expr(_EMPTY_TURNS_SQL))


def _with_prompt_turn_count(both: DataFrame, has_parts: bool) -> DataFrame:
    """Add how many turns of each part belong to the prompt: none once the sides have differed."""
    agree = zip_with(*_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    first_difference = nullif(array_position(agree, False).cast("int"), lit(0))
    length = coalesce(first_difference - 1, size("chosen"))
    if not has_parts:
        return both.withColumn("prompt_turns", length)
    earlier = (
        Window.partitionBy("pair")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    differed = both.select(
        "pair", "part", count(first_difference).over(earlier).alias("times")
    )
    return both.join(differed, ["pair", "part"]).withColumn(
        "prompt_turns", when(col("times") == 0, length).otherwise(0)
    )
