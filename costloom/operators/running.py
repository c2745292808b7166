"""Running sums, minima, maxima and ranks over groups of any size.

A window function processes each group in a single task. Groups too large for that are
range-partitioned into blocks; each block is windowed separately and combined with the aggregate
of the preceding blocks.

A task holds all of its rows while aggregating and sorting them, so the task count scales with
the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from costloom.operators.skew import HotKeys
from costloom.session import materialize

_BLOCK_KEYS = ["_group", "_block"]
_ROWS_PER_TASK = 250_000


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value``, with a function to combine two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of non-null values, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of non-null values, including the current row."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of non-null values, including the current row."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    hot: HotKeys,
    merge_ties: Sequence[Column] = (),
) -> DataFrame:
    """Add running aggregate columns per key. Each step may reference columns from earlier steps.

    ``order_by`` must be unique within a key, unless ``merge_ties`` provides aggregates to collapse
    tied rows into one. Non-skewed keys are shuffled once; only ``hot`` keys incur the extra cost of
    pre-aggregation and range partitioning.
    """

    def aggregate_ties(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*keys, *order_by).agg(*merge_ties) if merge_ties else subset
        )

    cold_rows = df.filter(~hot.contain(keys))
    n_tasks = _task_count(df, hot.other_rows)
    cold_result = aggregate_ties(
        cold_rows.repartition(n_tasks, *keys)
        if n_tasks
        else cold_rows.repartition(*keys)
    )
    window = _cumulative_window(keys, order_by)
    for step in steps:
        cold_result = cold_result.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in step.items()}
        )
    if not hot:
        return cold_result
    n_hot_tasks = _task_count(df, hot.hot_rows)
    blocks = _range_partition(
        aggregate_ties(df.filter(hot.contain(keys))), keys, order_by, n_hot_tasks
    )
    for step in steps:
        blocks = _accumulate_across_blocks(blocks, order_by, step, n_hot_tasks)
    return cold_result.unionByName(blocks.drop(*_BLOCK_KEYS))


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Rank rows within a few large groups, or across the whole table if ``keys`` is empty.

    Each row represents ``weight`` items. Adds ``position``, the total weight of the preceding rows
    in the group, and ``group_size``, the total weight of the group.
    """
    blocks = _range_partition(df.withColumn("_weight", weight), keys, order_by)
    group_sizes = blocks.groupBy("_group").agg(F.sum("_weight").alias("group_size"))
    return (
        _accumulate_across_blocks(
            blocks, order_by, {"position": running_sum("_weight")}
        )
        .withColumn("position", col("position") - col("_weight"))
        .join(broadcast(group_sizes), "_group")
        .drop("_weight", *_BLOCK_KEYS)
    )


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[str], last: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _task_count(df: DataFrame, n_rows: float) -> int | None:
    """Return the task count for ``n_rows`` rows, or None to let Spark choose for small inputs."""
    min_tasks = math.ceil(n_rows / _ROWS_PER_TASK)
    return max(min_tasks, _shuffle_partitions(df)) if min_tasks > 1 else None


def _range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_tasks: int | None = None,
) -> DataFrame:
    # Range boundaries can change between evaluations, so materialize the block ids.
    range_cols = [*keys, *order_by]
    partitioned = (
        df.repartitionByRange(n_tasks, *range_cols)
        if n_tasks
        else df.repartitionByRange(*range_cols)
    )
    group_key = struct(lit(0).alias("_all"), *keys)
    return materialize(
        partitioned.withColumns({"_group": group_key, "_block": spark_partition_id()})
    )


def _accumulate_across_blocks(
    blocks: DataFrame,
    order_by: Sequence[str],
    step: Mapping[str, RunningAggregate],
    n_tasks: int | None = None,
) -> DataFrame:
    block_totals = blocks.groupBy(*_BLOCK_KEYS).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in step.items()]
    )
    prefix_window = _cumulative_window(["_group"], ["_block"], last=-1)
    prefix_aggs = [
        agg.aggregate(name).over(prefix_window).alias(name)
        for name, agg in step.items()
    ]
    # Safe to broadcast: contiguous ranges give at most one row per partition plus one per group.
    start_values = broadcast(
        block_totals.select(*_BLOCK_KEYS, struct(*prefix_aggs).alias("_start"))
    )
    block_window = _cumulative_window(_BLOCK_KEYS, order_by)
    running_cols = {
        name: agg.combine(
            col("_start")[name], agg.aggregate(agg.value).over(block_window)
        )
        for name, agg in step.items()
    }
    # Hash partitioning on block ids would send several blocks to one task and leave others idle.
    partitioned = blocks.repartitionById(
        n_tasks or _shuffle_partitions(blocks), "_block"
    )
    return (
        partitioned.join(start_values, _BLOCK_KEYS)
        .withColumns(running_cols)
        .drop("_start")
    )
