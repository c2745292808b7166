import math
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from costloom.operators.bootstrap import rmse_interval
from costloom.operators.metrics import regression_metrics
from costloom.operators.quantiles import exact_medians
from costloom.operators.running import (
    running_min,
    running_sum,
    with_positions,
    with_running_aggregates,
)
from costloom.operators.sizing import fits_broadcast, ensure_parallelism
from costloom.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, lookup_join
from costloom.operators.splits import assign_fold, assign_exact_splits
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark, as_if_huge):
    """Yield a skewed 9,000-row DataFrame where 1/3 of the keys are 0 and 1/9 are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 > 1 THEN id END AS key"
    with settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        yield spark.range(0, 9000, numPartitions=30).selectExpr("id", key_expr)


def max_rows_per_task(df) -> int:
    task_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return task_counts_df.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 9000, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.filter("key = 0").select("key")
    joined_df = lookup_join(
        duplicates_df, spark.range(5).selectExpr("id AS key"), ["key"], "inner"
    )
    assert max_rows_per_task(joined_df) <= 1000


def test_join_without_hot_keys_is_not_salted(spark):
    df = spark.range(100)
    assert "_salt" not in get_executed_plan(lookup_join(df, spark.range(10), ["id"]))


def test_broadcast_check_measures_bytes_not_rows(spark):
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(spark.range(40).selectExpr("repeat(string(id), 1000000)"))


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(0, 1000, numPartitions=n) for n in (1, parallelism + 1)
    )
    assert "Exchange" in get_executed_plan(
        ensure_parallelism(single_partition_df, "id")
    )
    assert "Exchange" not in get_executed_plan(ensure_parallelism(parallel_df, "id"))


def test_running_aggregates_span_blocks_of_hot_and_null_keys(skewed):
    df = skewed.withColumn(
        "value", expr("if(id < 2000 OR id % 7 = 0, NULL, hash(id) % 1000)")
    )
    aggregates = {"total": running_sum("value"), "least": running_min("value")}
    result_df = with_running_aggregates(
        df, ["key"], ["id"], aggregates, hot=find_hot_keys(df, ["key"])
    )

    totals, minimums, expected = {}, {}, []
    for row_id, key, value in sorted(df.collect()):
        if value is not None:
            totals[key] = totals.get(key, 0) + value
            minimums[key] = min(minimums.get(key, value), value)
        expected.append((row_id, key, value, totals.get(key), minimums.get(key)))
    assert_same_rows(result_df, expected)
    rows = result_df.select(
        "key", "total", spark_partition_id().alias("task")
    ).collect()
    assert max(Counter(row.task for row in rows if row.key == 0).values()) <= 1000


def test_running_aggregates_add_partitions_to_bound_rows_per_task(spark):
    hot_key_size = 600_000
    df = spark.range(2 * hot_key_size).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    aggregates = {"total": running_sum(lit(1))}
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = with_running_aggregates(
            df, ["key"], ["id"], aggregates, hot=find_hot_keys(df, ["key"])
        )
        by_task = result_df.withColumn("task", spark_partition_id()).groupBy("task")
        _, counts, totals = zip(
            *by_task.agg(count("*"), F.sum("total")).collect(), strict=True
        )
    assert max(counts) < 300_000
    assert sum(totals) == hot_key_size + hot_key_size * (hot_key_size + 1) // 2


def test_positions_account_for_row_weights(skewed):
    ranked_df = with_positions(skewed, [], ["id"], expr("id % 3 + 1"))
    *offsets, total_weight = accumulate(
        (row_id % 3 + 1 for row_id in range(9000)), initial=0
    )
    expected = [(row_id, offset, total_weight) for row_id, offset in enumerate(offsets)]
    assert_same_rows(ranked_df.select("id", "position", "group_size"), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_medians_of_odd_even_and_tied_groups(spark):
    groups = {
        "one": [4.0],
        "even": [1.0, 1.0, 2.0, 9.0],
        "odd": [3.0, 1.0, 8.0],
        "tied": [2.0] * 4,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(v) for name, v in groups.items()
    }


@pytest.mark.parametrize(
    ("size", "expected"),
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (11, (4, 3, 4)), (1000, (400, 300, 300))],
)
@pytest.mark.usefixtures("as_if_huge")
def test_exact_split_sizes(spark, size, expected):
    sizes = Counter(
        row.split_name for row in assign_exact_splits(spark.range(size), "id").collect()
    )
    assert (sizes["train"], sizes["val"], sizes["test"]) == expected


def test_exact_split_ignores_row_order_duplicates_and_nulls(spark):
    ids_df = spark.range(900)
    dirty_df = ids_df.union(ids_df.selectExpr("if(id % 2 = 0, id, NULL)")).repartition(
        5
    )
    assignments = sorted(assign_exact_splits(ids_df, "id").collect())
    assert assignments == sorted(assign_exact_splits(dirty_df, "id").collect())
    for half in (assignments[:450], assignments[450:]):
        assert 0.33 < sum(row.split_name == "train" for row in half) / 450 < 0.47


def test_fold_sizes_are_approximately_equal(spark):
    fold_counts_df = (
        spark.range(3000)
        .select(assign_fold("id", 3).alias("fold"))
        .groupBy("fold")
        .count()
    )
    assert dict(fold_counts_df.collect()) == pytest.approx(
        {1: 1000, 2: 1000, 3: 1000}, abs=90
    )


def test_regression_metrics_with_constant_and_zero_labels(spark):
    rows = [("flat", 0.1, 1.1)] * 3 + [("zero", 0.0, 1.0), ("zero", 2.0, 2.0)]
    scored_df = spark.createDataFrame(
        rows, "name string, label double, prediction double"
    )
    constant_metrics, zero_metrics = sorted(
        regression_metrics(scored_df, ["name"], "label").collect()
    )
    assert constant_metrics.r2_score is None
    assert (zero_metrics.r2_score, zero_metrics.mean_absolute_percentage_error) == (
        0.5,
        2.0**51,
    )


def test_bootstrap_interval_matches_normal_approximation_and_ignores_partitioning(
    spark,
):
    errors_df = spark.range(15_000).selectExpr(
        "if(id % 3 = 0, 2D, hash(id) / 1e9) AS error"
    )
    [interval] = rmse_interval(errors_df, "error").collect()
    squared_errors = errors_df.toArrow()["error"].to_numpy() ** 2
    rmse = math.sqrt(squared_errors.mean())
    std_error = squared_errors.std() / (2 * rmse * math.sqrt(len(squared_errors)))
    assert (interval.example_count, interval.rmse) == (15_000, pytest.approx(rmse))
    assert interval.rmse_low == pytest.approx(
        rmse - 1.96 * std_error, abs=std_error / 2
    )
    assert interval.rmse_high == pytest.approx(
        rmse + 1.96 * std_error, abs=std_error / 2
    )
    assert_same_rows(rmse_interval(errors_df.repartition(3), "error"), [interval])


def test_bootstrap_interval_on_empty_input(spark):
    empty_df = spark.range(0).selectExpr("double(id) AS error")
    assert collect_sorted_rows(rmse_interval(empty_df, "error")) == [
        (0, None, None, None)
    ]
