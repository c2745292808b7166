"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re
from datetime import date

import pytest

from costloom.features import prepare
from costloom.features import queries as features
from costloom.scoring import queries as scoring
from costloom.sources.tables import LoadWindowView, ParquetFolder
from costloom.tracking import queries as tracking
from tests.support import get_executed_plan, settings


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_preparation_reads_only_event_keys_and_shuffles_each_side_once(
    spark, small_dir
):
    plan = get_executed_plan(prepare.prepare_patients(ParquetFolder(spark, small_dir)))
    assert len(re.findall(r"ReadSchema: struct<patient(?:id)?:string>", plan)) == 5
    assert plan.count("Exchange") == 2
    assert "partial_count" in plan


def test_features_use_one_shuffle_and_push_down_load_time_filter_to_all_scans(
    spark, small_dir
):
    load_window = LoadWindowView(
        ParquetFolder(spark, small_dir), since=date(2024, 1, 1)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(prepare.build_patient_features(load_window))
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert plan.count("GreaterThanOrEqual(loaded_at") == 6


@pytest.mark.parametrize("query", [scoring.top_cost_patients, tracking.search_top_runs])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .*, [12]0, Partial",
        get_executed_plan(query(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        features.point_in_time_lookup,
        features.split_exact_sizes,
        features.write_training_splits,
        scoring.calibration_by_decile,
        scoring.error_by_patient_group,
        tracking.early_stop_rounds,
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "query", [features.point_in_time_lookup, tracking.early_stop_rounds]
)
def test_running_totals_use_one_shuffle_without_hot_keys(spark, small_dir, query):
    assert get_executed_plan(query(spark, small_dir)).count("Exchange") == 1
