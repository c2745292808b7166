"""Permanently remove soft-deleted runs from the run store."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from costloom.functions.values import coalesce_zero
from costloom.operators.skew import lookup_join, size_aware_join
from costloom.session import run_concurrently, materialize, union_all
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse
from costloom.tracking.recording import WRITE_ID_COLUMN
from costloom.tracking.registry import REGISTRY_TABLE


def purge_runs(warehouse: Warehouse, registry: Tables | None = None) -> DataFrame:
    """Purge deleted runs and runs of deleted experiments, unless a model version references them.

    Parameters, metrics and models are deleted before the runs themselves, so an interrupted purge
    can be completed by rerunning it. Returns purged and retained row counts per experiment.
    """
    flags_df = materialize(_get_run_purge_flags(warehouse, registry or warehouse))
    purgeable_df = flags_df.filter("marked AND NOT registered")
    purged_counts_df = materialize(
        _count_run_records(warehouse, purgeable_df, "purged")
    )
    purge_ids_df = purgeable_df.select("run_id")

    def purge_from_table(table_name: str) -> None:
        retained_df = size_aware_join(
            warehouse.read(table_name), purge_ids_df, ["run_id"], "left_anti"
        )
        warehouse.replace_divided(table_name, retained_df, WRITE_ID_COLUMN)

    if not purge_ids_df.isEmpty():
        child_tables = filter(
            warehouse.exists, ("run_params", "run_metrics", "run_models")
        )
        run_concurrently(
            warehouse.spark, [partial(purge_from_table, name) for name in child_tables]
        )
        purge_from_table("runs")

    retained_counts_df = _count_run_records(warehouse, warehouse.read("runs"), "kept")
    protected_counts_df = flags_df.groupBy("experiment_id").agg(
        expr("count_if(marked AND registered) AS protected_runs")
    )
    count_columns = ["purged_runs", "kept_runs", "protected_runs"]
    count_columns += [
        f"{prefix}_{suffix}"
        for prefix in ("purged", "kept")
        for suffix in ("params", "metrics")
    ]
    return (
        union_all([purged_counts_df, retained_counts_df, protected_counts_df])
        .groupBy("experiment_id")
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in count_columns])
    )


def _get_run_purge_flags(run_store: Tables, registry: Tables) -> DataFrame:
    """Return each run with its ``marked`` (run or experiment deleted) and ``registered`` flags."""
    experiments_df = run_store.read("experiments").selectExpr(
        "experiment_id", "lifecycle AS parent"
    )
    registered_runs_df = (
        registry.read(REGISTRY_TABLE)
        .selectExpr("run_id", "true AS registered")
        .distinct()
    )
    return (
        lookup_join(run_store.read("runs"), experiments_df, ["experiment_id"])
        .join(registered_runs_df, "run_id", "left")
        .selectExpr(
            "run_id",
            "experiment_id",
            "lifecycle <=> 'deleted' OR parent <=> 'deleted' AS marked",
            "registered IS NOT NULL AS registered",
        )
    )


def _count_run_records(run_store: Tables, runs_df: DataFrame, prefix: str) -> DataFrame:
    """Count the given runs and their parameter and metric rows per experiment."""
    child_dfs = [
        run_store.read(f"run_{suffix}").selectExpr("run_id", f"true AS in_{suffix}")
        for suffix in ("params", "metrics")
    ]
    counts_df = (
        union_all(child_dfs)
        .groupBy("run_id")
        .agg(count("in_params").alias("params"), count("in_metrics").alias("metrics"))
    )
    return (
        runs_df.join(counts_df, "run_id", "left")
        .groupBy("experiment_id")
        .agg(
            count("*").alias(f"{prefix}_runs"),
            F.sum("params").alias(f"{prefix}_params"),
            F.sum("metrics").alias(f"{prefix}_metrics"),
        )
    )
