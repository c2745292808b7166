"""Model registry reports: latest versions, lineage, signature checks and feature importance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    try_divide,
)

from costloom.functions.values import sql_name
from costloom.schema import BIGINT, STRING, make_schema
from costloom.session import create_local_df
from costloom.sources.tables import Tables
from costloom.tracking.registry import REGISTRY_TABLE, ready_versions
from costloom.tracking.runs import (
    SEARCH_PARAMS,
    TEST_RMSE,
    VAL_RMSE,
    get_latest_metrics,
    pivot_params,
)

_VERSION_KEYS = ("model_name", "version_no")


def latest_versions(registry: Tables) -> DataFrame:
    """Return each model's latest version and its latest READY version, which is used for scoring."""
    latest_ready_expr = "max(struct(version_no, run_id)) FILTER (WHERE version_status = 'READY') AS ready"
    return (
        registry.read(REGISTRY_TABLE)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("version_count"),
            F.max("version_no").alias("highest_version"),
            expr(latest_ready_expr),
        )
        .selectExpr(
            "* EXCEPT (ready)",
            "ready.version_no AS ready_version",
            "ready.run_id",
            "concat('models:/', model_name, '/', ready.version_no) AS model_uri",
        )
    )


def lineage(tables: Tables) -> DataFrame:
    """Return every model version with its source run's metadata, where still available."""
    versions_df = tables.read(REGISTRY_TABLE).select(*_VERSION_KEYS, "run_id")

    def filter_registered(df: DataFrame) -> DataFrame:
        return df.join(versions_df, "run_id", "left_semi")

    experiments_df = tables.read("experiments").select(
        "experiment_id", "experiment_name"
    )
    source_runs_df = filter_registered(tables.read("runs")).join(
        experiments_df, "experiment_id", "left"
    )
    metrics = {"val_rmse": VAL_RMSE, "test_rmse": TEST_RMSE}
    return (
        versions_df.join(
            source_runs_df.withColumn("run_found", lit(True)), "run_id", "left"
        )
        .join(filter_registered(pivot_params(tables)), "run_id", "left")
        .join(
            filter_registered(get_latest_metrics(tables.read("run_metrics"), metrics)),
            "run_id",
            "left",
        )
        .fillna({"run_found": False})
        .select(
            *versions_df.columns,
            "run_found",
            "experiment_name",
            "run_status",
            *SEARCH_PARAMS,
            *metrics,
        )
    )


def check_signatures(registry: Tables, df: DataFrame) -> DataFrame:
    """Report missing columns, type mismatches and null counts for each READY version's inputs."""
    count_exprs = [f"count({sql_name(name)})" for name in df.columns]
    [(row_count, *non_null_counts)] = df.selectExpr("count(*)", *count_exprs).collect()
    column_stats_df = create_local_df(
        df.sparkSession,
        [
            (name.lower(), dtype, row_count - count)
            for (name, dtype), count in zip(df.dtypes, non_null_counts, strict=True)
        ],
        make_schema(column_name=STRING, column_type=STRING, null_count=BIGINT),
    )
    inputs_df = ready_versions(registry).select(
        *_VERSION_KEYS, posexplode("model_inputs")
    )
    status_expr = """CASE
        WHEN column_name IS NULL THEN 'absent'
        WHEN column_type = col.input_type THEN 'ok'
        ELSE 'type_differs'
    END"""
    return inputs_df.join(
        column_stats_df, expr("lower(col.input_name) = column_name"), "left"
    ).selectExpr(
        *_VERSION_KEYS,
        "pos + 1 AS input_no",
        "col.input_name",
        f"{status_expr} AS verdict",
        f"coalesce(null_count, {row_count}) AS null_rows",
    )


def feature_importance(registry: Tables) -> DataFrame:
    """Compute the split count, tree count and share of total gain per model version and feature."""
    splits_df = (
        registry.read(REGISTRY_TABLE)
        .select(*_VERSION_KEYS, inline("nodes"))
        .filter("feature IS NOT NULL")
    )
    feature_stats_df = splits_df.groupBy(
        *_VERSION_KEYS, lower("feature").alias("feature")
    ).agg(
        F.count("*").alias("split_count"),
        count_distinct("tree_no").alias("tree_count"),
        F.sum("gain").alias("total_gain"),
    )
    version_gain = F.sum("total_gain").over(Window.partitionBy(*_VERSION_KEYS))
    return feature_stats_df.withColumn(
        "gain_share", try_divide("total_gain", version_gain)
    )
