"""Model streams: encounter scoring, error monitoring and a live experiment leaderboard."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt
from pyspark.sql.streaming import StreamingQuery

from costloom.boosting.model import TreeModel
from costloom.boosting.predict import with_prediction
from costloom.features import prepare, store
from costloom.functions.utc import utc_month
from costloom.operators.metrics import rmse
from costloom.operators.skew import size_aware_join
from costloom.schema import FEATURE_TABLE, PATIENT_KEY, LABEL, MODEL_NAME, TABLE_SCHEMAS
from costloom.scoring.batch import score_with_version
from costloom.session import materialize
from costloom.sources.keyed import KeyedTable, read_current_rows
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse
from costloom.streaming.counts import LIVE_COUNTS
from costloom.streaming.landing import BATCH_ID_COLUMN, Landing
from costloom.streaming.totals import merge_batch_aggregates
from costloom.tracking.registry import load_latest
from costloom.tracking.run_reports import get_best_run_per_experiment
from costloom.tracking.runs import METRIC_ORDER_COLUMNS, VAL_RMSE

SCORED_ENCOUNTERS = "scored_encounters"
MONTHLY_ERRORS = "monthly_model_errors"
CURRENT_METRICS = "current_metrics"
LEADERS = "experiment_leaders"


def start_scoring(
    landing: Landing,
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
    feature_table: str = FEATURE_TABLE,
) -> StreamingQuery:
    """Start a stream that scores encounters using patient features as of processing time.

    The latest ready model version is loaded once at startup, and each row records its number.
    """
    model_version = load_latest(registry or landing.warehouse, model_name)
    features = KeyedTable(landing.warehouse, feature_table)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_with_version(
            store.look_up_features(batch_df, features), model_version
        )
        output_df = scored_df.select(
            "encounter_id", PATIENT_KEY, store.FOUND_COLUMN, "version_no", "prediction"
        )
        landing.warehouse.write_partition(
            SCORED_ENCOUNTERS, output_df, BATCH_ID_COLUMN, batch_id
        )

    encounters_df = landing.read("encounters").selectExpr(
        "encounter_id", f"patient AS {PATIENT_KEY}"
    )
    return landing.start(SCORED_ENCOUNTERS, encounters_df, score_batch)


def start_error_watch(
    landing: Landing,
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
    counts_table: str = LIVE_COUNTS,
) -> StreamingQuery:
    """Start a stream that tracks the latest model's error on labelled patients by load month.

    ``counts_table`` holds the five event counts by ``patientid``; a missing key means no events.
    """
    model = load_latest(registry or landing.warehouse, model_name).model
    records = prepare.filter_labelled(
        prepare.read_patient_records(landing, LABEL, "loaded_at")
    )
    sink = partial(measure_batch, landing.warehouse, model, counts_table)
    return landing.start(MONTHLY_ERRORS, records, sink)


def measure_batch(
    warehouse: Warehouse,
    model: TreeModel,
    counts_table: str,
    records: DataFrame,
    batch_id: int,
) -> None:
    """Merge a batch's error metrics into the monthly table, weighting averages by example count."""
    features_df = prepare.with_counts(
        records, read_current_rows(warehouse, counts_table)
    )
    scored_df = with_prediction(features_df, model)
    error = col("prediction") - col(LABEL)
    example_count = col("example_count")
    monthly_df = scored_df.groupBy(utc_month("loaded_at").alias("load_month")).agg(
        count("*").alias("example_count"),
        avg(error).alias("mean_error"),
        rmse(LABEL).alias("rmse"),
        F.max(F.abs(error)).alias("max_error"),
    )
    merge_aggs = [
        F.sum(example_count).alias("example_count"),
        (F.sum(example_count * col("mean_error")) / F.sum(example_count)).alias(
            "mean_error"
        ),
        sqrt(F.sum(example_count * F.pow("rmse", 2)) / F.sum(example_count)).alias(
            "rmse"
        ),
        F.max("max_error").alias("max_error"),
    ]
    merge_batch_aggregates(
        warehouse, MONTHLY_ERRORS, "load_month", monthly_df, merge_aggs, batch_id
    )


def start_leaderboard(landing: Landing, run_store: Tables) -> StreamingQuery:
    """Stream the metric log to maintain the latest metrics per run and best run per experiment."""
    warehouse = landing.warehouse
    metrics_table = KeyedTable.create(
        warehouse,
        CURRENT_METRICS,
        TABLE_SCHEMAS["run_metrics"],
        ["run_id", "metric"],
        "current value of every run's metrics",
    )

    def update_leaderboard(batch_df: DataFrame, _: int) -> None:
        metrics_table.keep_newest(batch_df, METRIC_ORDER_COLUMNS)
        _refresh_experiment_leaders(
            warehouse, run_store.read("runs"), metrics_table.read(), batch_df
        )

    return landing.start(LEADERS, landing.read("run_metrics"), update_leaderboard)


def _refresh_experiment_leaders(
    warehouse: Warehouse, runs_df: DataFrame, metrics_df: DataFrame, batch_df: DataFrame
) -> None:
    """Recompute the best run for experiments with a new validation RMSE, leaving others unchanged.

    A newer value may be worse, so all runs are re-ranked rather than compared to the current best.
    """
    updated_runs_df = runs_df.join(
        batch_df.filter(col("metric") == VAL_RMSE), "run_id", "left_semi"
    )
    affected_ids_df = materialize(updated_runs_df.select("experiment_id").distinct())
    best_runs_df = get_best_run_per_experiment(
        size_aware_join(runs_df, affected_ids_df, ["experiment_id"], "left_semi"),
        metrics_df,
    )
    warehouse.create(LEADERS, best_runs_df.schema)
    unchanged_df = warehouse.read(LEADERS).join(
        affected_ids_df, "experiment_id", "left_anti"
    )
    warehouse.replace(LEADERS, best_runs_df.unionByName(unchanged_df))
