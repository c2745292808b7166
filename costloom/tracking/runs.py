"""Run store helpers: read latest metrics and parameters, and filter and rank runs."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, struct, when

from costloom.errors import NoCandidateError
from costloom.functions.values import finite_or_null
from costloom.sources.tables import Tables

SHARED_PREFIX = "/Shared/"
CURVE_METRIC = "validation_rmse"
TRAIN_RMSE = "train_root_mean_squared_error"
VAL_RMSE = "val_root_mean_squared_error"
TEST_RMSE = "test_root_mean_squared_error"
SEARCH_PARAMS = ("n_estimators", "max_leaves", "max_depth")

# The metric log is append-only. A metric's latest row is the maximum by these columns.
METRIC_ORDER_COLUMNS = ("step", "logged_at", "metric_value")

_SORT_DIRECTIONS = {"asc": asc, "desc": desc}


class SelectedRun(NamedTuple):
    """A run ID and the metric value used to select the run."""

    run_id: str
    value: float


def find_experiment_id(run_store: Tables, path: str) -> int | None:
    """Return the ID of the experiment named exactly ``path``, or None if it does not exist."""
    if not run_store.exists("experiments"):
        return None
    matches = (
        run_store.read("experiments").filter(col("experiment_name") == path).collect()
    )
    return matches[0].experiment_id if matches else None


def filter_active(df: DataFrame) -> DataFrame:
    """Return the runs or experiments that have not been deleted."""
    return df.filter("lifecycle = 'active'")


def filter_finished(runs: DataFrame) -> DataFrame:
    """Return the active runs with status ``FINISHED``."""
    return filter_active(runs).filter("run_status = 'FINISHED'")


def latest_run_order() -> list[Column]:
    """Return the tie-breaking sort order for runs: latest start time, then lowest run ID."""
    return [desc("started_at"), asc("run_id")]


def latest_metric_value(condition: Column) -> Column:
    """Aggregate the matching log rows to their latest value, or null if it is not finite."""
    return finite_or_null(
        F.max(when(condition, struct(*METRIC_ORDER_COLUMNS)))["metric_value"]
    )


def get_latest_metrics(metric_log: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the latest metric values per run. ``columns`` maps output columns to metric names."""
    metric = col("metric")
    return (
        metric_log.filter(metric.isin(*columns.values()))
        .groupBy("run_id")
        .agg(
            *[
                latest_metric_value(metric == name).alias(column)
                for column, name in columns.items()
            ]
        )
    )


def pivot_params(tables: Tables, names: Sequence[str] = SEARCH_PARAMS) -> DataFrame:
    """Pivot the given parameters to one row per run, keeping their values as logged."""
    param = col("param")
    return (
        tables.read("run_params")
        .filter(param.isin(*names))
        .groupBy("run_id")
        .agg(
            *[
                F.max(when(param == name, col("param_value"))).alias(name)
                for name in names
            ]
        )
    )


def with_loss(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Return active runs with a ``loss`` column: validation RMSE if finished, otherwise null."""
    losses = filter_active(runs).join(
        get_latest_metrics(metric_log, {"loss": VAL_RMSE}), "run_id", "left"
    )
    return losses.withColumn("loss", expr("if(run_status = 'FINISHED', loss, NULL)"))


def get_scored_runs(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Return the active, finished runs with a non-null ``loss``."""
    losses = get_latest_metrics(metric_log, {"loss": VAL_RMSE}).filter(
        "loss IS NOT NULL"
    )
    return filter_finished(runs).join(losses, "run_id")


def build_sort_order(direction: str, column: str) -> Column:
    """Build an ascending (``asc``) or descending (``desc``) sort expression."""
    if direction not in _SORT_DIRECTIONS:
        raise ValueError(f"direction is 'asc' or 'desc', not {direction!r}")
    return _SORT_DIRECTIONS[direction](column)


def get_top_run(
    run_store: Tables, experiment_name: str, metric: str, direction: str
) -> SelectedRun:
    """Return the top active run of a shared experiment, ranked by ``metric``.

    Runs whose latest value is missing or non-finite are excluded.
    """
    sort_order = [build_sort_order(direction, "value"), *latest_run_order()]
    path = SHARED_PREFIX + experiment_name
    experiment_id = find_experiment_id(run_store, path)
    if experiment_id is None:
        raise NoCandidateError(f"there is no experiment {path!r}")
    if not run_store.exists("runs"):
        raise NoCandidateError(f"no run of {path!r} has been recorded")

    candidates = filter_active(run_store.read("runs")).filter(
        col("experiment_id") == experiment_id
    )
    metric_values = get_latest_metrics(
        run_store.read("run_metrics"), {"value": metric}
    ).dropna()
    top_run = (
        candidates.join(metric_values, "run_id")
        .orderBy(*sort_order)
        .select("run_id", "value")
        .first()
    )
    if top_run is None:
        raise NoCandidateError(f"no active run of {path!r} has a finite {metric}")
    return SelectedRun(*top_run)
