"""Reports on recorded runs: search results, hyperparameter effects and model selection rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from costloom.boosting.learners import EARLY_STOPPING_ROUNDS
from costloom.functions.values import parse_int
from costloom.operators.ranking import get_first_rows, get_top_n_rows
from costloom.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from costloom.operators.skew import find_hot_keys, lookup_join
from costloom.operators.splits import SPLITS
from costloom.sources.tables import Tables
from costloom.tracking.runs import (
    CURVE_METRIC,
    SEARCH_PARAMS,
    TEST_RMSE,
    VAL_RMSE,
    filter_active,
    get_latest_metrics,
    latest_metric_value,
    filter_finished,
    latest_run_order,
    pivot_params,
    get_scored_runs,
    with_loss,
)


def _read_search_runs(tables: Tables) -> DataFrame:
    return tables.read("runs").filter("search_id IS NOT NULL")


def get_top_runs(tables: Tables, limit: int = 10) -> DataFrame:
    """Return each active experiment's best runs by test RMSE, with nulls ranked last."""
    rmse_df = get_latest_metrics(tables.read("run_metrics"), {"test_rmse": TEST_RMSE})
    candidates_df = filter_active(tables.read("runs")).join(rmse_df, "run_id", "left")
    order_by = [asc_nulls_last("test_rmse"), *latest_run_order()]
    return (
        get_top_n_rows(candidates_df, ["experiment_id"], order_by, limit)
        .join(filter_active(tables.read("experiments")), "experiment_id")
        .join(pivot_params(tables), "run_id", "left")
        .select(
            "experiment_name",
            "place",
            "run_id",
            "run_status",
            "test_rmse",
            *SEARCH_PARAMS,
        )
    )


def pivot_metrics_by_split(tables: Tables) -> DataFrame:
    """Return one row per finished run and metric, with a column per split and the run's loss."""
    metrics_df = tables.read("run_metrics")
    split_metrics_df = metrics_df.filter(
        " OR ".join(f"startswith(metric, '{split}_')" for split in SPLITS)
    )
    name_parts = F.split("metric", "_", 2)
    pivoted_df = split_metrics_df.groupBy("run_id", name_parts[1].alias("metric")).agg(
        *[
            latest_metric_value(name_parts[0] == split).alias(f"{split}_value")
            for split in SPLITS
        ]
    )
    losses_df = with_loss(filter_finished(tables.read("runs")), metrics_df).select(
        "run_id", "loss"
    )
    return lookup_join(
        pivoted_df,
        losses_df,
        ["run_id"],
        "inner",
        find_hot_keys(split_metrics_df, ["run_id"]),
    )


def find_early_stopping_steps(
    tables: Tables, patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Find the first step at which each validation curve has not improved for ``patience`` steps."""
    curves_df = tables.read("run_metrics").filter(col("metric") == CURVE_METRIC)
    # Ties resolve to the earliest step, so only a strictly lower value counts as an improvement.
    ranking_key = expr(
        "if(value IS NULL, NULL, struct(value AS best_rmse, step AS best_step))"
    )
    running_best_df = with_running_aggregates(
        curves_df,
        ["run_id"],
        ["step"],
        {"position": running_sum(lit(1)), "best": running_min(ranking_key)},
        {"best_position": running_max(expr("if(step = best.best_step, position, 0)"))},
        hot=find_hot_keys(curves_df, ["run_id"]),
        merge_ties=[latest_metric_value(lit(True)).alias("value")],
    )
    step_state = struct("step", "best")
    summary_df = running_best_df.groupBy("run_id").agg(
        count("*").alias("logged_rounds"),
        F.min(when(expr("position - best_position") == patience, step_state)).alias(
            "stop"
        ),
        F.max(step_state).alias("last"),
    )
    return summary_df.withColumn("end", coalesce("stop", "last")).selectExpr(
        "run_id",
        "logged_rounds",
        "stop IS NOT NULL AS stopped",
        "end.step AS stop_step",
        "end.best.best_step",
        "end.best.best_rmse",
    )


def get_best_trials(tables: Tables) -> DataFrame:
    """Return each search's lowest-loss trial with typed parameters, breaking ties by earliest start."""
    trials_df = with_loss(_read_search_runs(tables), tables.read("run_metrics"))
    searches_df = trials_df.groupBy("search_id").agg(
        count("*").alias("trial_count"),
        count("loss").alias("scored_count"),
        expr(
            "min(struct(loss, started_at, run_id)) FILTER (WHERE loss IS NOT NULL) AS best"
        ),
    )
    params_df = (
        searches_df.select("search_id", "best.run_id")
        .join(pivot_params(tables), "run_id")
        .select("search_id", *[parse_int(name).alias(name) for name in SEARCH_PARAMS])
    )
    return searches_df.selectExpr(
        "* EXCEPT (best)", "best.run_id AS best_run_id", "best.loss AS best_loss"
    ).join(params_df, "search_id", "left")


def compute_running_min_loss(tables: Tables) -> DataFrame:
    """Compute the running minimum loss over each search's trials, ordered by start time."""
    runs_df = _read_search_runs(tables)
    trials_df = with_loss(runs_df, tables.read("run_metrics"))
    ranking_key = expr("if(loss IS NULL, NULL, struct(loss, started_at, run_id))")
    running_best_df = with_running_aggregates(
        trials_df.select("search_id", "started_at", "run_id", "loss"),
        ["search_id"],
        ["started_at", "run_id"],
        {"trial_no": running_sum(lit(1)), "leader": running_min(ranking_key)},
        hot=find_hot_keys(runs_df, ["search_id"]),
    )
    return running_best_df.selectExpr(
        "search_id",
        "int(trial_no) AS trial_no",
        "run_id",
        "loss",
        "leader.loss AS best_loss",
        "run_id <=> leader.run_id AS improved",
    )


def compute_selection_regret(tables: Tables) -> DataFrame:
    """Return the run each rule selects per experiment and its regret (test RMSE above the minimum)."""
    metrics = {"val_rmse": VAL_RMSE, "test_rmse": TEST_RMSE}
    rmse_df = get_latest_metrics(tables.read("run_metrics"), metrics).dropna()
    rules_expr = (
        "stack(3, 'test_desc', -test_rmse, 'test_asc', test_rmse, 'val_asc', val_rmse)"
    )
    candidates_df = (
        filter_active(tables.read("runs"))
        .join(rmse_df, "run_id")
        .selectExpr("*", f"{rules_expr} AS (selection_rule, rank_by)")
    )
    selected_df = get_first_rows(
        candidates_df,
        ["experiment_id", "selection_rule"],
        ["rank_by", *latest_run_order()],
    )
    min_test_rmse = F.min("test_rmse").over(Window.partitionBy("experiment_id"))
    regret = (col("test_rmse") - min_test_rmse).alias("regret")
    return selected_df.select(
        "experiment_id", "selection_rule", "run_id", *metrics, regret
    )


def summarize_loss_by_parameter(tables: Tables, bin_width: int = 20) -> DataFrame:
    """Return the run count, best-run count and mean loss ratio per parameter and value bin.

    Each run's loss is divided by the minimum loss in its search. Each depth has its own bin, and
    bin -1 holds runs without a numeric value, such as those with no leaf limit.
    """
    runs_df = _read_search_runs(tables)
    trials_df = get_scored_runs(runs_df, tables.read("run_metrics")).filter("loss > 0")
    min_loss_df = trials_df.groupBy("search_id").agg(F.min("loss").alias("least_loss"))
    trial_params_df = trials_df.join(pivot_params(tables), "run_id", "left")
    joined_df = lookup_join(
        trial_params_df,
        min_loss_df,
        ["search_id"],
        hot=find_hot_keys(runs_df, ["search_id"]),
    )

    def bin_param(name: str):
        value = parse_int(name)
        bin_start = value if name == "max_depth" else value - value % bin_width
        return coalesce(bin_start, lit(-1))

    return (
        joined_df.withColumns({name: bin_param(name) for name in SEARCH_PARAMS})
        .unpivot(["loss", "least_loss"], list(SEARCH_PARAMS), "param", "value_band")
        .groupBy("param", "value_band")
        .agg(
            count("*").alias("run_count"),
            expr("count_if(loss = least_loss) AS win_count"),
            expr("avg(loss / least_loss) AS mean_ratio"),
        )
    )


def get_best_run_per_experiment(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return each experiment's scored run count and lowest-loss run, breaking ties by latest start."""
    best_run_expr = "min(struct(loss, -unix_micros(started_at) AS age, run_id)) AS best"
    return (
        get_scored_runs(runs_df, metrics_df)
        .groupBy("experiment_id")
        .agg(count("*").alias("scored_count"), expr(best_run_expr))
        .selectExpr(
            "* EXCEPT (best)", "best.run_id AS best_run_id", "best.loss AS best_loss"
        )
    )
