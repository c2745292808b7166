"""Evaluate registered models overall, against each other and by group.

``examples_df`` contains ``patientid``, a finite label and the features. ``scored_df`` also
contains a ``prediction``.
"""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    lower,
    nullif,
    trim,
    try_divide,
    when,
    year,
)

from costloom.boosting.model import TreeModel
from costloom.boosting.predict import (
    prediction_columns,
    explode_predictions,
    with_prediction,
)
from costloom.errors import ModelNotFoundError
from costloom.features import events
from costloom.features.prepare import with_split
from costloom.functions.values import coalesce_unknown
from costloom.operators.metrics import unpivot_metrics, regression_metrics, rmse
from costloom.operators.quantiles import approx_percentiles
from costloom.operators.running import with_positions
from costloom.operators.splits import SPLIT_COLUMN
from costloom.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURES,
    PATIENT_KEY,
    LABEL,
    MODEL_NAME,
    make_schema,
)
from costloom.session import create_local_df, materialize, union_all
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse
from costloom.tracking.recording import log_metrics
from costloom.tracking.registry import ModelVersion, load_latest_versions

CATEGORIES = ("gender", "race", "ethnicity", "marital")

# Limits how many models are sent to the executors at once, regardless of registry size.
_VERSIONS_PER_PASS = 64

_CHALLENGE_SCHEMA = make_schema(
    champion_version=BIGINT,
    challenger_version=BIGINT,
    example_count=BIGINT,
    champion_rmse=DOUBLE,
    challenger_rmse=DOUBLE,
    challenger_wins=BIGINT,
    mean_shift=DOUBLE,
    promote=BOOLEAN,
)


def evaluate_version(
    warehouse: Warehouse, examples_df: DataFrame, version: ModelVersion
) -> DataFrame:
    """Evaluate a model version on each split and log the metrics to its run."""
    scored_df = with_prediction(with_split(examples_df), version.model)
    metrics_df = materialize(
        unpivot_metrics(
            regression_metrics(scored_df, [SPLIT_COLUMN], LABEL), SPLIT_COLUMN
        )
    )
    log_metrics(warehouse, version.run_id, metrics_df)
    return metrics_df


def compare_versions(
    examples_df: DataFrame, versions: Iterable[ModelVersion]
) -> DataFrame:
    """Compute each version's metrics on the same examples, with error as prediction minus label."""
    error = col("prediction") - col(LABEL)
    batch_dfs = []
    for batch in batched(versions, _VERSIONS_PER_PASS):
        model_names = lit([version.model_name for version in batch])
        version_numbers = lit([version.version_no for version in batch]).cast(
            "array<bigint>"
        )
        metrics_df = (
            explode_predictions(examples_df, [version.model for version in batch])
            .groupBy("model_no")
            .agg(
                model_names[col("model_no")].alias("model_name"),
                version_numbers[col("model_no")].alias("version_no"),
                count("*").alias("example_count"),
                rmse(LABEL).alias("rmse"),
                avg(F.abs(error)).alias("mae"),
                avg(error).alias("mean_error"),
            )
        )
        batch_dfs.append(materialize(metrics_df.drop("model_no")))
    if not batch_dfs:
        raise ModelNotFoundError("there is no READY version to evaluate")
    return union_all(batch_dfs)


def compare_champion_challenger(
    examples_df: DataFrame, registry: Tables, model_name: str = MODEL_NAME
) -> DataFrame:
    """Return one row comparing the latest ready version with the previous one on the test split.

    The result is empty if there are fewer than two ready versions or no test examples.
    """
    versions = load_latest_versions(registry, model_name, 2)
    if len(versions) < 2:
        return create_local_df(registry.spark, [], _CHALLENGE_SCHEMA)
    challenger, champion = versions
    test_df = with_split(examples_df).filter(col(SPLIT_COLUMN) == "test")
    challenger_pred, champion_pred = prediction_columns(
        test_df, [challenger.model, champion.model]
    )
    comparison_df = test_df.select(
        LABEL, challenger_pred.alias("new"), champion_pred.alias("old")
    ).agg(
        lit(champion.version_no).cast("bigint").alias("champion_version"),
        lit(challenger.version_no).cast("bigint").alias("challenger_version"),
        count("*").alias("example_count"),
        rmse(LABEL, "old").alias("champion_rmse"),
        rmse(LABEL, "new").alias("challenger_rmse"),
        expr(f"count_if(abs(new - {LABEL}) < abs(old - {LABEL})) AS challenger_wins"),
        expr("avg(abs(new - old)) AS mean_shift"),
    )
    should_promote = col("challenger_rmse") < col("champion_rmse")
    return comparison_df.filter("example_count > 0").withColumn(
        "promote", should_promote
    )


def held_out_errors(
    examples_df: DataFrame, models: Sequence[TreeModel]
) -> list[float | None]:
    """Return each model's RMSE on the test split, or None for each if the split is empty."""
    test_df = with_split(examples_df).filter(col(SPLIT_COLUMN) == "test")
    rmse_by_model = dict(
        explode_predictions(test_df, models)
        .groupBy("model_no")
        .agg(rmse(LABEL))
        .collect()
    )
    return [rmse_by_model.get(model_no) for model_no in range(len(models))]


def outage_impact(examples_df: DataFrame, model: TreeModel) -> DataFrame:
    """Measure how predictions change when each event source in turn is loaded as empty.

    Missing source files raise no error during scoring; the source's counts are simply all 0.
    """
    scenarios_df = with_prediction(examples_df, model, "usual").select(
        "*", events.explode_sources()
    )
    ablated_features = {
        feature: when(col("source") == source_index, 0).otherwise(col(feature))
        for source_index, feature in enumerate(FEATURES)
    }
    impact_df = (
        with_prediction(scenarios_df.withColumns(ablated_features), model)
        .groupBy("source")
        .agg(
            events.table_name(),
            count("*").alias("example_count"),
            rmse(LABEL, "usual").alias("usual_rmse"),
            rmse(LABEL).alias("outage_rmse"),
            avg(col("prediction") - col("usual")).alias("mean_shift"),
        )
    )
    return impact_df.drop("source")


def errors_by_group(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics by category and birth decade, trimming and lowercasing categories."""
    group_columns = {name: nullif(lower(trim(name)), lit("")) for name in CATEGORIES}
    group_columns["birth_decade"] = (floor(year("birthdate") / 10) * 10).cast("string")
    return (
        scored_df.withColumns(
            {name: coalesce_unknown(column) for name, column in group_columns.items()}
        )
        .unpivot([LABEL, "prediction"], list(group_columns), "attribute", "group_value")
        .groupBy("attribute", "group_value")
        .agg(
            count("*").alias("example_count"),
            avg(LABEL).alias("mean_label"),
            avg("prediction").alias("mean_prediction"),
            rmse(LABEL).alias("rmse"),
        )
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predictions with labels in equal-sized prediction deciles.

    Duplicate examples are ranked as one contiguous range of positions, which may span deciles.
    """
    order_by = ["prediction", PATIENT_KEY, LABEL]
    ranked_df = with_positions(
        scored_df.groupBy(*order_by).count(), [], order_by, col("count")
    )

    def decile_sql(position: str) -> str:
        return f"int(10 * ({position}) div group_size) + 1"

    def decile_start_sql(decile: str) -> str:
        return f"(({decile} - 1) * group_size + 9) div 10"

    decile_range_sql = (
        f"sequence({decile_sql('position')}, {decile_sql('position + count - 1')})"
    )
    overlap_start_sql = f"greatest(position, {decile_start_sql('decile')})"
    overlap_end_sql = f"least(position + count, {decile_start_sql('decile + 1')})"
    deciles_df = (
        ranked_df.withColumn("decile", explode(expr(decile_range_sql)))
        .withColumn("copies", expr(f"{overlap_end_sql} - {overlap_start_sql}"))
        .groupBy("group_size", "decile")
        .agg(
            F.sum("copies").alias("example_count"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            expr("sum(copies * prediction) / sum(copies) AS mean_prediction"),
            expr(f"sum(copies * {LABEL}) / sum(copies) AS mean_label"),
            expr(f"sum(copies * {LABEL}) AS label_sum"),
        )
    )
    label_total = F.sum("label_sum").over(Window.partitionBy("group_size"))
    shares_df = deciles_df.withColumn(
        "label_share", try_divide("label_sum", label_total)
    )
    return shares_df.drop("group_size", "label_sum")


def error_percentiles(scored_df: DataFrame) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of absolute error by county."""
    errors_df = scored_df.select(
        coalesce_unknown("county").alias("county"),
        F.abs(col("prediction") - col(LABEL)).alias("abs_error"),
    )
    return approx_percentiles(errors_df, ["county"], "abs_error", (50, 90, 99))
