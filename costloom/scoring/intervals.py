"""Prediction intervals calibrated on validation residuals (split conformal prediction)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull, lit, when

from costloom.boosting.predict import with_prediction
from costloom.features.prepare import filter_labelled, with_split
from costloom.operators.running import with_positions
from costloom.operators.splits import SPLIT_COLUMN
from costloom.schema import PATIENT_KEY, LABEL
from costloom.session import materialize
from costloom.sources.warehouse import Warehouse
from costloom.tracking.recording import log_metrics
from costloom.tracking.registry import ModelVersion

COVERAGE_METRIC = "test_interval_coverage"


def calibrated_intervals(
    warehouse: Warehouse, df: DataFrame, version: ModelVersion, coverage_pct: int = 90
) -> DataFrame:
    """Return each patient's prediction with an interval targeting ``coverage_pct``% coverage.

    ``df`` has ``patientid``, the count features and a nullable label. The bounds are null if there
    are too few validation examples. Coverage on the test split is logged to the version's run.
    """
    scored_df = with_prediction(
        with_split(df.filter(isnotnull(PATIENT_KEY))), version.model
    )
    scored_df = materialize(
        scored_df.select(PATIENT_KEY, SPLIT_COLUMN, "prediction", LABEL)
    )
    val_df = filter_labelled(scored_df).filter(col(SPLIT_COLUMN) == "val")
    residuals_df = val_df.groupBy(
        (col(LABEL) - col("prediction")).alias("residual")
    ).count()
    tail_rank = expr(f"(group_size + 1) * {100 - coverage_pct} div 200")

    def residual_at(rank: Column) -> Column:
        in_range = rank.between(col("position") + 1, col("position") + col("count"))
        return F.max(when(in_range, col("residual")))

    ranked_df = with_positions(residuals_df, [], ["residual"], col("count"))
    [(low, high)] = ranked_df.agg(
        residual_at(tail_rank), residual_at(col("group_size") + 1 - tail_rank)
    ).collect()
    intervals_df = scored_df.withColumns(
        {
            "lower_bound": col("prediction") + low,
            "upper_bound": col("prediction") + high,
        }
    )
    is_covered = (
        col(LABEL).between(col("lower_bound"), col("upper_bound")).cast("double")
    )
    test_df = filter_labelled(intervals_df).filter(col(SPLIT_COLUMN) == "test")
    coverage_df = test_df.agg(
        lit(COVERAGE_METRIC).alias("metric"), avg(is_covered).alias("metric_value")
    )
    log_metrics(warehouse, version.run_id, coverage_df)
    return intervals_df.drop(LABEL).distinct()
