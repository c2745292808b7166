"""Profile feature and label distributions: overall, by split and year over year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from costloom.features import events
from costloom.functions.utc import in_years, utc_year
from costloom.functions.values import finite_or_null
from costloom.operators.quantiles import exact_medians, approx_percentiles
from costloom.operators.splits import SPLIT_COLUMN
from costloom.schema import FEATURES, PATIENT_KEY, LABEL, STRING, make_schema
from costloom.session import create_local_df
from costloom.sources.tables import Tables

# Inclusive upper bounds of the yearly count bins: 0, 1, 2, 3-4, 5-8, 9-16 and an open-ended 17+.
_BIN_EDGES = (0, 1, 2, 4, 8, 16)
# Conventional population stability index (PSI) threshold for flagging drift.
_PSI_DRIFT_THRESHOLD = 0.1


def _unpivot(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and unpivot them into ``column_name`` and ``value``."""
    doubles_df = df.selectExpr(
        *keys, *[f"double({name}) AS {name}" for name in columns]
    )
    return doubles_df.unpivot(list(keys), list(columns), "column_name", "value")


def profile_columns(prepared_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, range, mean, standard deviation and label correlation for numeric columns."""
    values_df = _unpivot(
        prepared_df.withColumn("label", finite_or_null(LABEL)), ["label"], columns
    )
    pairs_df = values_df.withColumn("value", finite_or_null("value")).selectExpr(
        "*",
        "if(label IS NULL, NULL, value) AS x",
        "if(value IS NULL, NULL, label) AS y",
    )
    profiles_df = pairs_df.groupBy("column_name").agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("missing_count"),
        count_if(col("value") == 0).alias("zero_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("stddev_value"),
        when(
            expr("min(x) < max(x) AND min(y) < max(y)"),
            expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"),
        ).alias("label_correlation"),
    )
    column_names_df = create_local_df(
        prepared_df.sparkSession, zip(columns), make_schema(column_name=STRING)
    )
    count_columns = ["row_count", "missing_count", "zero_count"]
    return column_names_df.join(profiles_df, "column_name", "left").fillna(
        0, count_columns
    )


def estimate_feature_percentiles(examples_df: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature and the label."""
    values_df = _unpivot(examples_df, [], [*FEATURES, LABEL])
    percentiles_df = approx_percentiles(
        values_df, ["column_name"], "value", range(1, 100)
    )
    return percentiles_df.withColumnRenamed("value", "quantile_value")


def describe_splits(examples_df: DataFrame) -> DataFrame:
    """Return each split's size and the mean and exact median of its features and label."""
    group_keys = [SPLIT_COLUMN, "column_name"]
    values_df = _unpivot(examples_df, [SPLIT_COLUMN], [*FEATURES, LABEL])
    sizes_df = examples_df.groupBy(SPLIT_COLUMN).agg(
        count("*").alias("example_count"),
        count_distinct(PATIENT_KEY).alias("patient_count"),
    )
    return (
        values_df.groupBy(*group_keys)
        .agg(avg("value").alias("mean_value"))
        .join(exact_medians(values_df, group_keys, "value"), group_keys)
        .join(sizes_df, SPLIT_COLUMN)
        .select(
            *group_keys, "example_count", "patient_count", "mean_value", "median_value"
        )
    )


def compute_yearly_drift(tables: Tables, first_year: int, last_year: int) -> DataFrame:
    """Compute year-over-year drift in each source's event counts per patient.

    ``psi`` is the population stability index over seven count bins, with add-one smoothing so
    that no bin is empty.
    """
    group_keys = ["source", "event_year"]
    patients_df = events.read_patient_ids(tables)
    # Only patients with events are aggregated; the zero bin is the remainder of the population.
    above_columns = [f"above_{edge}" for edge in _BIN_EDGES]
    active_counts_df = (
        events.read_events(tables, "start_at")
        .filter(in_years("start_at", first_year, last_year))
        .groupBy(PATIENT_KEY, "source", utc_year("start_at").alias("event_year"))
        .count()
        .join(patients_df, PATIENT_KEY)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("event_count"),
            *[expr(f"count_if(count > {edge}) AS above_{edge}") for edge in _BIN_EDGES],
        )
    )
    source_years_df = (
        patients_df.agg(count("*").alias("population"))
        .select("population", events.explode_sources())
        .withColumn("event_year", explode(sequence(lit(first_year), lit(last_year))))
    )
    bin_shares_sql = ", ".join(
        f"({above_lower} - {above_upper} + 1) / (population + {len(above_columns) + 1})"
        for above_lower, above_upper in zip(
            ["population", *above_columns], [*above_columns, 0], strict=True
        )
    )
    psi_sql = "reduce(zip_with(shares, earlier, (p, q) -> (p - q) * ln(p / q)), 0D, (a, b) -> a + b)"
    source_window = Window.partitionBy("source").orderBy("event_year")
    return (
        source_years_df.join(active_counts_df, group_keys, "left")
        .fillna(0)
        .withColumn("shares", expr(f"array({bin_shares_sql})"))
        .withColumn("earlier", lag("shares").over(source_window))
        .filter("earlier IS NOT NULL")
        .withColumn("psi", expr(psi_sql))
        .select(
            events.table_name(),
            "event_year",
            try_divide("event_count", "population").alias("mean_count"),
            "psi",
            (col("psi") > _PSI_DRIFT_THRESHOLD).alias("drifted"),
        )
    )
