"""Point-in-time event counts that prevent future data from leaking into training sets."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_diff,
    expr,
    isnotnull,
    lead,
    lit,
)

from costloom.features import events
from costloom.functions.utc import utc_midnight, utc_date, utc_year
from costloom.functions.values import finite_or_null, coalesce_zero
from costloom.operators.running import running_sum, with_running_aggregates
from costloom.operators.skew import find_hot_keys
from costloom.schema import FEATURES, PATIENT_KEY
from costloom.sources.tables import LoadWindowView, Tables, read_with_declared_schema
from costloom.sources.warehouse import Warehouse

SNAPSHOT_TABLE = "feature_snapshots"


def build_feature_snapshots(tables: Tables, days: Iterable[date]) -> DataFrame:
    """Compute event counts for the patients known on each date, from rows loaded before that date.

    All dates share one scan. Each row is counted under the first snapshot that includes it, and
    the counts are accumulated over a window with at most one row per date and patient.
    """
    days = sorted(set(days))
    as_of_tables = LoadWindowView(tables, before=days[-1])
    events_df = events.read_events(as_of_tables, "loaded_at").filter(
        f"{PATIENT_KEY} IS NOT NULL"
    )
    events_df = events_df.unionByName(
        events.read_patients_as_events(as_of_tables, "loaded_at")
    )
    when_clauses = [
        f"WHEN loaded_at < TIMESTAMP '{day}T00:00:00Z' THEN {i}"
        for i, day in enumerate(days)
    ]
    increments_df = events_df.groupBy(
        PATIENT_KEY, expr(f"CASE {' '.join(when_clauses)} END AS first_day")
    ).agg(*events.feature_count_aggs(), events.is_known())

    patient_window = Window.partitionBy(PATIENT_KEY).orderBy("first_day")
    intervals_df = increments_df.select(
        PATIENT_KEY,
        "first_day",
        lead("first_day", default=len(days)).over(patient_window).alias("next_change"),
        F.max("known").over(patient_window).alias("known"),
        *[F.sum(feature).over(patient_window).alias(feature) for feature in FEATURES],
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    interval_dates_sql = (
        f"slice(array({date_literals}), first_day + 1, next_change - first_day)"
    )
    return intervals_df.filter("known").selectExpr(
        f"explode({interval_dates_sql}) AS snapshot_date", PATIENT_KEY, *FEATURES
    )


def backfill_snapshots(
    warehouse: Warehouse, sources: Tables, days: Iterable[date], rewrite: bool = False
) -> list[date]:
    """Write missing snapshots, or all requested ones with ``rewrite``; return the dates written."""
    partitions_to_skip = set() if rewrite else warehouse.partitions(SNAPSHOT_TABLE)
    days_to_write = [day for day in days if day.isoformat() not in partitions_to_skip]
    if days_to_write:
        snapshots_df = build_feature_snapshots(sources, days_to_write)
        warehouse.replace_partitions(
            SNAPSHOT_TABLE, snapshots_df, "snapshot_date", days_to_write
        )
    return days_to_write


def compute_counts_at_encounters(tables: Tables) -> DataFrame:
    """For each distinct encounter, count the patient's events loaded before it started.

    To avoid a range join, encounters and events are unioned into one timeline per patient and
    counted with running sums. Encounters sort before events loaded at the same timestamp.
    """
    events_df = events.read_events(tables, "loaded_at").filter(
        f"{PATIENT_KEY} IS NOT NULL"
    )
    encounters_df = read_with_declared_schema(
        tables, "encounters", "encounter_id", "patient", "start_at"
    ).dropna()
    event_loads_df = events_df.selectExpr(
        PATIENT_KEY, "loaded_at AS moment", "true AS is_load", "source"
    )
    encounter_starts_df = encounters_df.selectExpr(
        f"patient AS {PATIENT_KEY}",
        "start_at AS moment",
        "false AS is_load",
        "encounter_id",
    )
    timeline_df = event_loads_df.unionByName(
        encounter_starts_df, allowMissingColumns=True
    )
    running_counts_df = with_running_aggregates(
        timeline_df,
        [PATIENT_KEY],
        ["moment", "is_load", "encounter_id"],
        {feature: running_sum(feature) for feature in FEATURES},
        hot=find_hot_keys(timeline_df, [PATIENT_KEY]),
        merge_ties=events.feature_count_aggs(),
    )
    return running_counts_df.filter("NOT is_load").selectExpr(
        "encounter_id", PATIENT_KEY, "moment AS start_at", *FEATURES
    )


def aggregate_yearly_claims(tables: Tables) -> DataFrame:
    """Return the claim count and total billed amount per patient key and year of service."""
    claims_df = read_with_declared_schema(
        tables, "claims", PATIENT_KEY, "start_at", "amount"
    )
    return (
        claims_df.dropna(subset=[PATIENT_KEY, "start_at"])
        .groupBy(PATIENT_KEY, utc_year("start_at").alias("claim_year"))
        .agg(
            F.count("*").alias("year_claims"),
            coalesce_zero(F.sum(finite_or_null("amount"))).alias("year_amount"),
        )
    )


def count_recent_events(
    tables: Tables, cutoff: date, lookback_days: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Return lookback event counts and recency in days per patient and source, as of ``cutoff``."""
    start_at = col("start_at")
    past_events_df = events.read_events(tables, "start_at").filter(
        isnotnull(PATIENT_KEY) & (start_at < utc_midnight(cutoff))
    )
    # Add one row with a null timestamp per patient and source to mark the patient as known.
    patients_df = events.read_patients_as_events(tables).select(
        PATIENT_KEY, events.explode_sources()
    )
    count_aggs = {
        f"count_{num_days}d": count_if(
            start_at >= utc_midnight(cutoff - timedelta(days=num_days))
        )
        for num_days in lookback_days
    }
    return (
        past_events_df.unionByName(patients_df, allowMissingColumns=True)
        .groupBy(PATIENT_KEY, "source")
        .agg(
            *[count.alias(name) for name, count in count_aggs.items()],
            date_diff(lit(cutoff), utc_date(F.max(start_at))).alias("days_since_last"),
            bool_or(start_at.isNull()).alias("known"),
        )
        .filter("known")
        .select(PATIENT_KEY, events.table_name(), *count_aggs, "days_since_last")
    )
