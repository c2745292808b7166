"""Feature store operations: publishing, incremental merges and feature lookups."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from costloom.errors import SchemaMismatchError
from costloom.features.events import read_events, read_patients_as_events
from costloom.features.prepare import (
    count_events_for_all_keys,
    build_patient_features,
    read_patient_records,
)
from costloom.functions.utc import to_utc_datetime
from costloom.functions.values import coalesce_zero
from costloom.operators.skew import lookup_join
from costloom.schema import (
    BIGINT,
    FEATURE_TABLE,
    FEATURES,
    PATIENT_KEY,
    LABEL,
    PREPARED_TABLE,
    STRING,
    make_schema,
)
from costloom.session import create_local_df, materialize, union_all
from costloom.sources.keyed import KeyedTable
from costloom.sources.tables import LoadWindowView, Tables
from costloom.sources.warehouse import Warehouse

FEATURE_SCHEMA = make_schema(**{PATIENT_KEY: STRING}, **dict.fromkeys(FEATURES, BIGINT))
FOUND_COLUMN = "features_found"
WATERMARK_PROPERTY = "merged_before"
_MERGE_ACTIONS_SCHEMA = make_schema(**{PATIENT_KEY: STRING}, merge_action=STRING)


class FeatureLookup(NamedTuple):
    """The features to fetch from a table (default: all) and the columns to join to its key."""

    table_name: str
    lookup_key: Sequence[str]
    feature_names: Sequence[str] = ()


def open_feature_table(
    warehouse: Warehouse, table_name: str = FEATURE_TABLE
) -> KeyedTable:
    """Open the keyed table of the five count features, creating it empty if it does not exist."""
    return KeyedTable.create(
        warehouse, table_name, FEATURE_SCHEMA, [PATIENT_KEY], "patient features"
    )


def publish_features(warehouse: Warehouse, feature_table: str = FEATURE_TABLE) -> None:
    """Overwrite the feature table with the counts in the prepared table, one row per patient.

    The prepared table does not record which loads it covers, so the watermark is cleared and the
    next merge recomputes the counts from all loads.
    """
    features_df = (
        warehouse.read(PREPARED_TABLE)
        .select(PATIENT_KEY, *FEATURES)
        .filter(f"{PATIENT_KEY} IS NOT NULL")
    )
    table = open_feature_table(warehouse, feature_table)
    if get_merge_watermark(warehouse, feature_table):
        warehouse.set_properties(feature_table, {WATERMARK_PROPERTY: ""})
    table.overwrite(features_df.distinct())


def get_feature_names(table: KeyedTable) -> list[str]:
    """Return the names of a feature table's non-key columns."""
    return [name for name in table.read().columns if name not in table.keys]


def look_up_features(
    df: DataFrame,
    table: KeyedTable,
    feature_names: Sequence[str] = (),
    lookup_key: str | Sequence[str] = (),
) -> DataFrame:
    """Left join the requested features (default: all) and add a ``features_found`` flag.

    ``lookup_key`` names the join columns in ``df`` if they differ from the table's primary key.
    The row count is preserved. Unmatched keys get null features rather than 0, because the counts
    for those patients are unknown.
    """
    join_keys = (
        [lookup_key] if isinstance(lookup_key, str) else list(lookup_key or table.keys)
    )
    if len(join_keys) != len(table.keys):
        raise SchemaMismatchError(
            f"{join_keys} cannot stand for the key {table.keys} of {table.name}"
        )
    aliased_keys = [
        col(table_key).alias(join_key)
        for table_key, join_key in zip(table.keys, join_keys, strict=True)
    ]
    features_df = table.read().select(
        *aliased_keys, *(feature_names or get_feature_names(table))
    )
    return lookup_join(
        df, features_df.withColumn(FOUND_COLUMN, lit(True)), join_keys
    ).fillna({FOUND_COLUMN: False})


def with_features(
    warehouse: Warehouse, df: DataFrame, lookups: Iterable[FeatureLookup]
) -> DataFrame:
    """Join features from multiple tables onto ``df``; see ``look_up_features``."""
    for table_name, lookup_key, feature_names in lookups:
        table = KeyedTable(warehouse, table_name)
        feature_names = feature_names or get_feature_names(table)
        df = look_up_features(df, table, feature_names, lookup_key).select(
            *df.columns, *feature_names
        )
    return df


def create_training_set(
    sources: Tables, table: KeyedTable, feature_names: Sequence[str] = ()
) -> DataFrame:
    """Return each patient record's ID and label, joined with its stored features."""
    return look_up_features(
        read_patient_records(sources, LABEL), table, feature_names
    ).drop(FOUND_COLUMN)


def measure_staleness(table: KeyedTable, sources: Tables) -> DataFrame:
    """Measure how far each published feature lags behind the current source data.

    ``absent_patients`` counts current patients missing from the table, and ``stale_patients``
    counts those whose published value differs. ``unseen_rows`` is the number of events across both
    groups that the table does not reflect.
    """
    published_df = table.read().select(PATIENT_KEY, array(*FEATURES).alias("published"))
    feature_index = col("feature_no")
    current_value = col("current")
    published_value = col("published")[feature_index]
    return (
        build_patient_features(sources)
        .join(published_df, PATIENT_KEY, "left")
        .select(
            "published", posexplode(array(*FEATURES)).alias("feature_no", "current")
        )
        .groupBy(lit(list(FEATURES))[feature_index].alias("feature"))
        .agg(
            count("*").alias("patient_count"),
            count_if(published_value.isNull()).alias("absent_patients"),
            count_if(published_value != current_value).alias("stale_patients"),
            F.sum(current_value - coalesce_zero(published_value)).alias("unseen_rows"),
        )
    )


def get_merge_watermark(
    warehouse: Warehouse, feature_table: str = FEATURE_TABLE
) -> datetime | None:
    """Return the timestamp before which all loads have been merged, or None if unknown."""
    if not warehouse.exists(feature_table):
        return None
    watermark = warehouse.properties(feature_table).get(WATERMARK_PROPERTY)
    return to_utc_datetime(datetime.fromisoformat(watermark)) if watermark else None


def merge_new_loads(
    warehouse: Warehouse,
    sources: Tables | None = None,
    before: date | None = None,
    feature_table: str = FEATURE_TABLE,
) -> DataFrame:
    """Merge loads completed since the last merge, optionally only those ``before`` a date or time.

    Only new source rows are read. They are added to the running totals of all affected keys,
    including unknown ones, because events may arrive before their patient record. The watermark
    is updated last, so an interrupted merge is safe to retry.

    Returns the patients whose stored row changed, with ``merge_action``: ``inserted`` or
    ``updated``.
    """
    table = open_feature_table(warehouse, feature_table)
    sources = sources or warehouse
    watermark = get_merge_watermark(warehouse, feature_table)
    before = (
        to_utc_datetime(before)
        if before
        else _compute_watermark(LoadWindowView(sources, watermark))
    )
    if before is None or (watermark is not None and before <= watermark):
        return create_local_df(warehouse.spark, [], _MERGE_ACTIONS_SCHEMA)

    updated_totals_df = _update_running_totals(
        warehouse, f"{feature_table}_totals", LoadWindowView(sources, watermark, before)
    )
    patients_df = updated_totals_df.filter("known")
    counts = array(*FEATURES)
    stored_df = table.rows_for(patients_df).select(PATIENT_KEY, counts.alias("stored"))
    merge_action = when(isnull("stored"), "inserted").when(
        col("stored") != counts, "updated"
    )
    classified_df = patients_df.join(stored_df, PATIENT_KEY, "left").select(
        PATIENT_KEY, *FEATURES, merge_action.alias("merge_action")
    )
    changes_df = materialize(classified_df.filter("merge_action IS NOT NULL"))
    table.upsert(changes_df.drop("merge_action"))
    warehouse.set_properties(feature_table, {WATERMARK_PROPERTY: before.isoformat()})
    return changes_df.select(*_MERGE_ACTIONS_SCHEMA.names)


def _compute_watermark(load_window: LoadWindowView) -> datetime | None:
    """Return the latest ``loaded_at`` in the window plus one microsecond, or None if empty."""
    load_times_df = read_events(load_window, "loaded_at").union(
        read_patients_as_events(load_window, "loaded_at")
    )
    [max_loaded_at] = load_times_df.agg(F.max("loaded_at")).toArrow()[0].to_pylist()
    return max_loaded_at and max_loaded_at.astimezone(UTC) + timedelta(microseconds=1)


def _update_running_totals(
    warehouse: Warehouse, table_name: str, load_window: LoadWindowView
) -> DataFrame:
    """Add the window's event counts to the running totals and return the affected rows.

    Each row stores the window start in ``since`` and its baseline counts in ``earlier``. A retry
    starts from the same baseline as the first attempt, which makes the update idempotent.
    """
    state_columns = [*FEATURES, "known"]
    window_start = lit(load_window.since).cast("timestamp")
    zero_counts = struct(
        *[lit(0).cast("bigint").alias(feature) for feature in FEATURES]
    )
    increments_df = count_events_for_all_keys(load_window).withColumns(
        {"since": window_start, "earlier": zero_counts.withField("known", lit(False))}
    )
    totals_table = KeyedTable.create(
        warehouse,
        table_name,
        increments_df.schema,
        [PATIENT_KEY],
        "event counts of every key",
    )
    if load_window.since is None:
        totals_table.overwrite(increments_df)
        return totals_table.read()

    increments_df = materialize(increments_df)
    is_retry = col("since").eqNullSafe(window_start)
    affected_keys_df = increments_df.select(PATIENT_KEY).union(
        totals_table.read().filter(is_retry).select(PATIENT_KEY)
    )
    baseline = (
        when(is_retry, col("earlier"))
        .otherwise(struct(*state_columns))
        .alias("earlier")
    )
    baseline_df = (
        totals_table.rows_for(affected_keys_df)
        .select(PATIENT_KEY, baseline)
        .select("*", "earlier.*")
    )
    aggregated_df = (
        union_all([increments_df, baseline_df])
        .groupBy(PATIENT_KEY)
        .agg(
            *[F.sum(feature).alias(feature) for feature in FEATURES],
            bool_or("known").alias("known"),
            window_start.alias("since"),
            struct(
                *[F.max(f"earlier.{column}").alias(column) for column in state_columns]
            ).alias("earlier"),
        )
    )
    updated_totals_df = materialize(aggregated_df)
    totals_table.upsert(updated_totals_df)
    return updated_totals_df
