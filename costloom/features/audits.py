"""Data quality reports on event rows: unmatched keys, duplicates, late arrivals and key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    date_diff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    last_day,
    lit,
    lower,
    posexplode,
    sha2,
    struct,
    trim,
    trunc,
    unhex,
    when,
    xxhash64,
)

from costloom.features import events
from costloom.functions.utc import utc_date, utc_month
from costloom.schema import CSV_SCHEMAS, EVENT_SOURCES, FEATURES, PATIENT_KEY
from costloom.session import union_all
from costloom.sources.tables import Tables, read_with_declared_schema

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Tracking this many keys bounds the frequency sketch's error at 0.04% of the row count.
_MAX_TRACKED_KEYS = 10_000


def count_rows_by_key(tables: Tables) -> DataFrame:
    """Return the row count and time range per source and key, including null and unknown keys."""
    return (
        events.read_events(tables, "start_at")
        .groupBy("source", PATIENT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("start_at").alias("first_at"),
            F.max("start_at").alias("last_at"),
        )
        .select(events.table_name(), PATIENT_KEY, "row_count", "first_at", "last_at")
    )


def audit_keys(tables: Tables) -> DataFrame:
    """Count each source's rows with null, matched, near-miss and orphan patient keys.

    A near miss matches a patient id only after lowercasing and trimming spaces.
    """
    combined_df = events.read_events(tables).unionByName(
        events.read_patients_as_events(tables)
    )
    key_counts_df = combined_df.groupBy(PATIENT_KEY).agg(
        *events.feature_count_aggs(), events.is_known()
    )
    is_known = col("known")

    def build_match_stats(count: Column) -> Column:
        return struct(
            F.sum(count).alias("total"),
            F.sum(when(is_known, count)).alias("matched"),
            F.sum(when(~is_known, count)).alias("unmatched"),
            count_if(is_known & (count == 0)).alias("idle_patients"),
        )

    normalized_keys_df = key_counts_df.groupBy(
        lower(trim(PATIENT_KEY)).alias("spelling")
    ).agg(
        bool_or(is_known).alias("like_a_patient"),
        array(*[build_match_stats(col(feature)) for feature in FEATURES]).alias(
            "tallies"
        ),
    )
    is_null_key = isnull("spelling")
    is_near_miss = col("like_a_patient")
    unmatched_count = col("tally.unmatched")
    totals = {
        "row_count": F.sum("tally.total"),
        "null_key_rows": F.sum(when(is_null_key, unmatched_count)),
        "matched_rows": F.sum("tally.matched"),
        "near_miss_rows": F.sum(when(is_near_miss, unmatched_count)),
        "orphan_rows": F.sum(when(~is_null_key & ~is_near_miss, unmatched_count)),
        "patients_without_rows": F.sum("tally.idle_patients"),
    }
    audit_df = (
        normalized_keys_df.select("*", posexplode("tallies").alias("source", "tally"))
        .groupBy("source")
        .agg(*[total.alias(name) for name, total in totals.items()])
    )
    sources_df = tables.spark.range(1, numPartitions=1).select(events.explode_sources())
    return (
        sources_df.join(audit_df, "source", "left")
        .fillna(0)
        .select(events.table_name(), *totals)
    )


def audit_duplicate_rows(tables: Tables) -> DataFrame:
    """Find patients whose counts include duplicate rows, ignoring differences in load time.

    Notes can be far longer than the rest of a row, so they are compared by SHA-256 hash.
    """

    def build_dedup_key(column: str) -> Column:
        return unhex(sha2(column, 256)) if column == "note" else col(column)

    distinct_events_df = union_all(
        read_with_declared_schema(
            tables, source.table, *CSV_SCHEMAS[source.table].names
        )
        .filter(f"{source.key} IS NOT NULL")
        .groupBy(*map(build_dedup_key, CSV_SCHEMAS[source.table].names))
        .count()
        .selectExpr(
            f"{source_id} AS source",
            f"{source.key} AS {PATIENT_KEY}",
            "count AS copies",
        )
        for source_id, source in enumerate(EVENT_SOURCES)
    )
    patients_df = events.read_patients_as_events(tables).select(
        PATIENT_KEY, events.explode_sources()
    )
    return (
        distinct_events_df.unionByName(patients_df, allowMissingColumns=True)
        .groupBy("source", PATIENT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("copies").alias("event_count"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            bool_or(isnull("copies")).alias("known"),
        )
        .filter("known AND surplus_rows > 0")
        .select(
            events.table_name(), PATIENT_KEY, "row_count", "event_count", "surplus_rows"
        )
    )


def audit_late_arrivals(tables: Tables) -> DataFrame:
    """Report load lag and the rows loaded after month end, per source and month of service."""
    start_date = utc_date("start_at")
    load_date = utc_date("loaded_at")
    group_keys = ["source", "event_month"]
    events_df = (
        events.read_events(tables, "start_at", "loaded_at")
        .filter("start_at IS NOT NULL")
        .select(
            "source",
            PATIENT_KEY,
            trunc(start_date, "month").alias("event_month"),
            date_diff(load_date, start_date).alias("lag_days"),
            (load_date > last_day(start_date)).alias("late"),
        )
    )
    # Lags are whole days, so the exact percentile can be computed from a small histogram.
    histogram_df = events_df.groupBy(*group_keys, "lag_days").agg(
        F.count("*").alias("row_count"), count_if("late").alias("late_rows")
    )
    month_window = Window.partitionBy(*group_keys)
    cumulative_count = F.sum("row_count").over(month_window.orderBy("lag_days"))
    lag_stats_df = (
        histogram_df.withColumn(
            "covers",
            100 * cumulative_count >= 95 * F.sum("row_count").over(month_window),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            F.min(when(col("covers"), col("lag_days"))).alias("p95_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )
    late_patients_df = (
        events_df.filter("late")
        .groupBy(*group_keys)
        .agg(count_distinct(PATIENT_KEY).alias("late_patients"))
    )
    return (
        lag_stats_df.join(late_patients_df, group_keys, "left")
        .fillna({"late_patients": 0})
        .select(
            events.table_name(),
            "event_month",
            "row_count",
            "late_rows",
            "late_patients",
            "p95_lag_days",
            "max_lag_days",
        )
    )


def estimate_active_patients(tables: Tables) -> DataFrame:
    """Estimate distinct keys per month and source, merging HLL sketches for the ``all`` rollup."""
    sketches_df = (
        events.read_events(tables, "start_at")
        .filter(f"{PATIENT_KEY} IS NOT NULL AND start_at IS NOT NULL")
        .groupBy("source", utc_month("start_at").alias("event_month"))
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(PATIENT_KEY), _DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    return (
        sketches_df.withColumn(
            "table_name", explode(array(events.table_name(), lit("all")))
        )
        .groupBy("table_name", "event_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"),
        )
    )


def find_hot_keys(tables: Tables, min_fraction: float = 0.003) -> DataFrame:
    """Find keys estimated to exceed ``min_fraction`` of a source's rows, without shuffling by key."""
    top_k = int(2 / min_fraction)
    sketch_sql = (
        f"approx_top_k({PATIENT_KEY}, {top_k}, {max(_MAX_TRACKED_KEYS, 10 * top_k)})"
    )
    return (
        events.read_events(tables)
        .filter(f"{PATIENT_KEY} IS NOT NULL")
        .groupBy("source")
        .agg(F.count("*").alias("source_rows"), expr(f"{sketch_sql} AS frequent"))
        .select(
            events.table_name(),
            inline("frequent").alias(PATIENT_KEY, "row_estimate"),
            "source_rows",
        )
        .filter(col("row_estimate") > min_fraction * col("source_rows"))
    )
