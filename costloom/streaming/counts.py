"""Maintain running per-patient counts for the five event streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costloom.features.events import read_events, feature_count_aggs
from costloom.schema import PATIENT_KEY
from costloom.session import materialize
from costloom.sources.keyed import KeyedTable
from costloom.streaming.landing import Landing

LIVE_COUNTS = "live_event_counts"


def start_counting(landing: Landing) -> StreamingQuery:
    """Start a stream that maintains the five event counts for each patient key.

    Each micro-batch upserts the running totals of the affected keys, so retries are idempotent.
    """
    totals_df = (
        read_events(landing, "loaded_at")
        .filter(f"{PATIENT_KEY} IS NOT NULL")
        .groupBy(PATIENT_KEY)
        .agg(*feature_count_aggs(), F.max("loaded_at").alias("last_loaded_at"))
    )
    table = KeyedTable.create(
        landing.warehouse,
        LIVE_COUNTS,
        totals_df.schema,
        [PATIENT_KEY],
        "event counts of every key",
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(materialize(batch_df))

    return landing.start(LIVE_COUNTS, totals_df, upsert_batch, "update")
