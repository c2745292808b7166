"""Claims streams: CSV ingestion, monthly counts and buffering of early-arriving claims."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from costloom.functions.utc import utc_month
from costloom.functions.values import coalesce_zero
from costloom.ingest.declared import validate_lines, quarantine_table_name
from costloom.operators.sizing import fits_broadcast
from costloom.operators.skew import lookup_join, size_aware_join
from costloom.schema import (
    BIGINT,
    PATIENT_KEY,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    make_schema,
)
from costloom.session import run_concurrently, materialize, staged
from costloom.sources.csv_files import CsvFiles
from costloom.sources.keyed import KeyedTable, read_current_rows
from costloom.sources.warehouse import Warehouse
from costloom.streaming.landing import BATCH_ID_COLUMN, Landing
from costloom.streaming.totals import merge_batch_aggregates

LOADED_CLAIMS = "loaded_claims"
MONTHLY_CLAIMS = "monthly_claims"
RELEASED_CLAIMS = "released_claims"
HELD_CLAIMS = "held_claims"
ARRIVED_PATIENTS = "arrived_patients"

_BATCHES_PER_CLEARING = 50
_CLAIM_KEYS = ["claim_id", "start_at"]


def start_csv_load(landing: Landing) -> StreamingQuery:
    """Start a stream that appends valid claims CSV lines to a table and quarantines the rest."""
    sink = partial(load_csv_batch, landing.warehouse)
    return landing.start(LOADED_CLAIMS, landing.csv_lines("claims"), sink)


def load_csv_batch(warehouse: Warehouse, text: DataFrame, batch_id: int) -> None:
    """Validate whole files against their headers and load them with their path's delivery ID."""
    delivery_id = regexp_extract("file", r"/delivery_id=(-?[0-9]+)/", 1).try_cast(
        "bigint"
    )

    def write_batch(table_name: str, df: DataFrame) -> None:
        warehouse.write_partition(
            table_name,
            df.withColumn("delivery_id", delivery_id),
            BATCH_ID_COLUMN,
            batch_id,
        )

    with CsvFiles.from_text(text) as files:
        validated = validate_lines(files, "claims")
        run_concurrently(
            warehouse.spark,
            [
                partial(write_batch, LOADED_CLAIMS, validated.accepted("claims")),
                partial(
                    write_batch,
                    quarantine_table_name(LOADED_CLAIMS),
                    validated.rejected(),
                ),
            ],
        )


def loaded_deliveries(warehouse: Warehouse) -> DataFrame:
    """Summarize the rows loaded and quarantined by the CSV stream for each delivery."""
    accepted_df = warehouse.read(LOADED_CLAIMS).select(
        "delivery_id", PATIENT_KEY, "amount"
    )
    rejected_df = warehouse.read(quarantine_table_name(LOADED_CLAIMS)).select(
        "delivery_id", "reason"
    )
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("delivery_id")
        .agg(
            count_if(isnull("reason")).alias("accepted_rows"),
            count("reason").alias("rejected_rows"),
            count_distinct(PATIENT_KEY).alias("patient_count"),
            coalesce_zero(F.sum("amount")).alias("amount_total"),
        )
    )


def start_monthly_counts(landing: Landing) -> StreamingQuery:
    """Start a stream that counts distinct claims and duplicates per service month.

    ``dropDuplicates`` would shuffle all duplicates of a claim to one task. Aggregating combines
    them map-side instead, and the sink receives each claim's running count with the batch's rows.
    """
    claims_df = landing.read("claims").select(*_CLAIM_KEYS).dropna()
    running_counts_df = claims_df.groupBy(*_CLAIM_KEYS).agg(
        count("*").alias("rows_so_far")
    )
    combined_df = running_counts_df.unionByName(claims_df, allowMissingColumns=True)
    sink = partial(count_monthly_batch, landing.warehouse)
    return landing.start(MONTHLY_CLAIMS, combined_df, sink, "update")


def count_monthly_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Update the monthly counts. A claim is new if its batch count equals its running count."""
    claim_counts_df = batch.groupBy(*_CLAIM_KEYS).agg(
        count_if(isnull("rows_so_far")).alias("arrived"),
        F.max("rows_so_far").alias("rows_so_far"),
    )
    new_claim_count = count_if(col("arrived") == col("rows_so_far"))
    monthly_df = claim_counts_df.groupBy(
        utc_month("start_at").alias("event_month")
    ).agg(
        new_claim_count.alias("claim_count"),
        (F.sum("arrived") - new_claim_count).alias("copy_count"),
    )
    merge_aggs = [
        F.sum(column).alias(column) for column in ("claim_count", "copy_count")
    ]
    merge_batch_aggregates(
        warehouse, MONTHLY_CLAIMS, "event_month", monthly_df, merge_aggs, batch_id
    )


def start_holding(landing: Landing) -> StreamingQuery:
    """Start a stream that buffers each claim until its patient arrives, then releases it once.

    A stream-stream join without a watermark would keep every claim in state indefinitely, with
    all of a patient's claims in one task. This buffers only unmatched claims, in a queryable table.
    """
    claims_df = landing.read("claims").withColumn("is_claim", lit(True))
    patients_df = landing.read("patients").selectExpr(
        f"id AS {PATIENT_KEY}", "loaded_at", "false is_claim"
    )
    arrivals = claims_df.unionByName(patients_df, allowMissingColumns=True).filter(
        f"{PATIENT_KEY} IS NOT NULL"
    )
    return landing.start(
        RELEASED_CLAIMS, arrivals, partial(release_batch, landing.warehouse)
    )


def release_batch(warehouse: Warehouse, arrivals: DataFrame, batch_id: int) -> None:
    """Record incoming patients, release the claims of known patients and hold the rest.

    Held claims are appended to a table and looked up only when their patient first arrives.
    Claims released by earlier batches are periodically purged from that table.
    """
    is_patient_record = ~col("is_claim")
    keys_df = materialize(
        arrivals.groupBy(PATIENT_KEY).agg(
            bool_or(is_patient_record).alias("has_record"),
            F.min(when(is_patient_record, col("loaded_at"))).alias("loaded_at"),
        )
    )
    patients_df = _record_arrived_patients(
        warehouse, keys_df.filter("has_record"), batch_id
    )
    columns = TABLE_SCHEMAS["claims"].names
    unknown = keys_df.filter("NOT has_record").join(
        patients_df, PATIENT_KEY, "left_anti"
    )
    with _flag_pending_claims(arrivals.filter("is_claim"), unknown) as flagged_df:
        pending_df = flagged_df.filter("waits").select(*columns)
        warehouse.write_partition(HELD_CLAIMS, pending_df, BATCH_ID_COLUMN, batch_id)
        held_df = warehouse.read(HELD_CLAIMS)
        new_patients_df = patients_df.filter(col("arrived_in") == batch_id).select(
            PATIENT_KEY
        )
        matched_df = size_aware_join(
            held_df, new_patients_df, [PATIENT_KEY], "left_semi"
        )
        released_df = (
            flagged_df.filter("waits IS NULL")
            .select(*columns)
            .union(matched_df.select(*columns))
        )
        warehouse.write_partition(
            RELEASED_CLAIMS, released_df, BATCH_ID_COLUMN, batch_id
        )
    if (batch_id + 1) % _BATCHES_PER_CLEARING == 0:
        prior_patients_df = patients_df.filter(col("arrived_in") < batch_id).select(
            PATIENT_KEY
        )
        retained_df = lookup_join(
            held_df, prior_patients_df, [PATIENT_KEY], "left_anti"
        ).select(*held_df.columns)
        warehouse.replace_divided(HELD_CLAIMS, retained_df, BATCH_ID_COLUMN)


@contextmanager
def _flag_pending_claims(claims: DataFrame, unknown: DataFrame) -> Iterator[DataFrame]:
    """Yield the claims with ``waits`` set for ``unknown`` keys, for use within the block.

    These keys are usually few enough to broadcast. Otherwise the join result is staged so the
    claims are shuffled only once.
    """
    with staged(
        unknown.select(PATIENT_KEY, lit(True).alias("waits"))
    ) as pending_keys_df:
        if fits_broadcast(pending_keys_df):
            yield claims.join(broadcast(pending_keys_df), PATIENT_KEY, "left")
        else:
            with staged(
                lookup_join(claims, pending_keys_df, [PATIENT_KEY])
            ) as flagged_df:
                yield flagged_df


def _record_arrived_patients(
    warehouse: Warehouse, patients_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a batch's patients (one row per patient) and return all patients seen so far."""
    schema = make_schema(patientid=STRING, first_loaded_at=TIMESTAMP, arrived_in=BIGINT)
    table = KeyedTable.create(
        warehouse, ARRIVED_PATIENTS, schema, [PATIENT_KEY], "first patient loads"
    )
    first_loads_df = (
        patients_df.join(
            table.rows_for(table.key_set(patients_df)), PATIENT_KEY, "left"
        )
        .filter("first_loaded_at IS NULL OR loaded_at < first_loaded_at")
        .selectExpr(PATIENT_KEY, "loaded_at", f"coalesce(arrived_in, {batch_id})")
    )
    changes_df = materialize(first_loads_df.toDF(*schema.names))
    table.upsert(changes_df, table.key_set(changes_df))
    return table.read()


def get_pending_claims(warehouse: Warehouse) -> DataFrame:
    """Return the held claims whose patient record has not arrived yet."""
    patients_df = read_current_rows(warehouse, ARRIVED_PATIENTS).select(PATIENT_KEY)
    return lookup_join(
        warehouse.read(HELD_CLAIMS), patients_df, [PATIENT_KEY], "left_anti"
    )


def summarize_holds_by_patient(warehouse: Warehouse) -> DataFrame:
    """Count released, held and early claims per patient.

    Early claims are released claims that were loaded before the patient's first record.
    """
    released_df = lookup_join(
        warehouse.read(RELEASED_CLAIMS).select(PATIENT_KEY, "loaded_at"),
        read_current_rows(warehouse, ARRIVED_PATIENTS),
        [PATIENT_KEY],
    ).selectExpr(PATIENT_KEY, "loaded_at < first_loaded_at AS early")
    held_df = get_pending_claims(warehouse).select(PATIENT_KEY)
    return (
        released_df.unionByName(held_df, allowMissingColumns=True)
        .groupBy(PATIENT_KEY)
        .agg(
            count("early").alias("released_rows"),
            count_if(isnull("early")).alias("held_rows"),
            count_if("early").alias("early_rows"),
        )
    )
