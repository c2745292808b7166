"""Merge micro-batches into small aggregate tables with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from costloom.session import union_all
from costloom.sources.warehouse import Warehouse
from costloom.streaming.landing import BATCH_ID_COLUMN


def merge_batch_aggregates(
    warehouse: Warehouse,
    table_name: str,
    key_column: str,
    batch_df: DataFrame,
    agg_exprs: Sequence[Column],
    batch_id: int,
) -> None:
    """Merge ``batch_df`` (one row per key) into the stored aggregates using ``agg_exprs``.

    Each stored row records the ID of the last batch merged, so retrying that batch is idempotent.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key_column).agg(
            *agg_exprs, F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )

    incoming_df = batch_df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
    warehouse.create(table_name, aggregate_by_key(incoming_df).schema)
    existing_df = warehouse.read(table_name)
    new_rows_df = incoming_df.join(
        existing_df, [key_column, BATCH_ID_COLUMN], "left_anti"
    )
    warehouse.replace(
        table_name, aggregate_by_key(union_all([new_rows_df, existing_df]))
    )
