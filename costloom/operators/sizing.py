"""Query plan decisions based on the size of the data at runtime."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, struct, to_json

from costloom.functions.values import coalesce_zero

BROADCAST_BYTES_SETTING = "spark.costloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20


def byte_size(*columns: str) -> Column:
    """Return an aggregate of the columns' size as JSON, which tends to overestimate."""
    return coalesce_zero(F.sum(octet_length(to_json(struct(*columns)))))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum ``byte_size`` allowed for a broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Compute the DataFrame's size and return whether it is within ``broadcast_limit``."""
    [(size_bytes,)] = df.agg(byte_size("*")).collect()
    return size_bytes <= broadcast_limit(df.sparkSession)


def ensure_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance a scan that may not use all cores, ahead of expensive per-row work.

    A scan with more partitions than cores is returned as is, so large tables are never shuffled.
    The check reads no columns and stops at the first row in a partition beyond the core count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    excess_df = df.select(spark_partition_id().alias("split")).filter(
        col("split") >= num_cores
    )
    return df.hint("rebalance", *columns) if excess_df.isEmpty() else df
