"""Poisson bootstrap confidence intervals for the root mean squared error.

When sampling n rows with replacement, each row's count is approximately an independent Poisson(1)
draw, so all resamples can be computed in a single pass without materializing any of them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from costloom.schema import SEED
from costloom.session import materialize

_VALUES_PER_BUCKET = 4_096


def rmse_interval(
    df: DataFrame,
    error_col: str,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with ``example_count``, the exact ``rmse``, ``rmse_low`` and ``rmse_high``.

    Equal squared errors share a single Poisson draw. Distinct values are hashed into small
    buckets, each with its own seeded generator, so the interval does not depend on partitioning.
    """
    squared_error = (col(error_col) * col(error_col)).alias("squared")
    error_counts = materialize(
        df.groupBy(squared_error).agg(count("*").alias("copies"))
    )
    [totals] = error_counts.selectExpr(
        "count(*) AS distinct_errors",
        "coalesce(sum(copies), 0) AS example_count",
        "sqrt(sum(squared * copies) / sum(copies)) AS rmse",
    ).collect()
    n_buckets = max(1, math.ceil(totals.distinct_errors / _VALUES_PER_BUCKET))

    def resample_bucket(bucket_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("squared")
        rng = np.random.default_rng([seed, bucket_key[0].as_py()])
        draws = rng.poisson(table["copies"].to_numpy(), (n_resamples, len(table)))
        return pa.table(
            {
                "resample": np.arange(n_resamples),
                "size": draws.sum(axis=1),
                "squared_sum": (draws * table["squared"].to_numpy()).sum(axis=1),
            }
        )

    resampled = (
        error_counts.withColumn("bucket", pmod(xxhash64("squared"), lit(n_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            resample_bucket, "resample bigint, size bigint, squared_sum double"
        )
        .groupBy("resample")
        .agg(
            sqrt(try_divide(F.sum("squared_sum"), F.sum("size"))).alias(
                "resampled_rmse"
            )
        )
    )
    tail_prob = (1 - confidence) / 2
    return resampled.agg(
        lit(totals.example_count).cast("bigint").alias("example_count"),
        lit(totals.rmse).cast("double").alias("rmse"),
        percentile("resampled_rmse", tail_prob).alias("rmse_low"),
        percentile("resampled_rmse", 1 - tail_prob).alias("rmse_high"),
    )
