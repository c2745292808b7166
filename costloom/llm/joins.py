"""Broadcast and salting helpers that adapt joins and aggregations to the measured data size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, pmod, xxhash64

from costloom.operators.sizing import fits_broadcast
from costloom.operators.skew import size_aware_join
from costloom.session import materialize


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join with no hot keys, adding a broadcast hint if it fits."""
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def compute_salt_counts(
    df: DataFrame, keys: Sequence[str], weight: Column, target_weight: int
) -> DataFrame:
    """Return the salt buckets (``n_parts``) each key needs to average at most ``target_weight``."""
    return df.groupBy(*keys).agg(ceil(F.sum(weight) / target_weight).alias("n_parts"))


def salt_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    target_weight: int,
    hash_cols: Sequence[str],
) -> DataFrame:
    """Salt skewed keys by hashing ``hash_cols``, adding ``part`` (the salt) and ``n_parts``."""
    skewed_keys = compute_salt_counts(df, keys, weight, target_weight).filter(
        "n_parts > 1"
    )
    with_salt_counts = size_aware_join(df, skewed_keys, keys, "left").fillna(
        1, ["n_parts"]
    )
    return with_salt_counts.withColumn("part", pmod(xxhash64(*hash_cols), "n_parts"))
