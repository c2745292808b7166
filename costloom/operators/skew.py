"""Joins that handle skewed keys.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
Here one side is nearly always an aggregate, so hot keys are detected first and salted explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from costloom.operators.sizing import fits_broadcast
from costloom.session import materialize

HOT_KEY_ROWS_SETTING = "spark.costloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

# Any key beyond this cap holds less than 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1_000
_NUM_SALTS = 1_024
# Expected samples for a key at the threshold, enough to estimate its size within a few percent.
_SAMPLES_PER_HOT_KEY = 1_000


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*[col(key).cast("string") for key in keys])


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. They affect the query plan, never the result.

    ``hot_rows`` and ``other_rows`` are estimated row counts for the hot keys and all other keys.
    """

    hashes: tuple[int, ...]
    hot_rows: float = 0
    other_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a non-null boolean column indicating whether the row has a hot key."""
        return _key_hash(keys).isin(*self.hashes) if self else lit(False)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling, reading only key columns and shuffling only sampled hashes."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = _SAMPLES_PER_HOT_KEY / max(threshold, _SAMPLES_PER_HOT_KEY)
    sample_df = df.sample(fraction, seed=0).select(_key_hash(keys).alias("key_hash"))
    # Hashes are never null, so a null identifies the rollup's grand total.
    counts_df = sample_df.rollup("key_hash").count()
    candidates_df = counts_df.filter(
        (col("count") > fraction * threshold) | isnull("key_hash")
    )
    counts = dict(candidates_df.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1))
    total_count = counts.pop(None, 0)
    hot_count = sum(counts.values())
    return HotKeys(
        tuple(counts), hot_count / fraction, (total_count - hot_count) / fraction
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a many-to-one left, inner, semi or anti join, salting any hot keys.

    A hot key's rows are distributed across salts, and its single lookup row is replicated for
    each salt. The salt is a hash of the row and its input partition ID, so it spreads even
    duplicate rows and stays the same when a task is retried.

    Detecting hot keys scans ``df``. If it is expensive to compute, pass the hot keys of its
    upstream table as ``hot``.
    """
    hot = find_hot_keys(df, join_keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = when(hot.contain(join_keys), _NUM_SALTS).otherwise(1)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), "*"), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise ``lookup_join``."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return lookup_join(df, lookup_df, join_keys, how)
