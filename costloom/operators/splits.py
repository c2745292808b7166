"""Deterministic assignment of keys to train, validation and test splits, and to folds.

Unlike ``randomSplit``, which depends on partitioning, these assignments are based only on the key
and the seed, and keep all rows with the same key together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

from costloom.operators.running import with_positions
from costloom.schema import SEED

SPLIT_COLUMN = "split_name"
SPLITS = ("train", "val", "test")

# Upper bounds of the train (first 40%) and validation (next 30%) splits in the 32-bit hash range.
_TRAIN_END = "66666666"
_VAL_END = "b3333333"


def _seeded_hash(key: str, seed: int) -> Column:
    """Hash the key and seed to eight hex digits, reproducible in any system with MD5."""
    return substring(md5(concat(key, lit(f":{seed}"))), 1, 8)


def assign_split(key: str, seed: int = SEED) -> Column:
    """Assign ``train``, ``val`` or ``test`` (about 40/30/30), stable per key as the data grows."""
    key_hash = _seeded_hash(key, seed)
    return (
        when(key_hash < _TRAIN_END, "train")
        .when(key_hash < _VAL_END, "val")
        .otherwise("test")
    )


def assign_fold(key: str, num_folds: int, seed: int = SEED) -> Column:
    """Assign an approximately uniformly distributed fold number from 1 to ``num_folds``."""
    return (conv(_seeded_hash(key, seed), 16, 10).cast("bigint") % num_folds + 1).cast(
        "int"
    )


def assign_exact_splits(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Assign the distinct non-null keys to splits of exactly 40, 30 and 30 percent.

    The holdout is 60% of the keys and the test split is half of the holdout, both rounded up.
    """
    keys_df = (
        df.select(key).dropna().distinct().withColumn("draw", xxhash64(lit(seed), key))
    )
    ranked_df = with_positions(keys_df, [], ["draw", key], lit(1))
    holdout_size = expr("(3 * group_size + 4) div 5")
    position = col("position")
    split_name = when(2 * position < holdout_size, "test").when(
        position < holdout_size, "val"
    )
    return ranked_df.select(key, split_name.otherwise("train").alias(SPLIT_COLUMN))
