"""Select the top N rows per group.

Spark optimizes a filter on ``row_number`` into a window group limit that runs before the shuffle,
so each task emits at most ``n`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def get_top_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return get_top_n_rows(df, keys, order_by, 1).drop("place")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``recency_cols`` values for each key.

    Ties are broken by the remaining columns in descending order, with nulls lowest and NaN
    highest, so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *recency_cols)]
    return get_first_rows(
        df, keys, [desc(name) for name in (*recency_cols, *tiebreak_cols)]
    )
