"""Exact medians and approximate percentiles that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, percentile_approx, posexplode

from costloom.operators.running import with_positions

# The relative rank error of an approximate percentile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median_value`` for a small number of groups.

    Groups with an even count use the average of the two middle values.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked = with_positions(value_counts, keys, [value_col], col("count"))
    median_rows = ranked.filter(
        "position <= group_size div 2 AND position + count > (group_size - 1) div 2"
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias("median_value"))


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one percentile estimate per group and ``percent``, with an exact ``example_count``."""
    quantiles = [percent / 100 for percent in percentiles]
    aggregated = df.groupBy(*keys).agg(
        count(value_col).alias("example_count"),
        percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias("estimates"),
    )
    exploded = aggregated.select("*", posexplode("estimates").alias("index", value_col))
    percent = lit(list(percentiles))[col("index")]
    return exploded.select(*keys, percent.alias("percent"), "example_count", value_col)
