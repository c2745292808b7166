"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from costloom.operators.skew import size_aware_join
from costloom.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``doc_id`` with its component's minimum id as ``component_id``.

    The minimum id itself gets no row. ``pairs`` is an edge list with two id columns. The number
    of edges never grows, and the number of steps is polylogarithmic in the size of the largest
    component.
    """
    endpoints = [
        greatest(*pairs.columns).alias("high"),
        least(*pairs.columns).alias("low"),
    ]
    edges = materialize(pairs.select(*endpoints).filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = size_aware_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = size_aware_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
