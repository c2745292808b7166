"""Exact top-k inner product search, implemented as a Voronoi join (Lu et al., 2012).

Candidates are mapped onto a unit sphere by adding a coordinate, and queries are normalized onto
its equator. A higher inner product then means a shorter distance, so the triangle inequality
applies. Both sides are partitioned into cells by nearest pivot. Per-cell statistics bound the
distance from a cell's queries to their neighbours, and a candidate is replicated only to the
query groups whose bound it may satisfy. Scores are always computed from the original vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from costloom.functions.values import is_finite
from costloom.llm.arrays import lengths_to_parent_indices, concat_ranges, slice_by_size
from costloom.llm.corpus import deduplicate_by_key
from costloom.operators.ranking import get_top_n_rows
from costloom.session import materialize

# The size of all collected or broadcast data is at most quadratic in this limit.
_MAX_PIVOTS = 512
_SAMPLE_PER_PIVOT = 16
_PIVOT_STEPS = 5
_ROWS_PER_PRODUCT = 256
# Distances on the unit sphere are accurate to about 1e-8; this gives the bounds a safe margin.
_DISTANCE_TOLERANCE = 1e-6
_TILE_KEYS = ["group", "split", "block"]


class CellStats(NamedTuple):
    """Vector count and maximum distance from the pivot for each Voronoi cell."""

    size: np.ndarray
    radius: np.ndarray


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_queries: int = 512,
    tile_candidates: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, with ties broken by the smaller id. If both embeddings are integer
    arrays, scores are exact longs that saturate on overflow; otherwise they are doubles. With
    ``exclude_self``, a query skips the candidate with the same id. Each tile compares about
    ``tile_queries`` queries with about ``tile_candidates`` candidates, regardless of cell skew.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Duplicate
    ids keep the greatest vector. Shorter vectors are zero-padded. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_integral = all(
        "int" in df.select("embedding").dtypes[0][1] for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    schema = f"query_id long, vec_id long, score {element_type}"
    queries, candidates = _prepare_vectors(queries, element_type), _prepare_vectors(
        candidates, element_type
    )

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(query_tile, candidate_tile, k, exclude_self)

    if queries.isEmpty() or candidates.isEmpty():
        local_top_k = queries.sparkSession.createDataFrame([], schema)
    else:
        tiles = build_voronoi_tiles(
            queries, candidates, k + exclude_self, tile_queries, tile_candidates
        )
        grouped_queries, grouped_candidates = (df.groupBy(*_TILE_KEYS) for df in tiles)
        local_top_k = grouped_queries.cogroup(grouped_candidates).applyInArrow(
            search_tile, schema
        )
    ranked = get_top_n_rows(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def build_voronoi_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_queries: int,
    tile_candidates: int,
) -> tuple[DataFrame, DataFrame]:
    """Tile both inputs so a query shares exactly one tile with each of its top ``k`` candidates."""
    spark = queries.sparkSession
    pivots, max_norm = _choose_pivots(candidates)
    broadcast_pivots = spark.sparkContext.broadcast(pivots)
    queries = materialize(_with_cells(queries, broadcast_pivots, None))
    candidates = materialize(_with_cells(candidates, broadcast_pivots, max_norm))
    query_stats = _compute_cell_stats(queries, len(pivots))
    candidate_stats = _compute_cell_stats(candidates, len(pivots))
    nearest_to_pivot = get_top_n_rows(
        candidates.select("cell", "distance"), ["cell"], ["distance"], k
    ).toArrow()
    pivot_distances = _pairwise_distances(pivots, pivots)
    lower_bounds = _compute_distance_lower_bounds(
        pivot_distances, query_stats.radius, nearest_to_pivot, k
    )

    query_routes, candidate_routes = [], []
    for group, cells in enumerate(
        _groups(pivot_distances, query_stats.size, tile_queries)
    ):
        group_bounds = lower_bounds[cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (candidate_stats.size > 0) & (candidate_stats.radius >= group_bounds)
        )
        tile_layout = {
            "group": group,
            "n_splits": math.ceil(query_stats.size[cells].sum() / tile_queries),
            "n_blocks": math.ceil(
                candidate_stats.size[candidate_cells].sum() / tile_candidates
            ),
        }
        query_routes += [{"cell": cell, **tile_layout} for cell in cells]
        candidate_routes += [
            {"cell": cell, "floor": group_bounds[cell], **tile_layout}
            for cell in candidate_cells
        ]

    def join_routes(df: DataFrame, routes: list[dict]) -> DataFrame:
        return df.join(
            broadcast(spark.createDataFrame(pa.Table.from_pylist(routes))), "cell"
        )

    def hash_to_bucket(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    routed_candidates = join_routes(candidates, candidate_routes).filter(
        "distance >= floor"
    )
    tiles = (
        join_routes(queries, query_routes)
        .withColumn("split", hash_to_bucket("n_splits"))
        .withColumn("block", explode_buckets("n_blocks")),
        routed_candidates.withColumn("block", hash_to_bucket("n_blocks")).withColumn(
            "split", explode_buckets("n_splits")
        ),
    )
    return tuple(df.select(*_TILE_KEYS, "vec_id", "embedding") for df in tiles)


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
    )
    is_valid = forall(
        "embedding", lambda component: is_finite(component.cast("double"))
    )
    return deduplicate_by_key(typed_df.filter(is_valid), "vec_id", "embedding")


def _choose_pivots(candidates: DataFrame) -> tuple[np.ndarray, float]:
    """Return k-means centroids of a bounded sample on the sphere and the largest candidate norm."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda total, value: total + F.pow(value, 2)
    )
    [(count, dimension, max_norm)] = candidates.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(sqrt(squared_norm))
    ).collect()
    n_pivots = min(math.isqrt(count), _MAX_PIVOTS)
    sample = candidates.orderBy(xxhash64("vec_id")).limit(n_pivots * _SAMPLE_PER_PIVOT)
    points = _project_to_sphere(
        _to_matrix(sample.toArrow()["embedding"], dimension), max_norm
    )
    pivots = points[:n_pivots].copy()
    for _ in range(_PIVOT_STEPS):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        for cell in np.unique(nearest):
            pivots[cell] = points[nearest == cell].mean(axis=0)
    return pivots, max_norm


def _with_cells(
    vectors: DataFrame, pivots: Broadcast, max_norm: float | None
) -> DataFrame:
    """Add each vector's nearest pivot as ``cell``, along with its ``distance`` to that pivot."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _project_to_sphere(
                _to_matrix(batch["embedding"], pivots.value.shape[1] - 1), max_norm
            )
            distances = _pairwise_distances(points, pivots.value)
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    return vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, cell long, distance double"
    )


def _compute_cell_stats(vectors: DataFrame, n_cells: int) -> CellStats:
    stats = CellStats(np.zeros(n_cells, np.int64), np.zeros(n_cells))
    for cell, size, radius in (
        vectors.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.size[cell], stats.radius[cell] = size, radius
    return stats


def _compute_distance_lower_bounds(
    pivot_distances: np.ndarray,
    query_radii: np.ndarray,
    nearest_to_pivot: pa.Table,
    k: int,
) -> np.ndarray:
    """Return a lower bound on a neighbour's distance to its pivot per query/candidate cell pair."""
    if nearest_to_pivot.num_rows < k:
        return np.zeros_like(pivot_distances)
    cells = nearest_to_pivot["cell"].to_numpy()
    distances = nearest_to_pivot["distance"].to_numpy()
    kth_distances = np.array(
        [np.partition(row[cells] + distances, k - 1)[k - 1] for row in pivot_distances]
    )
    search_radii = query_radii + kth_distances
    return pivot_distances - (query_radii + search_radii)[:, None] - _DISTANCE_TOLERANCE


def _groups(
    pivot_distances: np.ndarray, cell_sizes: np.ndarray, target_size: int
) -> Iterator[list[int]]:
    """Greedily group nearby non-empty query cells into groups of about ``target_size`` queries."""
    remaining = np.flatnonzero(cell_sizes)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(cell_sizes[remaining]), target_size, "right"), 1
        )
        yield remaining[:n_cells].tolist()
        remaining = remaining[n_cells:]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)), values.dtype)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :dimension]


def _project_to_sphere(vectors: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Map candidates onto the unit sphere, or queries onto its equator if ``max_norm`` is None."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.maximum(norms if max_norm is None else max_norm, np.finfo(float).tiny)
    extra_coordinate = np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0)) * (
        max_norm is not None
    )
    return np.nan_to_num(np.hstack([vectors / scale, extra_coordinate]))


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using doubles for integer inputs only when exact."""
    rows = left.astype(np.float64)
    columns = right.T.astype(np.float64)
    bound = np.abs(rows).sum(axis=1).max() * np.abs(columns).max(initial=0)
    if left.dtype.kind == "f" or bound < 2**52:
        return (rows @ columns).astype(left.dtype)
    return (
        (left.astype(object) @ right.T.astype(object))
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )


def _top_k_in_tile(
    query_tile: pa.Table, candidate_tile: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    element_type = query_tile.schema.field("embedding").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": element_type}
    )
    if not query_tile.num_rows or not candidate_tile.num_rows:
        return schema.empty_table()
    candidate_tile = candidate_tile.sort_by("vec_id")
    dimension = pc.max(pc.list_value_length(candidate_tile["embedding"])).as_py()
    queries, candidates = (
        _to_matrix(tile["embedding"], dimension)
        for tile in (query_tile, candidate_tile)
    )
    query_ids = query_tile["vec_id"].to_numpy()
    vec_ids = candidate_tile["vec_id"].to_numpy()
    effective_k = min(k + exclude_self, len(vec_ids))
    results = []
    for rows in slice_by_size(np.ones(len(queries), np.int64), _ROWS_PER_PRODUCT):
        scores = _inner_products(queries[rows], candidates)
        kth_score = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        # Candidates are sorted by id, so keeping the first ties selects the smallest ids.
        is_tied &= is_tied.cumsum(axis=1) <= effective_k - is_above.sum(
            axis=1, keepdims=True
        )
        row, column = np.nonzero(is_above | is_tied)
        columns = [query_ids[rows][row], vec_ids[column], scores[row, column]]
        results.append(pa.table(columns, schema=schema))
    neighbours = pa.concat_tables(results)
    return (
        neighbours.filter(pc.not_equal(neighbours["query_id"], neighbours["vec_id"]))
        if exclude_self
        else neighbours
    )
