"""Top-k joins by inner product between a table of queries and a table of points.

Both tables have a `vector` column of finite, equal-length vectors, as lists or packed. Spark pairs queries with
points; NumPy scores one bounded block at a time and emits only the pairs that can still reach the top k.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelens.functions.batches import iter_slices, configure_arrow_batch_size
from lakelens.functions.vectors import BLOCK_ROWS, l2_normalize, to_matrix
from lakelens.operators.clustering import (
    choose_cell_count,
    fit_centroids,
    nearest_centroids,
)
from lakelens.operators.joins import TILE_COLUMNS, assign_join_tiles
from lakelens.operators.ranking import top_per_group
from lakelens.sources.storage import materialize, materialize_with_count

MAX_BROADCAST_QUERIES = 2048
INITIAL_PROBES = 4
# The search has converged once doubling the number of probed cells replaces at most this fraction of the results.
MAX_REPLACED_FRACTION = 0.03


@dataclass(frozen=True)
class NeighbourSpec:
    """Settings for finding the top `k` points per query, with ties broken by ascending `point_id`.

    `filters` maps an array column of the queries to a column of the points, whose value must be in that
    array unless the array is empty. Results contain both tables' remaining columns, plus `score` and `rank`.
    """

    query_id: str
    point_id: str
    k: int
    filters: Mapping[str, str] = field(default_factory=dict)


def find_exact_neighbours(
    queries: DataFrame,
    points: DataFrame,
    spec: NeighbourSpec,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the exact top-k points for each query.

    Up to `max_broadcast` queries are broadcast, so the points are scanned once and never shuffled. Larger
    query sets are joined to the points in tiles.
    """
    configure_arrow_batch_size(points.sparkSession)
    collected_queries = queries.limit(max_broadcast + 1).toArrow()
    if collected_queries.num_rows > max_broadcast:
        single_cell = lit(0).alias("cell")
        return find_neighbours_in_cells(
            queries.select("*", single_cell), points.select("*", single_cell), spec
        )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(collected_queries)
    schema = _pair_schema(queries, points, spec)
    pairs = points.mapInArrow(
        lambda batches: _generate_candidates(
            broadcast_queries.value, batches, spec, schema
        ),
        schema,
    )
    return rank_top_k_pairs(pairs, spec)


def find_neighbours_in_cells(
    queries: DataFrame,
    points: DataFrame,
    spec: NeighbourSpec,
    tile_size: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top-k points within its probed cells. `queries` has one row per query and `cell`."""
    schema = _pair_schema(queries, points, spec)

    def score_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        pairs = _generate_candidates(
            tile_queries, tile_points.to_batches(), spec, schema
        )
        return pa.Table.from_batches(pairs, to_arrow_schema(schema))

    queries, points = assign_join_tiles(
        queries, points, "cell", spec.query_id, spec.point_id, tile_size
    )
    # `toDF` assigns new column IDs, avoiding ambiguous references when both sides come from the same DataFrame.
    tiles = (
        queries.toDF(*queries.columns)
        .groupBy("cell", *TILE_COLUMNS)
        .cogroup(points.groupBy("cell", *TILE_COLUMNS))
    )
    return rank_top_k_pairs(tiles.applyInArrow(score_tile, schema), spec)


def find_approximate_neighbours(
    queries: DataFrame, points: DataFrame, spec: NeighbourSpec
) -> DataFrame:
    """Return the approximate top-k points for each query. Intended for two large, materialized tables.

    Points are assigned to k-means cells fitted on all points, and each query probes its nearest cells. The probe
    count doubles until the results converge, so it adapts to the difficulty of the data rather than its size.
    """
    spark = points.sparkSession
    n_points = points.count()
    centroids = fit_centroids(points, n_points, choose_cell_count(n_points))
    if centroids is None:
        return find_exact_neighbours(queries, points, spec)
    indexed_points = materialize(
        points.withColumn("cell", nearest_centroids(spark, centroids, 1)[0])
    )

    def probe_cells(offset: int, n_probes: int) -> DataFrame:
        cells = F.slice(
            nearest_centroids(spark, l2_normalize(centroids), n_probes),
            offset + 1,
            n_probes - offset,
        )
        routed_queries = materialize(queries.withColumn("cell", cells)).withColumn(
            "cell", explode("cell")
        )
        return find_neighbours_in_cells(
            routed_queries, indexed_points, spec
        ).withColumn("depth", lit(n_probes))

    n_probes, top_k = INITIAL_PROBES, probe_cells(0, INITIAL_PROBES)
    while n_probes < len(centroids):
        top_k, n_results = materialize_with_count(
            rank_top_k_pairs(
                top_k.unionByName(probe_cells(n_probes, 2 * n_probes)), spec
            )
        )
        n_probes *= 2
        if (
            top_k.where(col("depth") == n_probes).count()
            <= MAX_REPLACED_FRACTION * n_results
        ):
            break
    return top_k.drop("depth")


def _pair_schema(
    queries: DataFrame, points: DataFrame, spec: NeighbourSpec
) -> StructType:
    excluded_cols = {"vector", "cell", *spec.filters}
    fields = [
        column
        for column in (*queries.schema, *points.schema)
        if column.name not in excluded_cols
    ]
    return StructType(fields).add("score", "double").toNullable()


def rank_top_k_pairs(pairs: DataFrame, spec: NeighbourSpec) -> DataFrame:
    """Return the `k` highest-scoring pairs for each query, with their `rank`."""
    return top_per_group(pairs, [spec.query_id], [desc("score"), spec.point_id], spec.k)


def _generate_candidates(
    queries: pa.Table,
    batches: Iterable[pa.RecordBatch],
    spec: NeighbourSpec,
    schema: StructType,
) -> Iterator[pa.RecordBatch]:
    """Score the points block by block, yielding the pairs that reach their query's running top k."""
    if queries.num_rows == 0:
        return
    query_matrix = to_matrix(queries["vector"])
    top_scores = np.full((queries.num_rows, spec.k), -np.inf)
    for unsorted_block in iter_slices(batches, BLOCK_ROWS):
        block = unsorted_block.sort_by(spec.point_id)
        point_matrix = to_matrix(block["vector"])
        mask = _filter_mask(queries, block, spec.filters)
        scores = np.where(mask, query_matrix @ point_matrix.T, -np.inf)
        top_scores = np.partition(np.hstack([top_scores, scores]), -spec.k, axis=1)[
            :, -spec.k :
        ]
        query_idx, point_idx = np.nonzero(
            mask & _top_k_candidate_mask(scores, top_scores.min(axis=1), spec.k)
        )
        columns = [
            (
                queries[name].take(query_idx)
                if name in queries.column_names
                else block[name].take(point_idx)
            )
            for name in schema.names[:-1]
        ]
        columns.append(_pair_scores(query_matrix, query_idx, point_matrix, point_idx))
        yield from pa.table(columns, schema=to_arrow_schema(schema)).to_batches()


def _filter_mask(
    queries: pa.Table, block: pa.RecordBatch, filters: Mapping[str, str]
) -> np.ndarray:
    mask = np.ones((queries.num_rows, block.num_rows), dtype=bool)
    for query_col, point_col in filters.items():
        encoded = block[point_col].dictionary_encode(null_encoding="encode")
        values = encoded.dictionary.to_pylist()
        allowlists = queries[query_col].to_pylist()
        value_mask = np.array(
            [
                [not allowlist or value in allowlist for value in values]
                for allowlist in allowlists
            ]
        )
        mask &= value_mask[:, encoded.indices.to_numpy()]
    return mask


def _top_k_candidate_mask(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of scores above their row's threshold, plus the first `k` ties within floating-point tolerance."""
    tied = np.isclose(scores, thresholds[:, None], rtol=1e-12, atol=1e-15)
    return np.where(
        tied, tied.cumsum(axis=1, dtype=np.int32) <= k, scores > thresholds[:, None]
    )


def _pair_scores(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, as a matrix product may score equal vectors differently."""
    scores = np.empty(len(left_idx))
    for start in range(0, len(scores), 64):
        chunk = slice(start, start + 64)
        scores[chunk] = (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
    return scores
