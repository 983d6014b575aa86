"""K-means clustering, using Spark ML for short or sparse vectors and matrix multiplication for long dense ones."""

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, lit, xxhash64

from lakelens.functions.batches import iter_slices, configure_arrow_batch_size
from lakelens.functions.vectors import BLOCK_ROWS, from_matrix, to_matrix
from lakelens.sources.storage import materialize

SEED = 20_250_101
# Centroids are broadcast, so their number is capped: 65,536 centroids of 1,024 floats take 256 MB.
MAX_CENTROIDS = 65_536
MAX_DISTANCES_PER_BATCH = 2**22
SEEDING_ROUNDS = 4
# K-means has converged once at most this fraction of the vectors would be reassigned to another cluster.
MAX_REASSIGNED_FRACTION = 0.05


def assign_clusters(
    points: DataFrame,
    k: int,
    cluster_col: str,
    training_df: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Replace `features` with `cluster_col`, the index of the nearest of at most `k` centroids.

    The model is fitted on `training_df`, which defaults to `points`. `options` are passed to Spark ML's `KMeans`.
    """
    hashes = points.select(xxhash64("features").alias("hash"))
    first_row = hashes.first()
    # Spark ML fails unless it can find two distinct centroids.
    if first_row is None or hashes.filter(col("hash") != first_row.hash).isEmpty():
        return points.drop("features").withColumn(cluster_col, lit(0))
    model = KMeans(k=k, predictionCol=cluster_col, seed=SEED, **options).fit(
        training_df or points
    )
    return materialize(model.transform(points).drop("features"))


def with_cluster_size(df: DataFrame, cluster_col: str, output_col: str) -> DataFrame:
    """Add the size of each row's cluster. The broadcast table has one row per cluster."""
    sizes = df.groupBy(cluster_col).agg(count("*").alias(output_col))
    return df.join(broadcast(sizes), cluster_col).select(*df.columns, output_col)


def choose_cell_count(n_points: int) -> int:
    """Return the cell count that balances the cost of selecting a cell against the cost of searching it."""
    return min(math.isqrt(n_points) + 1, MAX_CENTROIDS)


def fit_centroids(points: DataFrame, n_points: int, k: int) -> np.ndarray | None:
    """Fit at most `k` k-means centroids on the `vector` column of all `n_points` rows. Return None for empty input.

    Spark ML computes one distance at a time, which is about ten times slower for high-dimensional vectors.
    """
    if not 0 < k <= MAX_CENTROIDS:
        raise ValueError(
            f"The number of centres must be from 1 to {MAX_CENTROIDS}, not {k}"
        )
    if not n_points:
        return None
    configure_arrow_batch_size(points.sparkSession)
    vectors, centroids = points.select("vector"), None
    for n_seeds in np.unique(np.linspace(0, k, SEEDING_ROUNDS + 1).astype(int))[1:]:
        centroids = _sample_additional_seeds(vectors, centroids, int(n_seeds))
    means, _ = _run_lloyd_iteration(vectors, centroids, centroids)
    while True:
        next_means, n_reassigned = _run_lloyd_iteration(vectors, means, centroids)
        if n_reassigned <= MAX_REASSIGNED_FRACTION * n_points:
            return centroids
        centroids, means = means, next_means


def nearest_centroids(spark: SparkSession, centroids: np.ndarray, n: int) -> Column:
    """Return the indices of the `n` centroids nearest to the `vector` column, nearest first."""
    if len(centroids) > MAX_CENTROIDS:
        raise ValueError(
            f"At most {MAX_CENTROIDS} centres can be broadcast, not {len(centroids)}"
        )
    broadcast_centroids = spark.sparkContext.broadcast(centroids.astype(np.float32))

    @arrow_udf("array<int>")
    def rank_centroids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centroid_matrix = broadcast_centroids.value.astype(np.float64)
        for block in _blocks(batches, len(centroid_matrix)):
            distances = _squared_distances(block, centroid_matrix)
            order = (
                distances.argmin(axis=1)[:, None]
                if n == 1
                else distances.argsort(axis=1, kind="stable")[:, :n]
            )
            yield from_matrix(order.astype(np.int32))

    return rank_centroids("vector")


def _blocks(columns: Iterable[pa.Array], n_centroids: int) -> Iterator[np.ndarray]:
    return map(
        to_matrix,
        iter_slices(columns, min(BLOCK_ROWS, MAX_DISTANCES_PER_BATCH // n_centroids)),
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    point_norms, centroid_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (points, centroids)
    )
    return np.maximum(
        point_norms[:, None] - 2 * (points @ centroids.T) + centroid_norms, 0
    )


def _sample_additional_seeds(
    vectors: DataFrame, seeds: np.ndarray | None, n_seeds: int
) -> np.ndarray:
    """Extend `seeds` up to `n_seeds` by sampling distinct vectors, weighted by squared distance to the nearest seed.

    Uses weighted reservoir sampling (Efraimidis and Spirakis, 2006) with keys derived from each vector's hash, so
    each task only needs to emit the vectors with its smallest keys.
    """
    broadcast_seeds = vectors.sparkSession.sparkContext.broadcast([seeds])
    n_samples = n_seeds - (0 if seeds is None else len(seeds))

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, reservoir = np.empty(0), []
        for block in _blocks((batch["vector"] for batch in batches), n_seeds):
            (current_seeds,), block = broadcast_seeds.value, block.astype(np.float32)
            hashes = b"".join(
                hashlib.sha256(b"%d " % n_seeds + row.tobytes()).digest()[:8]
                for row in block
            )
            weights = (
                1.0
                if current_seeds is None
                else _squared_distances(block, current_seeds).min(axis=1) + 1e-30
            )
            keys = np.append(
                keys,
                -np.log((np.frombuffer(hashes, np.uint64) + 0.5) / 2.0**64) / weights,
            )
            selected_idx, candidates = np.unique(keys, return_index=True)[1][
                :n_samples
            ], [*reservoir, *block]
            keys, reservoir = keys[selected_idx], [
                candidates[i].copy() for i in selected_idx
            ]
        if reservoir:
            yield pa.record_batch(
                {"time": keys, "vector": [row.tobytes() for row in reservoir]}
            )

    sampled_df = (
        vectors.mapInArrow(sample_partition, "time double, vector binary")
        .distinct()
        .orderBy("time")
        .limit(n_samples)
    )
    new_seeds = to_matrix(sampled_df.toArrow()["vector"]).astype(np.float32)
    broadcast_seeds.unpersist()
    return np.unique(
        new_seeds if seeds is None else np.vstack([seeds, new_seeds]), axis=0
    )


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each cluster's mean and the number of vectors whose assignment changed since `previous_centroids`."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        (centroids, previous_centroids)
    )

    def compute_partial_means(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = (
            matrix.astype(np.float64) for matrix in broadcast_centroids.value
        )
        sums, (sizes, n_reassigned) = np.zeros_like(current), np.zeros(
            (2, len(current)), np.int64
        )
        for block in _blocks((batch["vector"] for batch in batches), len(current)):
            labels, previous_labels = (
                _squared_distances(block, matrix).argmin(axis=1)
                for matrix in (current, previous)
            )
            for cell in np.unique(labels):
                sums[cell] += block[labels == cell].sum(axis=0)
            sizes += np.bincount(labels, minlength=len(current))
            n_reassigned += np.bincount(
                labels[labels != previous_labels], minlength=len(current)
            )
        cells = np.flatnonzero(sizes)
        means = from_matrix(sums[cells] / sizes[cells, None])
        yield pa.record_batch(
            {
                "cell": cells,
                "size": sizes[cells],
                "n_moved": n_reassigned[cells],
                "mean": means,
            }
        )

    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector("mean"), col("size").cast("double")), "float32"
    )
    cell_stats = (
        vectors.mapInArrow(
            compute_partial_means,
            "cell bigint, size bigint, n_moved bigint, mean array<double>",
        )
        .groupBy("cell")
        .agg(weighted_mean.alias("mean"), F.sum("n_moved").alias("n_moved"))
        .toArrow()
    )
    broadcast_centroids.unpersist()
    means = centroids.copy()
    means[cell_stats["cell"].to_numpy()] = to_matrix(cell_stats["mean"])
    return means, cell_stats["n_moved"].to_numpy().sum()
