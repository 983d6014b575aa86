"""Dense inner-product search: exact search, approximate IVF search and related-document lookup."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from lakelens.functions.batches import configure_arrow_batch_size
from lakelens.functions.vectors import (
    DENSE_DIM,
    l2_normalize,
    from_matrix,
    is_usable_vector,
    packed,
    packed_size,
    to_matrix,
)
from lakelens.operators import neighbours
from lakelens.operators.clustering import (
    choose_cell_count,
    fit_centroids,
    nearest_centroids,
)
from lakelens.operators.joins import salted_lookup
from lakelens.operators.neighbours import NeighbourSpec
from lakelens.operators.ranking import first_per_key, top_per_group
from lakelens.search.requests import FILTERS, MAX_TOP_K, count_eligible
from lakelens.sources.keyed import Transform
from lakelens.sources.storage import (
    is_finished,
    materialize,
    materialize_with_count,
    write_folder,
)
from lakelens.sources.tables import PartitionedTable

CHUNK_NEIGHBOUR_SPEC = NeighbourSpec("request_id", "chunk_uid", MAX_TOP_K, FILTERS)
INDEX_SCHEMA = "chunk_uid string, doc_uid string, repo string, doc_type string, vector binary, cell int"
CELL_SIZES_SCHEMA = "cell int, repo string, doc_type string, n_chunks bigint"


def _to_query_vectors(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "top_k", "prefetch", *FILTERS, col("dense_vector").alias("vector")
    )


def _to_chunk_vectors(chunks: DataFrame, dim: int, pack: bool = False) -> DataFrame:
    """Select chunks with a valid vector. Packed vectors were validated before packing, so only size is checked."""
    is_packed = dict(chunks.dtypes)["dense_vector"] == "binary"
    valid = chunks.filter(
        packed_size("dense_vector") == dim
        if is_packed
        else is_usable_vector("dense_vector", dim)
    )
    vector = packed("dense_vector") if pack and not is_packed else col("dense_vector")
    return valid.select(
        "chunk_uid", "doc_uid", *FILTERS.values(), vector.alias("vector")
    )


def _to_hits(ranked: DataFrame) -> DataFrame:
    hits = ranked.filter(col("rank") <= col("prefetch"))
    return hits.select(
        "request_id", "rank", "chunk_uid", "doc_uid", "score", "top_k", "prefetch"
    )


def dense_hits(
    requests: DataFrame, chunks: DataFrame, dim: int = DENSE_DIM
) -> DataFrame:
    """Return the top `prefetch` eligible chunks for each accepted request, using the vectors as stored."""
    return _to_hits(
        neighbours.find_exact_neighbours(
            _to_query_vectors(requests),
            _to_chunk_vectors(chunks, dim),
            CHUNK_NEIGHBOUR_SPEC,
        )
    )


@dataclass(frozen=True)
class DenseIndex:
    """An inverted file (IVF) index (Jégou, Douze and Schmid, 2011), partitioned by nearest k-means centroid."""

    spark: SparkSession
    path: str
    dim: int = DENSE_DIM

    @property
    def vectors(self) -> PartitionedTable:
        """The packed vectors, partitioned by cell."""
        return PartitionedTable(
            self.spark, f"{self.path}/vectors", INDEX_SCHEMA, "cell"
        )

    def build(self, chunks: DataFrame, n_cells: int | None = None) -> "DenseIndex":
        """Index all valid vectors. By default, `n_cells` scales with the square root of the vector count."""
        configure_arrow_batch_size(chunks.sparkSession)
        points, n_points = materialize_with_count(
            _to_chunk_vectors(chunks, self.dim, pack=True)
        )
        centroids = fit_centroids(
            points, n_points, n_cells or choose_cell_count(n_points)
        )
        if centroids is None:
            centroids = np.zeros((1, self.dim))
        self.vectors.overwrite(
            points.withColumn("cell", nearest_centroids(self.spark, centroids, 1)[0])
        )
        centroid_table = pa.table(
            {
                "cell": np.arange(len(centroids), dtype=np.int32),
                "centre": from_matrix(centroids),
            }
        )
        write_folder(self.spark.createDataFrame(centroid_table), f"{self.path}/centres")
        cell_sizes = (
            self.vectors.read()
            .groupBy("cell", *FILTERS.values())
            .agg(count("*").alias("n_chunks"))
        )
        write_folder(cell_sizes, f"{self.path}/sizes")
        return self

    def is_built(self) -> bool:
        """Return whether an index build has completed."""
        return is_finished(self.spark, f"{self.path}/sizes")

    def centres(self) -> np.ndarray:
        """Load the centroids, ordered by cell ID."""
        centroids_df = self.spark.read.schema("cell int, centre array<double>").parquet(
            f"{self.path}/centres"
        )
        return to_matrix(centroids_df.toArrow().sort_by("cell")["centre"])

    def search(
        self,
        requests: DataFrame,
        only: Transform = lambda df: df,
        min_cells: int = 8,
        candidates_per_hit: int = 8,
    ) -> DataFrame:
        """Approximate `dense_hits` by probing the cells nearest to each request. `only` filters the indexed chunks.

        Each request first probes `min_cells` cells, or more if needed to cover `candidates_per_hit` eligible chunks
        per requested hit, so selective filters lose little recall. The probe count then doubles until the request's
        hits converge or no cells remain, which covers large topics that span many cells.
        """
        queries = _to_query_vectors(requests)
        centroids = self.centres()
        probe_order = nearest_centroids(
            self.spark, l2_normalize(centroids), len(centroids)
        )
        cell_sizes = self.spark.read.schema(CELL_SIZES_SCHEMA).parquet(
            f"{self.path}/sizes"
        )
        cumulative_window = Window.partitionBy("request_id").orderBy("position")
        is_initial_probe = (col("position") < min_cells) | (
            col("seen") < col("prefetch") * candidates_per_hit
        )
        probes = materialize(
            queries.select(
                "request_id",
                "prefetch",
                posexplode(probe_order).alias("position", "cell"),
            )
            .join(count_eligible(queries, cell_sizes, ["cell"]), ["request_id", "cell"])
            .withColumn(
                "seen", F.sum("n_eligible").over(cumulative_window) - col("n_eligible")
            )
            .withColumn("nth", row_number().over(cumulative_window))
            .withColumn(
                "n_first",
                greatest(count_if(is_initial_probe).over(cumulative_window), lit(1)),
            )
            .select("request_id", "cell", (col("nth") / col("n_first")).alias("depth"))
        )
        vectors = self.vectors.read()

        # Depth is measured in multiples of the request's initial probe count.
        def probe_cells(
            pending: DataFrame, previous_depth: int, depth: int
        ) -> DataFrame:
            batch = pending.filter(
                (col("depth") > previous_depth) & (col("depth") <= depth)
            ).drop("depth")
            cells = [cell for (cell,) in batch.select("cell").distinct().collect()]
            points = only(vectors.filter(col("cell").isin(cells)))
            hits = neighbours.find_neighbours_in_cells(
                queries.join(batch, "request_id"), points, CHUNK_NEIGHBOUR_SPEC
            )
            return hits.withColumn("depth", lit(depth))

        depth, top_hits, pending = 1, probe_cells(probes, 0, 1), probes
        while not pending.filter(col("depth") > depth).isEmpty():
            merged = neighbours.rank_top_k_pairs(
                top_hits.unionByName(probe_cells(pending, depth, 2 * depth)),
                CHUNK_NEIGHBOUR_SPEC,
            )
            top_hits = materialize(merged.filter(col("rank") <= col("prefetch")))
            depth *= 2
            # Count retained hits so that a request keeps probing when `only` leaves it with too few results.
            retained_counts = (
                top_hits.filter(col("depth") < depth)
                .groupBy("request_id", "prefetch")
                .count()
            )
            converged = retained_counts.filter(
                col("count") >= (1 - neighbours.MAX_REPLACED_FRACTION) * col("prefetch")
            )
            pending = probes.join(converged, "request_id", "left_anti")
        return _to_hits(top_hits)


def find_related_documents(
    chunks: DataFrame, k: int = 5, dim: int = DENSE_DIM
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each document, represented by its first valid vector.

    Query vectors are deduplicated. Ties are broken by ascending `doc_uid`, so only the first k + 1 documents
    sharing a vector are kept as candidates, and heavy duplication does not increase the search cost.
    """
    configure_arrow_batch_size(chunks.sparkSession)
    first_chunks = first_per_key(
        chunks.filter(is_usable_vector("dense_vector", dim)),
        ["doc_uid"],
        ["chunk_index", "chunk_uid"],
    )
    vector_id = concat_ws("/", xxhash64("dense_vector"), F.hash("dense_vector")).alias(
        "vector_id"
    )
    documents = materialize(
        first_chunks.select(
            "doc_uid", vector_id, packed("dense_vector").alias("vector")
        )
    )
    candidates = materialize(
        top_per_group(documents, ["vector_id"], ["doc_uid"], k + 1, "copy_no")
    )
    hits = neighbours.find_approximate_neighbours(
        candidates.filter("copy_no = 1").select("vector_id", "vector"),
        candidates.select(col("doc_uid").alias("related_doc_uid"), "vector"),
        NeighbourSpec("vector_id", "related_doc_uid", k + 1),
    )
    hits_by_vector = hits.groupBy("vector_id").agg(
        sort_array(collect_list(struct("rank", "related_doc_uid", "score"))).alias(
            "best"
        )
    )
    hits_excluding_self = F.slice(
        F.filter("best", lambda hit: hit["related_doc_uid"] != col("doc_uid")), 1, k
    )
    return (
        salted_lookup(
            documents.drop("vector"), hits_by_vector, ["vector_id"], "doc_uid"
        )
        .select("doc_uid", posexplode(hits_excluding_self).alias("position", "hit"))
        .select(
            "doc_uid",
            (col("position") + 1).alias("rank"),
            "hit.related_doc_uid",
            "hit.score",
        )
    )
