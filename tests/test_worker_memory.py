"""Test that Python worker memory usage stays bounded regardless of input batch size."""

import gc
import tracemalloc
import unicodedata
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lpad
from pyspark.sql.types import StructType
from pyspark.sql.udf import UserDefinedFunction

from lakelens.functions import batches, vectors
from lakelens.operators import clustering, neighbours
from lakelens.search.dense import DenseIndex
from lakelens.search.hybrid import Collection
from lakelens.streaming.search import SearchResponder
from tests.support import table, collect_tuples

MB = 1024 * 1024


def generate_embeddings(n_rows: int) -> pa.Array:
    return vectors.from_matrix(
        np.random.default_rng(0).random((n_rows, vectors.DENSE_DIM), np.float32)
    )


def get_udf_function(column_fn):
    """Return the underlying Python function of the UDF that `column_fn` applies."""
    with patch.object(UserDefinedFunction, "__call__", lambda udf, *_: udf.func):
        return column_fn(col("value"))


def measure_rows_and_peak_bytes(result_batches) -> tuple[int, int]:
    """Consume lazy batches and return (row count, peak bytes). GC is disabled because it rarely runs in a worker."""
    gc.disable()
    tracemalloc.start()
    try:
        return sum(map(len, result_batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        gc.enable()


def measure_max_batch_bytes(session) -> int:
    """Return the size in bytes of the largest Arrow batch sent to Python for a single 20 MB partition."""
    text_df = session.range(0, 5000, 1, 1).select(lpad("id", 4096, "0").alias("text"))
    sizes_df = text_df.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"n": [batch.nbytes]}) for batch in batch_iter
        ),
        "n bigint",
    )
    return max(row.n for row in sizes_df.collect())


def test_slices_preserve_rows_and_only_single_row_slices_exceed_size_limit():
    texts = ["a", None, ""] * 50 + ["b" * 3 * MB] + ["c" * MB] * 5
    slices = list(
        batches.iter_slices([pa.array([], pa.string()), pa.array(texts)], max_rows=40)
    )
    assert [text for array in slices for text in array.to_pylist()] == texts
    assert all(
        len(array) == 1
        or (1 < len(array) <= 40 and array.nbytes <= batches.SLICE_BYTES)
        for array in slices
    )


def test_user_configured_arrow_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(batches.BATCH_BYTES_CONFIG_KEY, "32m")
    batches.configure_arrow_batch_size(session)
    assert session.conf.get(batches.BATCH_BYTES_CONFIG_KEY) == "32m"


def test_vector_packing_does_not_copy_entire_batch(spark):
    n_rows, peak_bytes = measure_rows_and_peak_bytes(
        get_udf_function(vectors.packed)([generate_embeddings(10_000)])
    )
    assert n_rows == 10_000 and peak_bytes < 16 * MB


def test_dense_index_build_uses_small_arrow_batches(spark, tmp_path):
    session = spark.newSession()
    chunks_df = table(
        session, "chunk_vectors", [("a#0", "a", "o/r", "PR", 0, "spf", [1.0, 0.0])]
    )
    DenseIndex(session, str(tmp_path), 2).build(chunks_df)
    assert measure_max_batch_bytes(session) < 5 * MB


def test_candidate_scoring_has_bounded_peak_memory(spark):
    points = pa.record_batch(
        {"point": np.arange(10_000), "vector": generate_embeddings(10_000)}
    )
    queries = pa.table({"query": np.arange(10), "vector": generate_embeddings(10)})
    schema = StructType.fromDDL("query bigint, point bigint, score double")
    candidate_batches = neighbours._generate_candidates(
        queries, [points], neighbours.NeighbourSpec("query", "point", 1), schema
    )
    n_pairs, peak_bytes = measure_rows_and_peak_bytes(candidate_batches)
    assert n_pairs == 10 and peak_bytes < 16 * MB


def test_exact_search_uses_small_arrow_batches(spark):
    session = spark.newSession()
    queries_df, points_df = (
        table(session, f"{name} int, vector array<float>", [(1, [2.0])])
        for name in ("query", "point")
    )
    neighbours_df = neighbours.find_exact_neighbours(
        queries_df, points_df, neighbours.NeighbourSpec("query", "point", 1)
    )
    assert collect_tuples(neighbours_df, "score") == [(4.0,)]
    assert measure_max_batch_bytes(neighbours_df.sparkSession) < 5 * MB


def test_nearest_centroids_has_bounded_peak_memory(spark):
    centroids = vectors.to_matrix(generate_embeddings(500))
    rank_centroids = get_udf_function(
        lambda _: clustering.nearest_centroids(spark, centroids, 1)
    )
    n_rows, peak_bytes = measure_rows_and_peak_bytes(
        rank_centroids([generate_embeddings(10_000)])
    )
    assert n_rows == 10_000 and peak_bytes < 24 * MB


def test_streaming_search_uses_small_arrow_batches(spark, tmp_path):
    session, batch_sizes = spark.newSession(), []

    class InstrumentedSearchResponder(SearchResponder):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            batch_sizes.append(measure_max_batch_bytes(batch_df.sparkSession))

    chunks_df = table(
        session, "chunk_vectors", [("a#0", "a", "o/r", "PR", 0, "spf", [1.0, 0.0])]
    )
    requests_df = table(
        session,
        "search_requests",
        [{"request_id": 1, "query_text": "spf", "dense_vector": [1.0, 0.0]}],
    )
    responses_df = InstrumentedSearchResponder(
        session, str(tmp_path), Collection.of(chunks_df, 2)
    ).replay([requests_df])
    assert collect_tuples(responses_df, "doc_uids") == [(["a"],)]
    assert max(batch_sizes) < 5 * MB
