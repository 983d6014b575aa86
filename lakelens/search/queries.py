"""Predefined search queries over the chunks and requests stored in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from lakelens.operators.clustering import with_cluster_size
from lakelens.search import dense, evaluation, hybrid, keyword, requests
from lakelens.sources.raw import read_table
from lakelens.sources.storage import create_scratch_folder

_HIT_COLUMNS = ("request_id", "rank", "chunk_uid")


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_vectors")


def _collection(spark: SparkSession, data_dir: str) -> hybrid.Collection:
    return hybrid.Collection.of(_chunks(spark, data_dir))


def _build_dense_index(
    spark: SparkSession, data_dir: str, n_cells: int | None = None
) -> dense.DenseIndex:
    index = dense.DenseIndex(spark, create_scratch_folder(spark, "dense-index"))
    return index.build(_chunks(spark, data_dir), n_cells)


def _build_keyword_index(spark: SparkSession, data_dir: str) -> keyword.KeywordIndex:
    index = keyword.KeywordIndex(spark, create_scratch_folder(spark, "keyword-index"))
    return index.build(keyword.with_sparse_vector(_chunks(spark, data_dir)))


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored requests that pass validation."""
    return requests.accepted(
        requests.validate_requests(read_table(spark, data_dir, "search_requests"))
    )


def search_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's validation status, limits and eligible chunk count."""
    validated = requests.validate_requests(
        read_table(spark, data_dir, "search_requests")
    )
    return requests.build_validation_report(validated, _chunks(spark, data_dir))


def dense_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top chunks per request by exact dense vector search."""
    hits = dense.dense_hits(
        accepted_requests(spark, data_dir), _chunks(spark, data_dir)
    )
    return hits.select(*_HIT_COLUMNS, "doc_uid", "score")


def sparse_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top chunks per request by inner product of term frequencies."""
    hits = _collection(spark, data_dir).sparse_hits(accepted_requests(spark, data_dir))
    return hits.select(*_HIT_COLUMNS, "doc_uid", "score")


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top chunks per request by BM25 score."""
    hits = keyword.bm25_hits(
        accepted_requests(spark, data_dir), _chunks(spark, data_dir)
    )
    return hits.select(*_HIT_COLUMNS, "score")


def weighted_fusion_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse dense and sparse hits, scaling the scores first so that term frequencies cannot dominate."""
    candidates = hybrid.candidates(
        accepted_requests(spark, data_dir), _collection(spark, data_dir)
    )
    return hybrid.fuse_scores(candidates, hybrid.Weights(scaled=True)).select(
        *_HIT_COLUMNS, "dense_score", "sparse_score", "score"
    )


def hybrid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top documents per request by hybrid search, each with a text preview."""
    raw_requests = read_table(spark, data_dir, "search_requests")
    return hybrid.hybrid_search(raw_requests, _collection(spark, data_dir)).hits


def sparse_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword index and return per-term statistics."""
    return _build_keyword_index(spark, data_dir).term_statistics()


def dense_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 64-cell dense index and return each chunk's cell assignment and cell size."""
    assignments = (
        _build_dense_index(spark, data_dir, 64)
        .vectors.read()
        .select("chunk_uid", "cell")
    )
    return with_cluster_size(assignments, "cell", "cell_size")


def dense_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense index and run an approximate search over each request's nearest cells."""
    return (
        _build_dense_index(spark, data_dir)
        .search(accepted_requests(spark, data_dir))
        .select(*_HIT_COLUMNS, "score")
    )


def hybrid_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense and keyword indexes and use them to retrieve the top documents per request."""
    indexes = _build_dense_index(spark, data_dir), _build_keyword_index(spark, data_dir)
    collection = hybrid.Collection.indexed(_chunks(spark, data_dir), *indexes)
    return hybrid.hybrid_search(
        read_table(spark, data_dir, "search_requests"), collection
    ).hits


def related_documents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of each document."""
    return dense.find_related_documents(_chunks(spark, data_dir))


def search_quality_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate dense, keyword and hybrid search over the full collection against engineers' relevance judgments."""
    valid_requests = accepted_requests(spark, data_dir)
    collection = _collection(spark, data_dir)
    relevant_docs = evaluation.get_relevant_documents(
        read_table(spark, data_dir, "search_judgments"),
        valid_requests,
        collection.chunks,
    )
    return evaluation.evaluate_weights(valid_requests, collection, relevant_docs)
