"""Hybrid search: weighted fusion of dense and keyword hits, deduplicated to one hit per document."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from lakelens.functions.text import preview
from lakelens.functions.vectors import DENSE_DIM
from lakelens.operators.joins import store_for_join
from lakelens.search import keyword
from lakelens.search.dense import DenseIndex, dense_hits
from lakelens.search.requests import accepted, rejected, validate_requests


@dataclass(frozen=True)
class Weights:
    """Fusion weights for the dense and sparse scores. A missing score contributes zero.

    Term frequencies are unbounded and can dominate the dense score; `scaled` first normalises both to [0, 1].
    """

    dense: float = 0.6
    sparse: float = 0.4
    scaled: bool = False

    def __post_init__(self):
        if min(self.dense, self.sparse) < 0 or self.dense + self.sparse <= 0:
            raise ValueError(f"Weights must not be negative or both zero: {self}")

    def score(self) -> Column:
        """Return the fused score computed from `dense_score` and `sparse_score`."""

        def apply_weight(column: str, weight: float) -> Column:
            value = 0.5 + atan(column) / math.pi if self.scaled else col(column)
            return coalesce(weight * value, lit(0.0))

        return apply_weight("dense_score", self.dense) + apply_weight(
            "sparse_score", self.sparse
        )


DEFAULT_WEIGHTS = Weights()


class Collection(NamedTuple):
    """A searchable set of text chunks, with dense and sparse retrievers that map accepted requests to hits."""

    chunks: DataFrame
    dense_hits: Callable[[DataFrame], DataFrame]
    sparse_hits: Callable[[DataFrame], DataFrame]
    dim: int

    @classmethod
    def of(
        cls, chunks: DataFrame, dim: int = DENSE_DIM, vectors: DataFrame | None = None
    ) -> "Collection":
        """Create a collection that uses a full scan for exact results.

        `vectors` holds each chunk's `dense_vector` and `sparse_vector`. By default it is derived from `chunks`.
        """
        if vectors is None:
            vectors = keyword.with_sparse_vector(chunks)
        sparse_hits = partial(
            keyword.sparse_hits, index=keyword.build_postings(vectors)
        )
        return cls(
            chunks, partial(dense_hits, chunks=vectors, dim=dim), sparse_hits, dim
        )

    def with_keyword_index(self, path: str) -> "Collection":
        """Return an equivalent collection backed by a new keyword index at `path`, so text is tokenised only once."""
        index = keyword.KeywordIndex(self.chunks.sparkSession, path).build(
            keyword.with_sparse_vector(self.chunks)
        )
        return self._replace(sparse_hits=index.search)

    @classmethod
    def indexed(
        cls,
        chunks: DataFrame,
        dense_index: DenseIndex,
        keyword_index: keyword.KeywordIndex,
    ) -> "Collection":
        """Create a collection backed by stored indexes. Dense search is approximate and may miss a few hits."""
        return cls(chunks, dense_index.search, keyword_index.search, dense_index.dim)

    def amended(self, stale_chunks: DataFrame, vectors: DataFrame) -> "Collection":
        """Overlay changes made since indexing: exclude `stale_chunks` from index hits and scan the newer `vectors`."""
        excluded = store_for_join(stale_chunks)
        delta = Collection.of(self.chunks, self.dim, vectors)

        def search_and_merge(
            index_search: Callable, scan_search: Callable, requests: DataFrame
        ) -> DataFrame:
            index_hits = index_search(
                requests, only=lambda df: df.join(excluded, "chunk_uid", "left_anti")
            )
            return select_top_chunks(index_hits.unionByName(scan_search(requests)))

        return self._replace(
            dense_hits=partial(search_and_merge, self.dense_hits, delta.dense_hits),
            sparse_hits=partial(search_and_merge, self.sparse_hits, delta.sparse_hits),
        )


class SearchResult(NamedTuple):
    """Ranked hits for accepted requests, and rejected requests with their rejection reasons."""

    hits: DataFrame
    rejected: DataFrame


def combine_hits(dense: DataFrame, sparse: DataFrame) -> DataFrame:
    """Merge both hit lists into one row per request and chunk, with `dense_score` and `sparse_score`."""
    all_hits = dense.withColumnRenamed("score", "dense_score").unionByName(
        sparse.withColumnRenamed("score", "sparse_score"), allowMissingColumns=True
    )
    # Each request has at most two short hit lists, and all downstream steps can reuse this partitioning.
    return (
        all_hits.repartition("request_id")
        .groupBy("request_id", "top_k", "prefetch", *keyword.CHUNK_COLUMNS)
        .agg(
            F.max("dense_score").alias("dense_score"),
            F.max("sparse_score").alias("sparse_score"),
        )
    )


def candidates(requests: DataFrame, collection: Collection) -> DataFrame:
    """Retrieve and merge the dense and keyword hits for accepted requests."""
    return combine_hits(
        collection.dense_hits(requests), collection.sparse_hits(requests)
    )


def _rank_by_score(*partition_cols: str) -> Column:
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("score"), "chunk_uid")
    )


def select_top_chunks(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Rank candidates by `score` and keep the top `prefetch` per request and `group_cols`."""
    return scored.withColumn("rank", _rank_by_score("request_id", *group_cols)).filter(
        "rank <= prefetch"
    )


def select_top_documents(fused: DataFrame, *group_cols: str) -> DataFrame:
    """Return up to `top_k` documents per request and `group_cols`, ranked by their highest-scoring chunk."""
    best_chunks = fused.withColumn(
        "rank", _rank_by_score("request_id", *group_cols, "doc_uid")
    ).filter("rank = 1")
    return best_chunks.withColumn(
        "rank", _rank_by_score("request_id", *group_cols)
    ).filter("rank <= top_k")


def fuse_scores(
    candidate_hits: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top `prefetch` candidates per request by weighted score."""
    return select_top_chunks(candidate_hits.withColumn("score", weights.score()))


def hybrid_search(
    requests: DataFrame, collection: Collection, weights: Weights = DEFAULT_WEIGHTS
) -> SearchResult:
    """Validate raw requests and search the collection, returning rejected requests separately.

    Chunk text is excluded from scoring and joined only to the final hits.
    """
    validated = validate_requests(requests, collection.dim)
    top_docs = select_top_documents(
        fuse_scores(candidates(accepted(validated), collection), weights)
    )
    top_docs = store_for_join(
        top_docs.select("request_id", "rank", "chunk_uid", "score")
    )
    hits = collection.chunks.join(top_docs, "chunk_uid").select(
        "request_id",
        "rank",
        "chunk_uid",
        "doc_uid",
        "doc_type",
        "repo",
        "chunk_index",
        "score",
        preview(col("chunk_text")).alias("preview"),
    )
    return SearchResult(hits, rejected(validated))


def answers(
    requests: DataFrame, collection: Collection, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return one row per raw request with its status, result count, and document IDs and scores in rank order."""
    validated = validate_requests(requests, collection.dim)
    top_docs = select_top_documents(
        fuse_scores(candidates(accepted(validated), collection), weights)
    )
    hit_lists = top_docs.groupBy("request_id").agg(
        collect_list(struct("rank", "doc_uid", "score")).alias("hits")
    )
    hits = coalesce(sort_array("hits"), array())
    return validated.join(hit_lists, "request_id", "left").select(
        "request_id",
        "status",
        size(hits).alias("result_count"),
        hits["doc_uid"].alias("doc_uids"),
        hits["score"].alias("scores"),
    )
