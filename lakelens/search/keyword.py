"""Keyword search as an equi-join between query terms and the collection's postings.

Frequent terms are not pruned. Postings are partitioned by target ID rather than by term, and query terms are
broadcast when small enough, so each task aggregates its scores locally and keeps only the top hits.
The task count scales with the number of matches, which can be far larger than the postings' byte size suggests.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    ln,
    size,
    struct,
)

from lakelens.functions.text import sparse_vector, token_set, tokens
from lakelens.operators.joins import broadcast_if_small, store_for_join
from lakelens.operators.ranking import top_per_group
from lakelens.search.requests import FILTERS, MAX_TOP_K, is_eligible
from lakelens.sources.keyed import Transform
from lakelens.sources.storage import materialize
from lakelens.sources.tables import PartitionedTable

CHUNK_COLUMNS = ("chunk_uid", "doc_uid")
POSTINGS_SCHEMA = "chunk_uid string, doc_uid string, repo string, doc_type string, term_index int, weight double, bucket int"
TERM_BUCKETS = 64
# Bounds task memory, since a task holds one running sum per matched (request, target) pair.
MATCHES_PER_TASK = 500_000
_REQUEST_COLUMNS = ("request_id", "top_k", "prefetch")


def _explode_terms(vectors: DataFrame, weight_col: str) -> DataFrame:
    pairs = inline(arrays_zip("sparse_vector.indices", "sparse_vector.weights")).alias(
        "term_index", weight_col
    )
    return vectors.select("*", pairs).drop("sparse_vector")


def with_sparse_vector(df: DataFrame, text: Column | str = "chunk_text") -> DataFrame:
    """Add a `sparse_vector` column computed from `text`."""
    return df.withColumn("sparse_vector", sparse_vector(text))


def build_postings(df: DataFrame, target: Sequence[str] = CHUNK_COLUMNS) -> DataFrame:
    """Explode `sparse_vector` into one row per term, with its `weight`. `target[0]` identifies the source row."""
    return _explode_terms(
        df.select(*target, *FILTERS.values(), "sparse_vector"), "weight"
    )


def _request_terms(requests: DataFrame) -> DataFrame:
    vectors = with_sparse_vector(requests, "query_text").select(
        *_REQUEST_COLUMNS, *FILTERS, "sparse_vector"
    )
    return _explode_terms(vectors, "query_weight")


def _is_in(column: str, values: Collection[int]) -> Column:
    # A SQL string sends a long list to the JVM in one Py4J call instead of one call per value.
    return expr(f"{column} in ({', '.join(map(str, values))})" if values else "false")


def _best(
    matches: DataFrame, target: Sequence[str], score: Column, limit: str, order: Column
) -> DataFrame:
    scored = (
        matches.filter(is_eligible())
        .groupBy(*_REQUEST_COLUMNS, *target)
        .agg(F.sum(score).alias("score"))
    )
    ranked = top_per_group(scored, ["request_id"], [order.desc(), target[0]], MAX_TOP_K)
    hits = ranked.filter(col("rank") <= col(limit))
    return hits.select("request_id", "rank", *target, "score", "top_k", "prefetch")


def _join_postings(
    query_terms: DataFrame, index: DataFrame, key: str, is_stored: bool
) -> DataFrame:
    """Join postings to query terms, partitioned by `key` with a partition count based on the number of matches."""
    # Safe to broadcast: the number of distinct terms is bounded by the hash space.
    request_counts = broadcast(
        query_terms.groupBy("term_index").agg(count("*").alias("n_requests"))
    )
    postings = index.join(request_counts, "term_index")
    if not is_stored:
        postings = materialize(postings)
    n_matches = postings.agg(F.sum("n_requests")).first()[0] or 0
    n_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_matches / MATCHES_PER_TASK),
    )
    postings = postings.drop("n_requests")
    hinted_terms = broadcast_if_small(query_terms)
    if hinted_terms is query_terms:
        # Without a broadcast the join shuffles by term, so repartition after the join.
        return postings.join(query_terms, "term_index").repartition(n_partitions, key)
    return postings.repartition(n_partitions, key).join(hinted_terms, "term_index")


def sparse_hits(
    requests: DataFrame,
    index: DataFrame,
    target: Sequence[str] = CHUNK_COLUMNS,
    limit: str = "prefetch",
    is_stored: bool = False,
) -> DataFrame:
    """Return the top eligible targets in the postings table `index`, scored by inner product of term frequencies.

    Matching postings are read twice, so they are materialized first unless `is_stored` is set.
    """
    matches = _join_postings(
        materialize(_request_terms(requests)), index, target[0], is_stored
    )
    return _best(
        matches, target, col("weight") * col("query_weight"), limit, col("score")
    )


def bm25_hits(
    requests: DataFrame, chunks: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the `top_k` eligible chunks per request by BM25 (Robertson and Zaragoza, 2009) on unhashed tokens.

    IDF and mean chunk length are computed over the whole collection, regardless of request filters. Ranking uses
    scores rounded to nine decimal places so that floating-point summation order does not affect it.
    """
    query_tokens = requests.select(
        *_REQUEST_COLUMNS, *FILTERS, explode(token_set("query_text")).alias("token")
    )
    # Append an empty sentinel token to every chunk so that the same pass over the text yields all chunk lengths.
    vocabulary = requests.select(
        explode(array_append(tokens("query_text"), "")).alias("token")
    ).distinct()
    frequencies = materialize(
        chunks.select(
            *CHUNK_COLUMNS, *FILTERS.values(), tokens("chunk_text").alias("tokens")
        )
        .withColumn("length", size("tokens"))
        .withColumn("token", explode(array_append("tokens", "")))
        .join(broadcast_if_small(vocabulary), "token", "left_semi")
        .groupBy(*CHUNK_COLUMNS, *FILTERS.values(), "length", "token")
        .agg(count("*").alias("tf"))
    )
    n_chunks, mean_length = (
        frequencies.filter("token = ''").agg(count("*"), avg("length")).first()
    )
    idf = ln(1 + (n_chunks - count("*") + 0.5) / (count("*") + 0.5))
    weighted_tokens = query_tokens.join(
        frequencies.groupBy("token").agg(idf.alias("idf")), "token"
    )
    matches = frequencies.repartition("chunk_uid").join(
        store_for_join(weighted_tokens), "token"
    )
    length_norm = k1 * (1 - b + b * col("length") / (mean_length or 1))
    score = col("idf") * col("tf") * (k1 + 1) / (col("tf") + length_norm)
    return _best(matches, CHUNK_COLUMNS, score, "top_k", F.round("score", 9))


@dataclass(frozen=True)
class KeywordIndex:
    """A persisted inverted index that avoids reading and tokenising the collection's text at query time."""

    spark: SparkSession
    path: str

    @property
    def _postings(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/postings", POSTINGS_SCHEMA, "bucket"
        )

    def build(self, vectors: DataFrame) -> "KeywordIndex":
        """Write the postings of the chunks' sparse vectors, partitioned by term bucket with files sorted by term."""
        postings = _explode_terms(
            vectors.select(*CHUNK_COLUMNS, *FILTERS.values(), "sparse_vector"), "weight"
        )
        self._postings.overwrite(
            postings.withColumn("bucket", col("term_index") % TERM_BUCKETS),
            ["term_index"],
        )
        return self

    def read(self) -> DataFrame:
        """Read all postings."""
        return self._postings.read().drop("bucket")

    def search(self, requests: DataFrame, only: Transform = lambda df: df) -> DataFrame:
        """Run `sparse_hits` on the index, with partition pruning and predicate pushdown on the query terms.

        `only` filters the indexed chunks. Terms are collected to the driver; the hash space bounds their number.
        """
        terms = sorted(
            term
            for (term,) in _request_terms(requests)
            .select("term_index")
            .distinct()
            .collect()
        )
        term_filter = _is_in(
            "bucket", {term % TERM_BUCKETS for term in terms}
        ) & _is_in("term_index", terms)
        return sparse_hits(
            requests,
            only(self._postings.read().filter(term_filter)).drop("bucket"),
            is_stored=True,
        )

    def term_statistics(self) -> DataFrame:
        """Return each term's chunk and document counts, total and maximum weight, and highest-weighted chunk."""
        top_posting = F.min(struct((-col("weight")).alias("lightness"), "chunk_uid"))
        by_term = self.read().groupBy("term_index")
        return by_term.agg(
            count("*").alias("n_chunks"),
            count_distinct("doc_uid").alias("n_docs"),
            F.sum("weight").alias("total_weight"),
            F.max("weight").alias("max_weight"),
            top_posting["chunk_uid"].alias("top_chunk_uid"),
        )
