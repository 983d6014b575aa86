"""Search request validation and the metadata filters that determine chunk eligibility."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    least,
    lit,
    size,
    transform,
    upper,
    when,
)

from lakelens.functions.text import is_blank, tokens
from lakelens.functions.vectors import DENSE_DIM, is_usable_vector
from lakelens.operators.joins import lookup_with_nulls

DEFAULT_TOP_K = 5
MAX_TOP_K = 50
# Over-fetch by this multiple of `top_k`, since several chunks in a hit list may belong to the same document.
PREFETCH_FACTOR = 3

# Maps each allowlist column of a validated request to the chunk column it filters. An empty list allows all values.
FILTERS = {"repos": "repo", "doc_types": "doc_type"}


def validate_requests(requests: DataFrame, dim: int = DENSE_DIM) -> DataFrame:
    """Apply defaults and set each request's `status` to `accepted` or its first validation error."""

    def clean_filter_values(values: Column) -> Column:
        return coalesce(
            array_distinct(F.filter(values, lambda value: value != "")), array()
        )

    top_k = coalesce("top_k", lit(DEFAULT_TOP_K))
    status = (
        when(is_blank(col("query_text")), "blank_query")
        .when(~top_k.between(1, MAX_TOP_K), "bad_top_k")
        .when(size(tokens("query_text")) == 0, "no_tokens")
        .when(~is_usable_vector("dense_vector", dim), "bad_vector")
        .otherwise("accepted")
    )
    prefetch = when(
        col("status") == "accepted", least(top_k * PREFETCH_FACTOR, lit(MAX_TOP_K))
    )
    return requests.withColumn("status", status).select(
        "request_id",
        "status",
        top_k.alias("top_k"),
        prefetch.alias("prefetch"),
        clean_filter_values(array("repo")).alias("repos"),
        clean_filter_values(
            transform("doc_types", lambda doc_type: upper(doc_type))
        ).alias("doc_types"),
        "query_text",
        "dense_vector",
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation, for use as input to the search operators."""
    return validated.filter(col("status") == "accepted").drop("status")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their rejection reasons."""
    return validated.filter(col("status") != "accepted").selectExpr(
        "request_id", "status as reason"
    )


def is_eligible() -> Column:
    """Return a predicate on joined request-chunk rows that is true if the chunk passes the request's filters."""
    eligible = lit(True)
    for filter_col, chunk_col in FILTERS.items():
        eligible &= (size(filter_col) == 0) | array_contains(filter_col, col(chunk_col))
    return eligible


def count_eligible(
    requests: DataFrame, chunk_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count eligible chunks (`n_eligible`) per request and `group_cols`, omitting groups with none.

    `chunk_counts` holds `n_chunks` per repository, document type and `group_cols`. Counts are also rolled up
    under a null repository and type, so requests without those filters can still be matched by an equi-join.
    """
    join_keys = list(FILTERS.values())
    for filter_col, chunk_col in FILTERS.items():
        requests = requests.withColumn(chunk_col, explode_outer(filter_col))
        chunk_counts = chunk_counts.withColumn(
            chunk_col, explode(array(chunk_col, lit(None)))
        )
    totals = chunk_counts.groupBy(*join_keys, *group_cols).agg(
        F.sum("n_chunks").alias("n_chunks")
    )
    matched = lookup_with_nulls(
        requests.select("request_id", *join_keys), totals, join_keys
    )
    return matched.groupBy("request_id", *group_cols).agg(
        F.sum("n_chunks").alias("n_eligible")
    )


def build_validation_report(validated: DataFrame, chunks: DataFrame) -> DataFrame:
    """Report each request's status and effective limits, plus the eligible chunk count for accepted requests."""
    chunk_counts = chunks.groupBy(*FILTERS.values()).agg(count("*").alias("n_chunks"))
    n_eligible = when(col("status") == "accepted", coalesce("n_eligible", lit(0)))
    return validated.join(
        count_eligible(validated, chunk_counts), "request_id", "left"
    ).select(
        "request_id", "status", "top_k", "prefetch", n_eligible.alias("n_eligible")
    )
