"""Keyword search over current issues, enriched with key details for support engineers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from lakelens.operators.joins import broadcast_if_small, lookup
from lakelens.search.keyword import build_postings, sparse_hits, with_sparse_vector
from lakelens.sources.storage import materialize
from lakelens.tracker.items import (
    ITEM_KEY_COLUMNS,
    get_latest_board_fields,
    count_per_item,
    with_item_key,
)


def find_similar_cases(
    requests: DataFrame,
    issues: DataFrame,
    project_items: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Return each accepted request's `top_k` issues with customer, state and lead time, ignoring its type filter."""
    vectors = with_sparse_vector(issues, concat_ws("\n", "title", "body"))
    index = build_postings(vectors.withColumn("doc_type", lit("ISSUE")), ["issue_id"])
    issue_requests = requests.withColumn("doc_types", lit(["ISSUE"]))
    hits = materialize(sparse_hits(issue_requests, index, ["issue_id"], "top_k"))
    hit_ids = broadcast_if_small(hits.select(col("issue_id").alias("found_id")))

    def filter_to_hits(df: DataFrame, id_column: str) -> DataFrame:
        return df.join(hit_ids, col(id_column) == col("found_id"), "left_semi")

    details = (
        with_item_key(filter_to_hits(issues, "issue_id"))
        .join(
            get_latest_board_fields(filter_to_hits(project_items, "issue_id")),
            ITEM_KEY_COLUMNS,
            "left",
        )
        .join(
            count_per_item(filter_to_hits(comments, "parent_id"), "n_comments"),
            ITEM_KEY_COLUMNS,
            "left",
        )
        .fillna(0, ["n_comments"])
    )
    detail_columns = [
        "repo",
        "number",
        "title",
        "state",
        "lead_time",
        "customer_name",
        "issue_type",
        "n_comments",
    ]
    return lookup(hits, details, ["issue_id"]).select(
        "request_id", "rank", "issue_id", "score", *detail_columns
    )
