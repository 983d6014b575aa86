"""Keyword analytics for serving items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from lakelens.functions.text import token_set, tokens
from lakelens.operators.joins import lookup, salted_lookup
from lakelens.operators.ranking import top_per_group
from lakelens.sources.storage import materialize

# A token is treated as a stop word if its document frequency exceeds the item count divided by this value.
STOP_WORD_FREQUENCY_DIVISOR = 10
# 2^12 registers give a standard error of 1.6 percent.
SKETCH_BITS = 12


def count_keywords(items: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count items per group and `keyword` (a title or body token), excluding corpus-wide stop words."""
    # Append an empty sentinel token to every item. Its count gives the total item count without a second scan.
    keyword = explode(array_append(token_set("title", "body"), "")).alias("keyword")
    mentions = items.select(*group_columns, keyword)
    counts = materialize(
        mentions.groupBy(*group_columns, "keyword").agg(count("*").alias("n_items"))
    )
    total_items = counts.filter("keyword = ''").agg(F.sum("n_items")).scalar()
    doc_frequencies = counts.groupBy("keyword").agg(F.sum("n_items").alias("total"))
    stop_words = doc_frequencies.filter(
        col("total") * STOP_WORD_FREQUENCY_DIVISOR > total_items
    ).select("keyword")
    return lookup(counts, stop_words, ["keyword"], "left_anti")


def top_keywords(
    items: DataFrame, group_columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the `top_n` keywords in each group, ranked by item count."""
    ranked = top_per_group(
        count_keywords(items, group_columns),
        group_columns,
        [desc("n_items"), "keyword"],
        top_n,
    )
    return ranked.select(*group_columns, "rank", "keyword", "n_items")


def estimate_customer_reach(
    issues: DataFrame, project_items: DataFrame, comments: DataFrame
) -> DataFrame:
    """Estimate distinct customers per token in issues and their comments, with the latest issue creation time.

    Builds one HyperLogLog sketch of customers per issue and merges the sketches per token. This avoids
    the cross product of an issue's customers and tokens.
    """
    texts = issues.select(
        "issue_id", concat_ws("\n", "title", "body").alias("text")
    ).union(comments.filter(col("parent_type") == "ISSUE").select("parent_id", "body"))
    customer_sketches = (
        project_items.dropna(subset=["issue_id", "customer_name"])
        .groupBy("issue_id")
        .agg(hll_sketch_agg("customer_name", SKETCH_BITS).alias("customers"))
        .join(issues.select("issue_id", "created_at"), "issue_id")
    )
    mentions = materialize(
        texts.select("issue_id", explode(tokens("text")).alias("keyword")).distinct()
    )
    return (
        salted_lookup(mentions, customer_sketches, ["issue_id"], "keyword")
        .groupBy("keyword")
        .agg(
            hll_sketch_estimate(hll_union_agg("customers")).alias("n_customers"),
            F.max("created_at").alias("last_created_at"),
        )
    )
