"""Find related cases by cross-reference or text similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    isnotnull,
    lit,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from lakelens.functions.text import TOKEN_CHAR_PATTERN, token_set
from lakelens.operators.components import connected_components
from lakelens.operators.joins import salted_lookup, tiled_join
from lakelens.operators.set_similarity import Banding, find_similar_sets
from lakelens.sources.storage import materialize, materialize_with_count
from lakelens.tracker.items import ITEM_KEY_COLUMNS, with_item_key

CASE_MENTION_PATTERN = (
    rf"#(?<!{TOKEN_CHAR_PATTERN}#)(0|[1-9]\d*)(?!{TOKEN_CHAR_PATTERN})"
)


def _explode_case_mentions(*text_columns: str) -> Column:
    numbers = regexp_extract_all(
        lower(concat_ws("\n", *text_columns)), lit(CASE_MENTION_PATTERN), 1
    )
    return explode(array_distinct(numbers.try_cast("array<bigint>"))).alias("b")


def linked_case_groups(items: DataFrame, comments: DataFrame) -> DataFrame:
    """Group each repository's cases into connected components linked by `#number` mentions.

    A case is a distinct (repo, number) pair from `union_items`. A group is identified by its smallest number.
    """
    cases = items.select("repo", "number").distinct()
    comment_mentions = materialize(
        with_item_key(comments)
        .select(*ITEM_KEY_COLUMNS, _explode_case_mentions("body"))
        .distinct()
    )
    mentions = items.select(
        "repo", col("number").alias("a"), _explode_case_mentions("title", "body")
    ).union(
        salted_lookup(
            comment_mentions,
            items.select(*ITEM_KEY_COLUMNS, "repo", "number"),
            ITEM_KEY_COLUMNS,
            "b",
        ).select("repo", "number", "b")
    )
    edges = salted_lookup(
        materialize(mentions), cases.toDF("repo", "b"), ["repo", "b"], "a", "left_semi"
    )
    members = materialize(
        connected_components(edges, "repo").withColumnRenamed("node", "number")
    )
    groups = members.groupBy("repo", "component").agg(
        F.min("number").alias("group_number"), count("*").alias("group_size")
    )
    grouped_cases = salted_lookup(members, groups, ["repo", "component"], "number")
    return cases.join(grouped_cases, ["repo", "number"], "left").select(
        "repo",
        "number",
        coalesce("group_number", "number").alias("group_number"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def repeat_case_matches(issues: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Match each issue to earlier, closed issues with similar token sets.

    The similarity is the exact Jaccard index. Identical token sets are deduplicated before the search and always
    match. The false negative rate is 1% at the threshold and much lower for more similar pairs.
    """
    token_hashes = sort_array(
        transform(token_set("title", "body"), lambda token: xxhash64(token))
    )
    solved_created_at = when(col("state") == "CLOSED", col("created_at")).alias(
        "solved_created_at"
    )
    tokenized = issues.select(
        "issue_id",
        "created_at",
        solved_created_at,
        "lead_time",
        token_hashes.alias("members"),
    )
    tokenized, n_issues = materialize_with_count(
        tokenized.withColumn("set_id", unhex(md5(to_json("members"))))
    )
    distinct_sets = (
        tokenized.filter(size("members") > 0)
        .groupBy("set_id")
        .agg(
            first("members").alias("members"),
            F.max("created_at").alias("newest"),
            F.min("solved_created_at").alias("oldest_solved"),
        )
    )
    similar_pairs = find_similar_sets(
        distinct_sets,
        Banding.fitting(n_issues, min_similarity),
        min_similarity,
        as_right=isnotnull("oldest_solved"),
        wanted=col("right_oldest_solved") < col("left_newest"),
    )

    query_issues = tokenized.selectExpr(
        "set_id as left_set_id", "issue_id", "created_at"
    )
    closed_issues = tokenized.dropna(subset="solved_created_at").selectExpr(
        "set_id as right_set_id",
        "issue_id as solved_issue_id",
        "solved_created_at",
        "lead_time as solved_lead_time",
    )
    candidates = tiled_join(
        query_issues,
        materialize(similar_pairs),
        "left_set_id",
        "issue_id",
        "right_set_id",
    )
    return (
        tiled_join(
            candidates, closed_issues, "right_set_id", "issue_id", "solved_issue_id"
        )
        .filter(col("solved_created_at") < col("created_at"))
        .select("issue_id", "solved_issue_id", "similarity", "solved_lead_time")
    )
