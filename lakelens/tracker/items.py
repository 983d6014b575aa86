"""Join issues and pull requests to their child records: cards, comments and timeline events.

Issue and pull request ids overlap, so items use a composite key of `item_type` (ISSUE or PR) and `item_id`.
To avoid skew from hot items, child rows are always pre-aggregated per item or joined through a lookup.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    trim,
    upper,
)

from lakelens.operators.joins import (
    count_rows_per_key,
    lookup,
    salted_lookup,
    union_all,
)
from lakelens.operators.ordered import with_row_numbers
from lakelens.operators.ranking import latest_per_key, top_per_group

ITEM_KEY_COLUMNS = ["item_type", "item_id"]
CHILD_ENTITIES = ("comments", "project_items", "timeline")


class Tracker(NamedTuple):
    """The current rows of the five silver tables."""

    issues: DataFrame
    pull_requests: DataFrame
    comments: DataFrame
    project_items: DataFrame
    timeline: DataFrame


def with_item_key(df: DataFrame) -> DataFrame:
    """Add `item_type` and `item_id` to a silver table. Child rows get the key of their parent item."""
    if "parent_id" in df.columns:
        item_type = col("parent_type")
        item_id = "parent_id"
    elif "pr_id" in df.columns:
        item_type, item_id = lit("PR"), "pr_id"
    else:
        item_type, item_id = lit("ISSUE"), "issue_id"
    return df.select(item_type.alias("item_type"), col(item_id).alias("item_id"), "*")


def estimate_rows_per_item(*children: DataFrame) -> DataFrame:
    """Estimate the row count per item across the given bronze tables.

    When silver is computed on the fly, this lets a join choose which keys to salt without computing silver twice.
    """
    item_keys = union_all(
        with_item_key(df).select(*ITEM_KEY_COLUMNS) for df in children
    )
    return count_rows_per_key(
        item_keys, [upper(trim("item_type")).alias("item_type"), "item_id"]
    )


def union_items(issues: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Union issues and pull requests into one table."""
    items = with_item_key(issues).unionByName(
        with_item_key(pull_requests), allowMissingColumns=True
    )
    return items.withColumn("assignees", coalesce("assignees", array())).drop(
        "issue_id", "pr_id"
    )


def serving_items(issues: DataFrame, project_items: DataFrame) -> DataFrame:
    """Join board cards to their issues to build the denormalized table for lists, breakdowns and lead times.

    Drafts and cards with no matching issue are excluded. `assignee` is the first element of `assignees`.
    """
    return lookup(project_items, issues, ["issue_id"]).select(
        "project_item_id",
        "issue_id",
        "repo",
        col("number").alias("issue_number"),
        "title",
        "body",
        "state",
        "status",
        "customer_name",
        "issue_type",
        "channel",
        "platform",
        get("assignees", 0).alias("assignee"),
        "assignees",
        "created_at",
        "closed_at",
    )


def get_latest_board_fields(project_items: DataFrame) -> DataFrame:
    """Return each issue's status, customer and type from its most recently updated card."""
    cards = with_item_key(project_items.filter(col("issue_id").isNotNull()))
    latest = latest_per_key(cards, ["item_id"], ["updated_at", "project_item_id"])
    return latest.select(*ITEM_KEY_COLUMNS, "status", "customer_name", "issue_type")


def count_per_item(
    children: DataFrame, count_column: str, **conditions: Column
) -> DataFrame:
    """Count comments or events per item, with an additional count column for each named condition."""
    conditional_counts = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        with_item_key(children)
        .groupBy(*ITEM_KEY_COLUMNS)
        .agg(count("*").alias(count_column), *conditional_counts)
    )


def count_item_activity(tracker: Tracker) -> DataFrame:
    """Compute `n_comments` and `n_events` in one shuffle for each item with activity. Includes orphaned rows."""
    comments = tracker.comments.select(
        "parent_type", "parent_id", lit(True).alias("is_comment")
    )
    events = tracker.timeline.select("parent_type", "parent_id", lit(False))
    is_comment = col("is_comment")
    return count_per_item(
        comments.union(events), "n_rows", n_comments=is_comment, n_events=~is_comment
    ).drop("n_rows")


def recent_comments(comments: DataFrame, n: int) -> DataFrame:
    """Collect each item's `n` latest comments, newest first, as `struct<created_at, comment_id, author, body>`."""
    latest = top_per_group(
        with_item_key(comments),
        ITEM_KEY_COLUMNS,
        [desc("created_at"), desc("comment_id")],
        n,
    )
    entries = collect_list(struct("created_at", "comment_id", "author", "body"))
    return latest.groupBy(*ITEM_KEY_COLUMNS).agg(
        sort_array(entries, asc=False).alias("recent_comments")
    )


def summarise_issue_comments(comments: DataFrame) -> DataFrame:
    """Return the comment count and the latest comment's author and body per `issue_id`."""
    latest = max_by(struct("author", "body"), struct("created_at", "comment_id"))
    return (
        comments.filter(col("parent_type") == "ISSUE")
        .groupBy(col("parent_id").alias("issue_id"))
        .agg(
            count("*").alias("n_comments"),
            latest["author"].alias("last_comment_author"),
            latest["body"].alias("last_comment_body"),
        )
    )


def build_item_details(
    tracker: Tracker, n_recent_comments: int = 5, counts: DataFrame | None = None
) -> DataFrame:
    """Build one row per issue and pull request with its labels, board fields, counts and latest comments.

    Pass a materialized result of `count_item_activity` as `counts` to avoid recomputing it.
    """
    details = union_items(tracker.issues, tracker.pull_requests).select(
        *ITEM_KEY_COLUMNS,
        "repo",
        "number",
        "title",
        "body",
        "state",
        "author",
        "created_at",
        "closed_at",
        "merged_at",
        "lead_time",
        "labels",
        "assignees",
    )
    if counts is None:
        count_dfs = [
            count_per_item(tracker.comments, "n_comments"),
            count_per_item(tracker.timeline, "n_events"),
        ]
    else:
        count_dfs = [counts]
    for df in (
        get_latest_board_fields(tracker.project_items),
        *count_dfs,
        recent_comments(tracker.comments, n_recent_comments),
    ):
        details = details.join(df, ITEM_KEY_COLUMNS, "left")
    details = details.withColumn(
        "recent_comments", coalesce("recent_comments", array())
    )
    activity_columns = ["n_comments", "recent_comments", "n_events"]
    return details.select(
        *details.drop(*activity_columns).columns, *activity_columns
    ).fillna(0, ["n_comments", "n_events"])


def with_comment_ids_only(details: DataFrame) -> DataFrame:
    """Replace `recent_comments` with `recent_comment_ids` in the item details table."""
    with_ids = details.withColumn("recent_comments", col("recent_comments.comment_id"))
    return with_ids.withColumnRenamed("recent_comments", "recent_comment_ids")


def item_timelines(
    items: DataFrame, timeline: DataFrame, rows_per_item: DataFrame | None = None
) -> DataFrame:
    """Return the events of each item from `union_items`, numbered chronologically."""
    events = salted_lookup(
        with_item_key(timeline),
        items.select(*ITEM_KEY_COLUMNS, "repo", "number"),
        ITEM_KEY_COLUMNS,
        "event_uid",
        sizes=rows_per_item,
    )
    columns = ["repo", "number", "event_uid", "event_type", "detail", "created_at"]
    numbered = with_row_numbers(
        events.select(*ITEM_KEY_COLUMNS, *columns),
        ITEM_KEY_COLUMNS,
        ["created_at", "event_uid"],
        "event_no",
    )
    return numbered.select(*ITEM_KEY_COLUMNS, "event_no", *columns)


def find_orphans(tracker: Tracker, rows_per_item: DataFrame | None = None) -> DataFrame:
    """Find comments, events and cards that reference a missing parent. Null foreign keys are allowed."""
    primary_keys = {
        "comments": "comment_id",
        "timeline": "event_uid",
        "project_items": "project_item_id",
    }
    children = union_all(
        with_item_key(getattr(tracker, name))
        .filter(isnotnull("item_id"))
        .select(
            lit(name).alias("child_table"),
            col(key).cast("string").alias("child_id"),
            *ITEM_KEY_COLUMNS,
        )
        for name, key in primary_keys.items()
    )
    parents = union_items(tracker.issues, tracker.pull_requests).select(
        *ITEM_KEY_COLUMNS
    )
    return salted_lookup(
        children, parents, ITEM_KEY_COLUMNS, "child_id", "left_anti", rows_per_item
    ).selectExpr(
        "child_table", "child_id", "item_type as parent_type", "item_id as parent_id"
    )
