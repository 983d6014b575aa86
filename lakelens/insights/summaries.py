"""Text summaries of each customer's support case history, for handovers and renewal meetings.

Summaries are templated from counts and quotations, so every statement can be traced to the source tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from lakelens.functions.markdown import without_markup
from lakelens.functions.text import preview
from lakelens.functions.times import utc_date
from lakelens.operators.joins import lookup
from lakelens.operators.ranking import latest_per_key
from lakelens.sources.storage import materialize
from lakelens.tracker.entities import INCIDENT
from lakelens.tracker.items import summarise_issue_comments
from lakelens.tracker.keywords import top_keywords
from lakelens.tracker.measures import days_to_close

QUOTE_LENGTH = 120


def build_history_summaries(
    items: DataFrame, comments: DataFrame, timeline: DataFrame, n_topics: int = 5
) -> DataFrame:
    """Return one row per customer in the serving items, with key metrics, recurring topics and a `summary` text.

    An issue with multiple project items for the same customer is counted once.
    """
    customer_items = items.dropna(subset="customer_name")
    issues = materialize(
        latest_per_key(
            customer_items, ["customer_name", "issue_id"], ["project_item_id"]
        )
    )
    reopened_issues = (
        timeline.filter("parent_type = 'ISSUE' and event_type = 'reopened'")
        .select(col("parent_id").alias("issue_id"), lit(True).alias("was_reopened"))
        .distinct()
    )
    activity = summarise_issue_comments(comments).join(
        reopened_issues, "issue_id", "full"
    )
    metrics = _aggregate_issue_metrics(lookup(issues, activity, ["issue_id"], "left"))
    enriched = metrics.join(
        _find_recurring_topics(issues, n_topics), "customer_name", "left"
    ).withColumns(
        {
            "topics": coalesce("topics", array()),
            "last_comment": without_markup(col("busiest.last_comment_body")),
        }
    )
    return enriched.select(
        *metrics.drop("busiest").columns,
        col("busiest.name").alias("most_discussed_issue"),
        "topics",
        _format_summary().alias("summary"),
    )


def _aggregate_issue_metrics(issues: DataFrame) -> DataFrame:
    issue_ref = concat_ws("#", "repo", "issue_number").alias("name")
    is_open = col("state") == "OPEN"
    comment_summary = struct(
        "n_comments", issue_ref, "title", "last_comment_author", "last_comment_body"
    )
    return issues.groupBy("customer_name").agg(
        count("*").alias("n_issues"),
        count_if(is_open).alias("n_open"),
        count_if(col("issue_type") == INCIDENT).alias("n_incidents"),
        count("was_reopened").alias("n_reopened"),
        coalesce(F.sum("n_comments"), lit(0)).alias("n_comments"),
        avg(days_to_close()).alias("avg_days"),
        utc_date(F.min("created_at")).alias("first_issue_on"),
        utc_date(F.max("created_at")).alias("last_issue_on"),
        F.min(when(is_open, struct("created_at", issue_ref)))["name"].alias(
            "oldest_open_issue"
        ),
        F.max(when(col("n_comments") > 0, comment_summary)).alias("busiest"),
    )


def _find_recurring_topics(issues: DataFrame, n_topics: int) -> DataFrame:
    return (
        top_keywords(issues, ["customer_name"], n_topics)
        .filter("n_items > 1")
        .groupBy("customer_name")
        .agg(
            sort_array(collect_list(struct("rank", "keyword")))["keyword"].alias(
                "topics"
            )
        )
    )


def _format_summary() -> Column:
    def format_if(condition: str, template: str, *values: Column | str) -> Column:
        return when(expr(condition), format_string(template, *values))

    first_date, last_date = (
        col(name).cast("string") for name in ("first_issue_on", "last_issue_on")
    )
    return concat_ws(
        " ",
        format_string(
            "%s raised %d issue(s) from %s to %s,",
            "customer_name",
            "n_issues",
            first_date,
            last_date,
        ),
        format_string(
            "with %d incident(s) and %d reopened.", "n_incidents", "n_reopened"
        ),
        format_if(
            "avg_days is not null", "Closing one took %.1f days on average.", "avg_days"
        ),
        format_if("n_open = 0", "None is open."),
        format_if(
            "n_open > 0",
            "Still open: %d, the oldest being %s.",
            "n_open",
            "oldest_open_issue",
        ),
        format_if(
            "size(topics) > 0", "Recurring topics: %s.", array_join("topics", ", ")
        ),
        format_if(
            "busiest is not null",
            'Most discussed is %s "%s" with %d comment(s), the last by %s: "%s"',
            "busiest.name",
            preview(col("busiest.title"), QUOTE_LENGTH),
            "busiest.n_comments",
            coalesce("busiest.last_comment_author", lit("someone unknown")),
            preview(col("last_comment"), QUOTE_LENGTH),
        ),
    )
