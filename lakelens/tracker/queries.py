"""Predefined tracker reports over the bronze tables in a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from lakelens.functions.times import Period, utc_quarter
from lakelens.operators.joins import union_all
from lakelens.sources.raw import REPORT_YEAR, RUN_DATE, read_table
from lakelens.sources.storage import materialize
from lakelens.tracker import cases, items, keywords, leadtime, text_models
from lakelens.tracker.entities import (
    BUG,
    DONE,
    ENTITIES,
    IMPROVEMENT,
    IN_PROGRESS,
    INCIDENT,
    NEW,
    ON_HOLD,
)


def read_bronze(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity's raw bronze records."""
    return read_table(spark, data_dir, f"raw_{entity}")


def read_current(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Compute an entity's silver rows from bronze on the fly."""
    return (
        ENTITIES[entity]
        .current(read_bronze(spark, data_dir, entity))
        .drop("updated_at_text")
    )


def _read_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.union_items(
        read_current(spark, data_dir, "issues"),
        read_current(spark, data_dir, "pull_requests"),
    )


def _read_tracker(spark: SparkSession, data_dir: str) -> items.Tracker:
    return items.Tracker(
        *(read_current(spark, data_dir, entity) for entity in ENTITIES)
    )


def pull_requests_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each pull request, with its lead time."""
    return read_current(spark, data_dir, "pull_requests").drop("labels")


def comments_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each comment."""
    return read_current(spark, data_dir, "comments")


def project_items_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each board card."""
    return read_current(spark, data_dir, "project_items")


def timeline_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated timeline events."""
    return read_current(spark, data_dir, "timeline")


def label_assignee_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current issue label, issue assignee and pull request label."""
    return union_all(
        entity.bridge_rows(bridge, read_current(spark, data_dir, entity.name))
        .select(lit(bridge.name), "*")
        .toDF("bridge", "parent_id", "name")
        for entity in ENTITIES.values()
        for bridge in entity.bridges
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments, events and cards that reference a missing parent."""
    rows_per_item = items.estimate_rows_per_item(
        *(read_bronze(spark, data_dir, name) for name in items.CHILD_ENTITIES)
    )
    return items.find_orphans(_read_tracker(spark, data_dir), rows_per_item)


def serving_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join board cards to their issues."""
    return items.serving_items(
        read_current(spark, data_dir, "issues"), project_items_silver(spark, data_dir)
    )


def item_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, ordered timeline of each issue and pull request."""
    rows_per_item = items.estimate_rows_per_item(
        read_bronze(spark, data_dir, "timeline")
    )
    return items.item_timelines(
        _read_all_items(spark, data_dir),
        timeline_silver(spark, data_dir),
        rows_per_item,
    )


def leadtime_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time statistics for all items closed in the report year."""
    return leadtime.compute_overall_stats(serving_items(spark, data_dir), REPORT_YEAR)


def leadtime_by_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time statistics by customer, type and assignee, ranked by descending mean."""
    return leadtime.compute_stats_by_axis(
        serving_items(spark, data_dir), ["customer", "type", "assignee"], REPORT_YEAR
    )


def leadtime_by_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean calendar days to close an item per engineer."""
    return leadtime.compute_mean_calendar_days(
        serving_items(spark, data_dir), ["engineer"], REPORT_YEAR
    )


def leadtime_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lead times per quarter and type."""
    return leadtime.compute_percentiles(serving_items(spark, data_dir))


def recurring_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who raised the same issue type repeatedly in a quarter."""
    return leadtime.recurring_issues(serving_items(spark, data_dir))


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each customer's items resolved within the SLA target."""
    return leadtime.sla_compliance(serving_items(spark, data_dir), RUN_DATE)


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords per quarter and type."""
    items_with_quarter = serving_items(spark, data_dir).withColumn(
        "quarter_start", utc_quarter("created_at")
    )
    return keywords.top_keywords(items_with_quarter, ["quarter_start", "issue_type"])


def keyword_customer_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per keyword."""
    silver_tables = (
        read_current(spark, data_dir, entity)
        for entity in ("issues", "project_items", "comments")
    )
    return keywords.estimate_customer_reach(*silver_tables)


def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issues and pull requests that are linked by mentions."""
    return cases.linked_case_groups(
        _read_all_items(spark, data_dir), comments_silver(spark, data_dir)
    )


def repeat_case_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each issue to earlier, closed issues with similar text."""
    return cases.repeat_case_matches(read_current(spark, data_dir, "issues"))


def issue_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict issue types for unlabelled and last-quarter items with a model trained on earlier items."""
    return text_models.suggest_issue_types(
        serving_items(spark, data_dir), date(2025, 10, 1)
    ).suggestions


def issue_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issues by text into 40 clusters, each described by keywords."""
    return text_models.cluster_issues(read_current(spark, data_dir, "issues"))
