"""Account reports combining usage and support history. Items are joined to customers on exact `customer_name`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from lakelens.customers.cleaning import USAGE_MEASURES
from lakelens.functions.times import Period, utc_month
from lakelens.operators.joins import lookup, salted_lookup
from lakelens.operators.ranking import top_per_group, top_rows
from lakelens.sources.storage import materialize
from lakelens.tracker.entities import INCIDENT
from lakelens.tracker.items import summarise_issue_comments
from lakelens.tracker.keywords import count_keywords
from lakelens.tracker.measures import days_to_close


def build_risk_view(
    headroom: DataFrame,
    items: DataFrame,
    as_of: date,
    lookback_days: int = 90,
    min_incidents: int = 2,
) -> DataFrame:
    """Flag customers who exceed their contract or had repeated incidents in the `lookback_days` before `as_of`."""
    lookback_period = Period(
        as_of - timedelta(days=lookback_days),
        as_of - timedelta(days=1),
        whole_last_day=True,
    )
    is_recent = lookback_period.holds_instant(col("created_at"))
    item_stats_df = items.groupBy("customer_name").agg(
        count("*").alias("n_items"),
        count_if(col("state") == "OPEN").alias("n_open"),
        count_if((col("issue_type") == INCIDENT) & is_recent).alias(
            "n_recent_incidents"
        ),
        F.max("created_at").alias("last_created_at"),
    )
    is_over_quota = (col("storage_state") == "OVER") | (col("seats_state") == "OVER")
    return (
        headroom.select(
            "customer_name", "contract_status", "storage_state", "seats_state"
        )
        .join(item_stats_df, "customer_name", "left")
        .fillna(0, ["n_items", "n_open", "n_recent_incidents"])
        .withColumn(
            "at_risk", is_over_quota | (col("n_recent_incidents") >= min_incidents)
        )
    )


def build_monthly_report(
    customers: DataFrame, usage: DataFrame, items: DataFrame, year: int
) -> DataFrame:
    """Return one row per customer and month of `year` with usage, opened and closed item counts and mean lead time."""
    open_event = struct(
        utc_month("created_at").alias("report_month"), lit(True).alias("is_opening")
    )
    close_event = struct(
        utc_month("closed_at").alias("report_month"), lit(False).alias("is_opening")
    )
    lead_time_days = when(~col("is_opening"), days_to_close())
    activity_df = (
        items.select("*", inline(array(open_event, close_event)))
        .groupBy("customer_name", "report_month")
        .agg(
            count_if("is_opening").alias("n_opened"),
            count_if(col("is_opening") & (col("issue_type") == INCIDENT)).alias(
                "n_incidents"
            ),
            count(lead_time_days).alias("n_closed"),
            avg(lead_time_days).alias("avg_days"),
        )
    )
    months = lit([f"{year}-{month:02}" for month in range(1, 13)])
    month_spine_df = customers.select(
        "customer_name", "domain", explode(months).alias("report_month")
    )
    monthly_usage_df = usage.withColumnRenamed("usage_month", "report_month")
    return (
        lookup(month_spine_df, monthly_usage_df, ["domain", "report_month"], "left")
        .join(activity_df, ["customer_name", "report_month"], "left")
        .fillna(0, ["n_opened", "n_incidents", "n_closed"])
        .select(
            "customer_name", "report_month", *USAGE_MEASURES, *activity_df.columns[2:]
        )
    )


def get_top_customer_incidents(
    items: DataFrame, comments: DataFrame, period: Period, top_n: int = 10
) -> DataFrame:
    """List incidents created in `period`, each with its latest comment, for the `top_n` customers by incident count."""
    incidents_df = items.filter(
        (col("issue_type") == INCIDENT)
        & isnotnull("customer_name")
        & period.holds_instant(col("created_at"))
    )
    counts_df = incidents_df.groupBy("customer_name").agg(
        count("*").alias("n_incidents")
    )
    top_customers_df = top_rows(
        counts_df, [desc("n_incidents"), "customer_name"], top_n, "customer_rank"
    )
    matched_df = incidents_df.join(broadcast(top_customers_df), "customer_name")
    return lookup(
        matched_df, summarise_issue_comments(comments), ["issue_id"], "left"
    ).select(
        "customer_rank",
        "customer_name",
        "n_incidents",
        "project_item_id",
        "repo",
        "issue_number",
        "title",
        "status",
        "created_at",
        coalesce("n_comments", lit(0)).alias("n_comments"),
        "last_comment_author",
        "last_comment_body",
    )


def get_top_sector_keywords(
    customers: DataFrame, items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` keywords per sector, ranked by the number of customers that mention them."""
    sectors_df = customers.select("customer_name", "public_sector_type")
    keyword_counts_df = (
        salted_lookup(
            materialize(count_keywords(items, ["customer_name"])),
            sectors_df,
            ["customer_name"],
            "keyword",
        )
        .groupBy("public_sector_type", "keyword")
        .agg(count("*").alias("n_customers"), F.sum("n_items").alias("n_items"))
    )
    order_by = [desc("n_customers"), desc("n_items"), "keyword"]
    ranked_df = top_per_group(
        keyword_counts_df, ["public_sector_type"], order_by, top_n
    )
    return ranked_df.select(
        "public_sector_type", "rank", "keyword", "n_customers", "n_items"
    )
