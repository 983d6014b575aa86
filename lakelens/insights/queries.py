"""Predefined account reports over the tables in a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakelens.customers.queries import (
    contract_headroom,
    contracts_silver,
    current_contracts,
    usage_silver,
)
from lakelens.functions.times import Period
from lakelens.insights import accounts, history, summaries
from lakelens.insights.similar_cases import find_similar_cases
from lakelens.search.queries import accepted_requests
from lakelens.sources.raw import REPORT_YEAR, RUN_DATE
from lakelens.tracker.queries import (
    comments_silver,
    read_current,
    serving_items,
    timeline_silver,
)


def customer_risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers at risk due to overuse or repeated incidents."""
    return accounts.build_risk_view(
        contract_headroom(spark, data_dir), serving_items(spark, data_dir), RUN_DATE
    )


def customer_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly account report for sales."""
    customers = current_contracts(spark, data_dir)
    usage = usage_silver(spark, data_dir)
    return accounts.build_monthly_report(
        customers, usage, serving_items(spark, data_dir), REPORT_YEAR.first.year
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ordered contract, usage and case events with point-in-time quota, usage and open items."""
    contracts = contracts_silver(spark, data_dir)
    usage = usage_silver(spark, data_dir)
    return history.build_customer_history(
        contracts, usage, serving_items(spark, data_dir)
    )


def top_customer_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents of the top ten customers by incident count in the last quarter."""
    items = serving_items(spark, data_dir)
    comments = comments_silver(spark, data_dir)
    quarter = Period(date(2025, 10, 1), date(2025, 12, 31), whole_last_day=True)
    return accounts.get_top_customer_incidents(items, comments, quarter)


def segment_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top keywords for each customer sector."""
    return accounts.get_top_sector_keywords(
        current_contracts(spark, data_dir), serving_items(spark, data_dir)
    )


def similar_case_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current issues that best match each search request."""
    silver_tables = (
        read_current(spark, data_dir, entity)
        for entity in ("issues", "project_items", "comments")
    )
    return find_similar_cases(accepted_requests(spark, data_dir), *silver_tables)


def issue_history_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short text summary of each customer's issue history."""
    comments = comments_silver(spark, data_dir)
    timeline = timeline_silver(spark, data_dir)
    return summaries.build_history_summaries(
        serving_items(spark, data_dir), comments, timeline
    )
