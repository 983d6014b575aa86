"""Predefined customer reports over the spreadsheet tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from lakelens.customers import audit, cleaning, master, revenue, segments, usage
from lakelens.sources.raw import read_table


def usage_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed usage with one row per month and domain."""
    return cleaning.clean_usage(read_table(spark, data_dir, "usage_sheet"))


def contracts_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed contracts."""
    return cleaning.clean_contracts(read_table(spark, data_dir, "contract_sheet"))


def contacts_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed contacts."""
    return cleaning.clean_contacts(read_table(spark, data_dir, "contact_sheet"))


def current_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest contract for each customer."""
    return master.get_latest_contracts(contracts_silver(spark, data_dir))


def _customers_with_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return master.with_latest_usage(
        current_contracts(spark, data_dir), usage_silver(spark, data_dir)
    )


def usage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month storage and user growth for each domain."""
    return usage.usage_growth(usage_silver(spark, data_dir))


def usage_surge_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a domain's mail count, storage or active users grew by at least 50%."""
    return usage.detect_usage_surges(
        usage_silver(spark, data_dir), contracts_silver(spark, data_dir)
    )


def usage_overage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December 2025 storage from usage through September and flag contract overages."""
    customers = current_contracts(spark, data_dir)
    return usage.forecast_storage(
        usage_silver(spark, data_dir), customers, "2025-09", "2025-12"
    )


def revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active contracts by contracted storage."""
    return revenue.rank_contracts_by_storage(contracts_silver(spark, data_dir))


def revenue_by_csp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active contracts per cloud provider."""
    return revenue.aggregate_revenue_by(contracts_silver(spark, data_dir), "csp")


def revenue_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active contracts by public-sector type."""
    return revenue.aggregate_revenue_by(
        contracts_silver(spark, data_dir), "public_sector_type"
    ).drop("avg_contract_gb")


def contract_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's headroom or overage for storage and seats."""
    return master.compute_contract_headroom(_customers_with_usage(spark, data_dir))


def marketing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment sizes by sector and usage tier."""
    silver_dfs = (
        contracts_silver(spark, data_dir),
        contacts_silver(spark, data_dir),
        usage_silver(spark, data_dir),
    )
    return segments.build_marketing_segments(master.customer_master(*silver_dfs))


def customer_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight peer groups by contract size and usage."""
    return segments.cluster_peer_groups(_customers_with_usage(spark, data_dir))


def sheet_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable cell values for the sheet owners to correct."""
    return audit.find_unparseable_cells(
        {sheet: read_table(spark, data_dir, sheet) for sheet in audit.CELL_PARSERS}
    )
