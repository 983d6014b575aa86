"""Customer lakehouse pipeline: spreadsheet exports to bronze, silver and gold.

A dataset's namespace in a layer is the folder `<location>/<dataset>`. The first write creates it and its tables.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lakelens.customers import cleaning
from lakelens.customers.master import customer_master
from lakelens.customers.revenue import rank_contracts_by_storage
from lakelens.customers.usage import usage_growth
from lakelens.functions.cells import is_calendar_month
from lakelens.operators.joins import union_all
from lakelens.session import run_concurrently
from lakelens.sources import raw, sheets, storage
from lakelens.sources.tables import MonthlyTable, PartitionedTable, SnapshotTable

USAGE_SCHEMA = "usage_month string, domain string, mail_count int, usage_bytes bigint, active_users int, written_on date"
CONTRACTS_SCHEMA = (
    "id int, contract_status string, customer_name string, domain string, public_sector_type string, "
    "csp string, contract_gb int, contract_users int, open_date date, contract_date date"
)
CONTACTS_SCHEMA = (
    "domain string, contact_name string, email string, is_current_contact boolean"
)
CUSTOMER_MASTER_SCHEMA = (
    "customer_name string, domain string, contract_status string, csp string, public_sector_type string, "
    "contract_gb int, contract_users int, open_date date, contract_date date, total_contacts bigint, "
    "active_contacts bigint, latest_usage_month string, latest_usage_bytes bigint, latest_active_users int"
)
USAGE_ANALYTICS_SCHEMA = (
    "domain string, usage_month string, usage_bytes bigint, active_users int, mail_count int, "
    "usage_growth_rate double, user_growth_rate double, usage_tier string"
)
REVENUE_ANALYTICS_SCHEMA = (
    "customer_name string, domain string, csp string, contract_gb int, contract_users int, "
    "revenue_rank int, revenue_tier string"
)


class RowCounts(TypedDict):
    """Row counts of a table before and after cleaning."""

    before: int
    after: int


class CustomerBronze:
    """Raw sheet rows as strings. Usage is loaded incrementally by ingest date; the other sheets are full snapshots."""

    def __init__(self, spark: SparkSession, location: str, dataset: str):
        paths = {
            sheet: raw.table_path(f"{location}/{dataset}", sheet)
            for sheet in sheets.HEADERS
        }
        self.spark = spark
        self.usage = PartitionedTable(
            spark, paths["usage_sheet"], raw.SCHEMAS["usage_sheet"], "ingest_date"
        )
        self._exports = {
            sheet: SnapshotTable(spark, paths[sheet], raw.SCHEMAS[sheet], "ingest_date")
            for sheet in ("contract_sheet", "contact_sheet")
        }

    def write(self, sheet: str, df: DataFrame, run_date: date) -> int:
        """Write an export to the run date's partition; usage rows that already have an `ingest_date` keep it."""
        if sheet in self._exports:
            return self._exports[sheet].write(df.drop("ingest_date"), run_date)
        source_date = col("ingest_date") if "ingest_date" in df.columns else lit(None)
        return self.usage.replace_partitions(
            df.withColumn("ingest_date", coalesce(source_date, lit(run_date)))
        )

    def latest_export(self, sheet: str, day: date) -> DataFrame:
        """Return the contract or contact sheet as of `day`.

        An externally written table with no date partitions, possibly using the sheet's original
        headers, is treated as a single export.
        """
        exports = self._exports[sheet]
        if storage.partition_values(self.spark, exports.path, exports.column):
            return exports.as_of(day, required=True)
        return sheets.read_parquet_export(self.spark, exports.path, sheet)


class CustomerSilver:
    """Typed usage partitioned by month, and a snapshot of contracts and contacts for each run date."""

    def __init__(self, spark: SparkSession, location: str, dataset: str):
        folder = f"{location}/{dataset}"
        self.usage = MonthlyTable(spark, f"{folder}/usage", USAGE_SCHEMA, "usage_month")
        self.contracts = SnapshotTable(
            spark, f"{folder}/contracts", CONTRACTS_SCHEMA, "ingest_date"
        )
        self.contacts = SnapshotTable(
            spark, f"{folder}/contacts", CONTACTS_SCHEMA, "ingest_date"
        )

    def store_usage(self, usage: DataFrame, run_date: date) -> int:
        """Overwrite the month partitions present in `usage`."""
        return self.usage.replace_months(usage.withColumn("written_on", lit(run_date)))

    def refresh_usage(self, new_extracts: DataFrame, run_date: date) -> int:
        """Merge newly loaded bronze rows into silver, reading and writing only the affected months."""
        new_usage = storage.materialize(cleaning.clean_usage(new_extracts))
        existing_usage = self.usage.read_months(new_usage).drop("written_on")
        return self.store_usage(
            cleaning.aggregate_peak_usage(new_usage.unionByName(existing_usage)),
            run_date,
        )

    def rewrite_usage(self) -> int:
        """Rewrite the usage table with only valid calendar months, sorted by domain so lookups can skip pages."""
        return self.usage.overwrite(
            self.usage.read().filter(is_calendar_month("usage_month")), ["domain"]
        )


class CustomerGold:
    """The three analytics tables, each with one snapshot per run date."""

    def __init__(self, spark: SparkSession, location: str, dataset: str):
        folder = f"{location}/{dataset}"
        self.customer_master = SnapshotTable(
            spark, f"{folder}/customer_master", CUSTOMER_MASTER_SCHEMA
        )
        self.usage_analytics = SnapshotTable(
            spark, f"{folder}/usage_analytics", USAGE_ANALYTICS_SCHEMA
        )
        self.revenue_analytics = SnapshotTable(
            spark, f"{folder}/revenue_analytics", REVENUE_ANALYTICS_SCHEMA
        )

    def master_as_of(self, days: Sequence[date]) -> DataFrame:
        """Return the customer master as of each given date, with that date in the `as_of` column."""
        return union_all(
            self.customer_master.as_of(day).withColumn("as_of", lit(day))
            for day in days
        )


def sheets_to_bronze(
    spark: SparkSession,
    export_folder: str,
    bronze_location: str,
    dataset: str,
    run_date: date,
) -> dict[str, int]:
    """Load the three exports unchanged. A missing column fails the job before anything is written."""
    bronze = CustomerBronze(spark, bronze_location, dataset)
    exports = {
        sheet: sheets.read_export(spark, export_folder, sheet)
        for sheet in sheets.HEADERS
    }
    writes = {
        sheet: partial(bronze.write, sheet, df, run_date)
        for sheet, df in exports.items()
    }
    return run_concurrently(spark, writes, "Sheet rows loaded")


def bronze_to_silver(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    dataset: str,
    run_date: date,
) -> dict[str, RowCounts]:
    """Clean all usage extracts and the latest contract and contact exports."""
    bronze = CustomerBronze(spark, bronze_location, dataset)
    silver = CustomerSilver(spark, silver_location, dataset)

    def build_step(
        df: DataFrame, clean: Callable, write: Callable
    ) -> Callable[[], RowCounts]:
        return lambda: RowCounts(before=df.count(), after=write(clean(df), run_date))

    read_export = partial(bronze.latest_export, day=run_date)
    steps = {
        "usage": build_step(
            bronze.usage.read(), cleaning.clean_usage, silver.store_usage
        ),
        "contracts": build_step(
            read_export("contract_sheet"),
            cleaning.clean_contracts,
            silver.contracts.write,
        ),
        "contacts": build_step(
            read_export("contact_sheet"), cleaning.clean_contacts, silver.contacts.write
        ),
    }
    return run_concurrently(spark, steps, "Customer rows cleaned")


def silver_to_gold(
    spark: SparkSession,
    silver_location: str,
    gold_location: str,
    dataset: str,
    run_date: date,
) -> dict[str, int]:
    """Write the run date's gold snapshots from all usage months and the latest contracts and contacts."""
    silver = CustomerSilver(spark, silver_location, dataset)
    gold = CustomerGold(spark, gold_location, dataset)
    contracts, contacts = (
        table.as_of(run_date, required=True)
        for table in (silver.contracts, silver.contacts)
    )
    usage = silver.usage.read()
    master = customer_master(contracts, contacts, usage)
    writes = {
        "customer_master": partial(gold.customer_master.write, master, run_date),
        "usage_analytics": partial(
            gold.usage_analytics.write, usage_growth(usage), run_date
        ),
        "revenue_analytics": partial(
            gold.revenue_analytics.write, rank_contracts_by_storage(contracts), run_date
        ),
    }
    return run_concurrently(spark, writes, "Customer gold rows")
