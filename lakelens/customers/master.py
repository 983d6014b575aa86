"""Build the customer master and compare each customer's usage with their contract quotas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from lakelens.functions.numbers import percent
from lakelens.operators.joins import lookup
from lakelens.operators.ranking import latest_per_key

BYTES_PER_GB = 10**9

# `contract_date` determines the latest contract; the other columns are deterministic tie-breakers.
CONTRACT_ORDER_COLUMNS = (
    "contract_date",
    "open_date",
    "contract_gb",
    "contract_users",
    "domain",
    "contract_status",
    "csp",
    "public_sector_type",
)


def get_latest_contracts(contracts: DataFrame) -> DataFrame:
    """Return the latest contract for each customer, regardless of status."""
    return latest_per_key(contracts, ["customer_name"], CONTRACT_ORDER_COLUMNS).select(
        "customer_name",
        "domain",
        "contract_status",
        "csp",
        "public_sector_type",
        "contract_gb",
        "contract_users",
        "open_date",
        "contract_date",
    )


def count_contacts(contacts: DataFrame) -> DataFrame:
    """Count total and active contacts per domain."""
    return contacts.groupBy("domain").agg(
        count("*").alias("total_contacts"),
        count_if("is_current_contact").alias("active_contacts"),
    )


def with_latest_usage(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Add the latest month's usage for each customer's domain, or nulls if the domain has no usage records."""
    latest = latest_per_key(usage, ["domain"], ["usage_month"]).selectExpr(
        "domain",
        "usage_month as latest_usage_month",
        "usage_bytes as latest_usage_bytes",
        "active_users as latest_active_users",
    )
    return lookup(customers, latest, ["domain"], "left").select(
        *customers.columns, *latest.columns[1:]
    )


def customer_master(
    contracts: DataFrame, contacts: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return one row per customer: the latest contract, joined on domain to contact counts and latest usage."""
    customers = get_latest_contracts(contracts)
    count_cols = ["total_contacts", "active_contacts"]
    with_contacts = lookup(
        customers, count_contacts(contacts), ["domain"], "left"
    ).fillna(0, count_cols)
    return with_latest_usage(
        with_contacts.select(*customers.columns, *count_cols), usage
    )


def compute_contract_headroom(
    customers: DataFrame, near_percent: int = 80
) -> DataFrame:
    """Compute storage and seat headroom with a state: OVER, NEAR, OK, or UNKNOWN if there is no quota or usage data."""

    def check_quota(used: Column, quota: Column) -> tuple[Column, Column, Column]:
        quota = when(quota > 0, quota).cast("decimal(20,0)")
        state = (
            when(used > quota, "OVER")
            .when(used >= quota * near_percent / 100, "NEAR")
            .when(used <= quota, "OK")
            .otherwise("UNKNOWN")
        )
        return percent(used, quota), quota - used, state

    quota_bytes = col("contract_gb").cast("long") * BYTES_PER_GB
    storage_pct, remaining_bytes, storage_state = check_quota(
        col("latest_usage_bytes"), quota_bytes
    )
    seats_pct, remaining_seats, seats_state = check_quota(
        col("latest_active_users"), col("contract_users")
    )
    return customers.select(
        "customer_name",
        "domain",
        "contract_status",
        storage_pct.alias("storage_pct"),
        (remaining_bytes.cast("double") / BYTES_PER_GB).alias("headroom_gb"),
        storage_state.alias("storage_state"),
        seats_pct.alias("seats_pct"),
        remaining_seats.cast("long").alias("headroom_users"),
        seats_state.alias("seats_state"),
    )
