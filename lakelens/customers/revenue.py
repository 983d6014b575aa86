"""Revenue analytics. The sheets contain no prices, so contracted storage is used as a proxy for revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from lakelens.functions.numbers import band
from lakelens.operators.joins import lookup_with_nulls
from lakelens.operators.ordered import counter_block, with_row_numbers

# Starting rank of each tier; ranks 1-10 default to "Top 10".
RANK_TIERS = ((11, "Top 50"), (51, "Others"))


def filter_active_contracts(contracts: DataFrame) -> DataFrame:
    """Return active contracts, excluding ended and planned ones."""
    return contracts.filter(col("contract_status") == "ACTIVE")


def aggregate_revenue_by(contracts: DataFrame, group_col: str) -> DataFrame:
    """Aggregate active contract counts and sizes by `group_col`. Note that `customer_count` counts contracts."""
    return (
        filter_active_contracts(contracts)
        .groupBy(group_col)
        .agg(
            count("*").alias("customer_count"),
            F.sum("contract_gb").alias("total_contract_gb"),
            F.sum("contract_users").alias("total_contract_users"),
            avg("contract_gb").alias("avg_contract_gb"),
        )
    )


def rank_contracts_by_storage(contracts: DataFrame) -> DataFrame:
    """Dense-rank active contracts by storage (descending, nulls last) and assign a tier to each rank.

    Only the distinct storage sizes are ranked; the ranks are then joined back to the contracts.
    """
    active_df = filter_active_contracts(contracts)
    sort_key = coalesce(-col("contract_gb").cast("long"), lit(2**32))
    sizes_df = active_df.select("contract_gb").distinct()
    ranks_df = with_row_numbers(
        sizes_df, [], [sort_key], "revenue_rank", counter_block(sort_key)
    )
    return lookup_with_nulls(active_df, ranks_df, ["contract_gb"]).select(
        "customer_name",
        "domain",
        "csp",
        "contract_gb",
        "contract_users",
        col("revenue_rank").cast("int"),
        band(col("revenue_rank"), RANK_TIERS, "Top 10").alias("revenue_tier"),
    )
