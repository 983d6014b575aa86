"""Customer segmentation for marketing."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
)

from lakelens.customers.usage import usage_tier
from lakelens.operators.clustering import assign_clusters, with_cluster_size
from lakelens.sources.storage import materialize

SIZE_COLUMNS = (
    "contract_gb",
    "contract_users",
    "latest_usage_bytes",
    "latest_active_users",
)


def build_marketing_segments(customers: DataFrame) -> DataFrame:
    """Aggregate customer counts, active contacts and contracted storage by sector and usage tier."""
    tier = usage_tier(col("latest_usage_bytes")).alias("usage_tier")
    return customers.groupBy("public_sector_type", tier).agg(
        count("*").alias("n_customers"),
        count_if(col("contract_status") == "ACTIVE").alias("n_active"),
        F.sum("active_contacts").alias("active_contacts"),
        coalesce(F.sum("contract_gb"), lit(0)).alias("total_contract_gb"),
    )


def cluster_peer_groups(customers: DataFrame, n_groups: int = 8) -> DataFrame:
    """Cluster customers with k-means, including only those whose `SIZE_COLUMNS` are all positive.

    Sizes span orders of magnitude, so the features are log-transformed and standardised.
    """
    valid_df = customers.filter(" and ".join(f"{name} > 0" for name in SIZE_COLUMNS))
    log_sizes_df = materialize(
        valid_df.select(
            "customer_name", *(ln(name).alias(name) for name in SIZE_COLUMNS)
        )
    )
    stats = log_sizes_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in SIZE_COLUMNS)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(SIZE_COLUMNS, stats)
    ]
    features_df = log_sizes_df.select(
        "customer_name", array_to_vector(array(*z_scores)).alias("features")
    )
    return with_cluster_size(
        assign_clusters(features_df, n_groups, "peer_group"), "peer_group", "group_size"
    )
