"""Register a dataset's tables as temporary views for SQL queries."""

from datetime import date

from pyspark.sql import SparkSession

from lakelens.plans.conversations import messages_table
from lakelens.plans.customer import CustomerGold, CustomerSilver
from lakelens.plans.daily import Locations
from lakelens.plans.tracker_gold import TrackerGold
from lakelens.plans.tracker_silver import TrackerSilver
from lakelens.plans.vector_sync import VectorStore


def create_views(
    spark: SparkSession, locations: Locations, dataset: str, as_of: date = date.max
) -> list[str]:
    """Create `silver_*` and `gold_*` temporary views of the tables' current state and return their names.

    `as_of` selects the snapshot for tables with daily snapshots.
    """
    customer_silver = CustomerSilver(spark, locations.silver, dataset)
    tracker_silver = TrackerSilver(spark, locations.silver, dataset)
    customer_gold = CustomerGold(spark, locations.gold, dataset)
    tracker_gold = TrackerGold(spark, locations.gold, dataset)
    vector_store = VectorStore(spark, locations.gold, dataset)
    views = {
        "silver_usage": customer_silver.usage.read(),
        "silver_contracts": customer_silver.contracts.as_of(as_of),
        "silver_contacts": customer_silver.contacts.as_of(as_of),
        **{
            f"silver_{name}": table.read()
            for name, table in tracker_silver.tables.items()
        },
        "silver_quarantine": tracker_silver.quarantined(),
        "silver_messages": messages_table(spark, locations.silver, dataset).as_of(
            as_of
        ),
        "gold_customer_master": customer_gold.customer_master.as_of(as_of),
        "gold_usage_analytics": customer_gold.usage_analytics.as_of(as_of),
        "gold_revenue_analytics": customer_gold.revenue_analytics.as_of(as_of),
        "gold_documents": tracker_gold.documents.read(),
        "gold_chunks": tracker_gold.chunks.read(),
        "gold_item_details": tracker_gold.details.read(),
        "gold_item_timelines": tracker_gold.timelines.read(),
        "gold_serving_items": tracker_gold.serving_items.read(),
        "gold_vector_collection": vector_store.vectors(),
        "gold_vector_sync_state": vector_store.state.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
