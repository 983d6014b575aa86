"""Run each streaming job over a dataset directory until all input is processed, and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, unix_micros

from lakelens.functions.times import Period
from lakelens.operators.joins import union_all
from lakelens.plans.tracker_bronze import land_records
from lakelens.plans.tracker_silver import TrackerSilver
from lakelens.search.hybrid import Collection
from lakelens.sources.landing import LandingZone
from lakelens.sources.raw import read_table, stream_table
from lakelens.sources.storage import create_scratch_folder
from lakelens.streaming.conversations import BudgetAlerts, MessageStore
from lakelens.streaming.search import SearchResponder
from lakelens.streaming.tracker import CardStatusCounts, start_landing_to_silver
from lakelens.tracker.entities import ENTITIES, Entity
from lakelens.tracker.queries import read_bronze


def _run_until_caught_up(
    job_type: type, spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"))
    job.start(stream_table(spark, data_dir, table)).awaitTermination()
    return job.read()


def _split_by_time(df: DataFrame, time_column: str) -> list[DataFrame]:
    epoch_micros = unix_micros(time_column)
    median = df.agg(percentile_approx(epoch_micros, 0.5)).first()[0]
    return [df.filter(epoch_micros <= median), df.filter(epoch_micros > median)]


def stream_token_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message at which each conversation exceeded the token budget."""
    return _run_until_caught_up(BudgetAlerts, spark, data_dir, "chat_log")


def stream_customer_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count board cards per customer and status."""
    return _run_until_caught_up(CardStatusCounts, spark, data_dir, "raw_project_items")


def stream_conversation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chat log, restarting the stream halfway, and return the current messages."""
    chat_log = read_table(spark, data_dir, "chat_log")
    store = MessageStore(spark, create_scratch_folder(spark, "stream"))
    return store.replay(_split_by_time(chat_log, "ts"))


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search requests, restarting the stream halfway, and return the responses."""
    requests, chunks = (
        read_table(spark, data_dir, name)
        for name in ("search_requests", "chunk_vectors")
    )
    batches = _split_by_time(requests, "requested_at")
    collection = Collection.of(chunks).with_keyword_index(
        create_scratch_folder(spark, "keyword-index")
    )
    return SearchResponder(
        spark, create_scratch_folder(spark, "stream"), collection
    ).replay(batches)


def stream_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the records in two batches, stream each into silver, and return every stored record's version."""
    zone = LandingZone(spark, create_scratch_folder(spark, "landing"))
    silver = TrackerSilver(spark, create_scratch_folder(spark, "silver"), "tracker")
    bronze_tables = {name: read_bronze(spark, data_dir, name) for name in ENTITIES}
    split_date = date(2025, 6, 30)
    for period in (Period(last=split_date), Period.after(split_date)):
        land_records(spark, bronze_tables, zone.location, period)
        for query in start_landing_to_silver(zone, silver):
            query.awaitTermination()
    return union_all(_record_versions(silver, entity) for entity in ENTITIES.values())


def _record_versions(silver: TrackerSilver, entity: Entity) -> DataFrame:
    records = silver.tables[entity.name].read()
    n_labels = lit(0).cast("long")
    for bridge in entity.bridges:
        if bridge.array == "labels":
            label_counts = silver.tables[bridge.name].read().groupBy(entity.key).count()
            records = records.join(label_counts, entity.key, "left")
            n_labels = coalesce("count", n_labels)
    return records.select(
        lit(entity.name).alias("entity"),
        col(entity.key).cast("string").alias("record_id"),
        col("updated_at" if "updated_at" in records.columns else "created_at").alias(
            "version_at"
        ),
        "ingest_date",
        n_labels.alias("n_labels"),
    )
