"""Queries that run each job on a dataset folder, write to scratch storage, and return the output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get_json_object,
    input_file_block_start,
    input_file_name,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
)
from lakelens.customers.cleaning import clean_usage
from lakelens.customers.master import customer_master
from lakelens.customers.queries import contacts_silver, contracts_silver, usage_silver
from lakelens.documents.chunking import chunk_documents
from lakelens.documents.embedding import HASHING_ENCODER, build_word_vector_encoder
from lakelens.functions.times import ALL_TIME, Period
from lakelens.operators.joins import union_all
from lakelens.plans import conversations, customer, tracker_bronze, tracker_silver
from lakelens.plans.vector_sync import VectorStore
from lakelens.session import run_concurrently
from lakelens.sources.landing import LandingZone
from lakelens.sources.raw import RUN_DATE, location_and_dataset, read_table
from lakelens.sources.storage import materialize, create_scratch_folder
from lakelens.tracker.entities import ENTITIES, ISSUES
from lakelens.tracker.items import (
    Tracker,
    build_item_details,
    estimate_rows_per_item,
    with_comment_ids_only,
)
from lakelens.tracker.queries import read_bronze, read_current

# Dates of the earlier runs that the incremental jobs use as a baseline.
MID_YEAR_RUN_DATE = date(2025, 7, 1)
AUTUMN_RUN_DATE = date(2025, 10, 2)


def _build_customer_silver(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    bronze_location, dataset = location_and_dataset(data_dir)
    silver_location = create_scratch_folder(spark, "silver")
    customer.bronze_to_silver(
        spark, bronze_location, silver_location, dataset, RUN_DATE
    )
    return silver_location, dataset


def _build_tracker_silver(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    bronze_location, dataset = location_and_dataset(data_dir)
    silver_location = create_scratch_folder(spark, "silver")
    tracker_silver.bronze_to_silver(spark, bronze_location, silver_location, dataset)
    return silver_location, dataset


def _read_by_ingest_date(
    spark: SparkSession, data_dir: str, table: str, days: Period
) -> DataFrame:
    return read_table(spark, data_dir, table).filter(
        days.holds_date(col("ingest_date"))
    )


def _read_tracker(spark: SparkSession, data_dir: str) -> Tracker:
    return Tracker(*(read_current(spark, data_dir, name) for name in ENTITIES))


def customer_bronze_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the three sheets into silver and return silver usage."""
    return (
        customer.CustomerSilver(spark, *_build_customer_silver(spark, data_dir))
        .usage.read()
        .drop("written_on")
    )


def customer_silver_to_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then the three gold snapshots, and return the customer master."""
    (silver_location, dataset), gold_location = _build_customer_silver(
        spark, data_dir
    ), create_scratch_folder(spark, "gold")
    customer.silver_to_gold(spark, silver_location, gold_location, dataset, RUN_DATE)
    return customer.CustomerGold(spark, gold_location, dataset).customer_master.as_of(
        RUN_DATE
    )


def usage_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver usage as of mid-year, merge the later loads, and return it with each row's run date."""
    read_extracts = partial(_read_by_ingest_date, spark, data_dir, "usage_sheet")
    silver = customer.CustomerSilver(
        spark, create_scratch_folder(spark, "silver"), "customers"
    )
    silver.store_usage(
        clean_usage(read_extracts(Period(last=MID_YEAR_RUN_DATE))), MID_YEAR_RUN_DATE
    )
    silver.refresh_usage(read_extracts(Period.after(MID_YEAR_RUN_DATE)), RUN_DATE)
    return silver.usage.read()


def usage_table_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver usage, rewrite it sorted, and return each month's row count, domain range and unsorted count."""
    silver = customer.CustomerSilver(
        spark, create_scratch_folder(spark, "silver"), "customers"
    )
    silver.store_usage(usage_silver(spark, data_dir), RUN_DATE)
    silver.rewrite_usage()
    file_split = struct(input_file_name(), input_file_block_start())
    split_window = Window.partitionBy("file_part").orderBy("position")
    return (
        silver.usage.read()
        .withColumns(
            {"file_part": file_split, "position": monotonically_increasing_id()}
        )
        .withColumn("is_unsorted", lag("domain").over(split_window) > col("domain"))
        .groupBy("usage_month")
        .agg(
            count("*").alias("n_rows"),
            F.min("domain").alias("min_domain"),
            F.max("domain").alias("max_domain"),
            count_if("is_unsorted").alias("n_unsorted"),
        )
    )


def customer_master_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three quarterly snapshots of the customer master and return it as of three past dates."""
    gold = customer.CustomerGold(
        spark, create_scratch_folder(spark, "gold"), "customers"
    )
    contracts = contracts_silver(spark, data_dir)
    contacts = contacts_silver(spark, data_dir)

    def write_snapshot(day: date) -> int:
        usage = clean_usage(
            _read_by_ingest_date(spark, data_dir, "usage_sheet", Period(last=day))
        )
        return gold.customer_master.write(
            customer_master(contracts, contacts, usage), day
        )

    run_dates = (MID_YEAR_RUN_DATE, date(2025, 10, 1), RUN_DATE)
    run_concurrently(
        spark,
        {str(day): partial(write_snapshot, day) for day in run_dates},
        "Customers per snapshot",
    )
    return gold.master_as_of(
        [date(2025, 6, 30), MID_YEAR_RUN_DATE, date(2025, 11, 15)]
    ).select(
        "as_of",
        "customer_name",
        "snapshot_date",
        "domain",
        "contract_status",
        "latest_usage_month",
        "latest_usage_bytes",
        "latest_active_users",
    )


def tracker_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all records, rerun each entity's latest day, and return line and record counts per entity and day."""
    zone = LandingZone(spark, create_scratch_folder(spark, "landing"))

    def land_and_rerun(name: str) -> DataFrame:
        extracted = {name: read_bronze(spark, data_dir, name)}
        tracker_bronze.land_records(spark, extracted, zone.location)
        for day in zone.days(name)[-1:]:
            tracker_bronze.land_records(
                spark, extracted, zone.location, Period(day, day)
            )
        return zone.lines(name).select(
            lit(name).alias("entity"),
            col("ingest_date").alias("landing_date"),
            get_json_object("line", f"$.{ENTITIES[name].key}").alias("record_id"),
        )

    lines = run_concurrently(
        spark, {name: partial(land_and_rerun, name) for name in ENTITIES}
    )
    return (
        union_all(lines.values())
        .groupBy("entity", "landing_date")
        .agg(
            count("*").alias("n_lines"), count_distinct("record_id").alias("n_records")
        )
    )


def tracker_bronze_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all bronze rows into the eight silver tables and return silver issues."""
    silver = tracker_silver.TrackerSilver(
        spark, *_build_tracker_silver(spark, data_dir)
    )
    return silver.tables["issues"].read().drop("updated_at_text", "labels", "assignees")


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all bronze rows against the data quality rules and return the quarantined violations."""
    silver = tracker_silver.TrackerSilver(
        spark, create_scratch_folder(spark, "silver"), "tracker"
    )
    checks = {
        name: partial(
            silver.quarantine_days, entity, read_bronze(spark, data_dir, name)
        )
        for name, entity in ENTITIES.items()
    }
    run_concurrently(spark, checks, "Rows quarantined")
    return silver.quarantined().drop("record")


def issues_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver issues as of `AUTUMN_RUN_DATE`, merge the later rows, and return each issue's merge action."""
    read_issues = partial(_read_by_ingest_date, spark, data_dir, "raw_issues")
    silver = tracker_silver.TrackerSilver(
        spark, create_scratch_folder(spark, "silver"), "tracker"
    )
    silver.merge(ISSUES, read_issues(Period(last=AUTUMN_RUN_DATE)))
    report = tracker_silver.merge_with_report(
        silver, ISSUES, read_issues(Period.after(AUTUMN_RUN_DATE))
    )
    previous_state = col("previous.state").alias("previous_state")
    return report.select(
        "issue_id",
        "action",
        previous_state,
        "state",
        "title",
        "updated_at",
        "ingest_date",
    )


def conversation_log_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat log's edits and deletions and return the snapshot of current messages."""
    silver_location = create_scratch_folder(spark, "silver")
    conversations.apply_log(
        read_table(spark, data_dir, "chat_log"), silver_location, "chat", RUN_DATE
    )
    return (
        conversations.messages_table(spark, silver_location, "chat")
        .as_of(RUN_DATE)
        .drop("snapshot_date")
    )
