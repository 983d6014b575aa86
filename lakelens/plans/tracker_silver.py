"""Tracker bronze to silver: cast, validate and upsert records by key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from lakelens.functions.times import ALL_TIME, Period
from lakelens.operators.joins import union_all
from lakelens.plans.tracker_bronze import TrackerBronze
from lakelens.session import run_concurrently
from lakelens.sources import storage
from lakelens.sources.keyed import KeyedTable
from lakelens.sources.tables import PartitionedTable
from lakelens.tracker.entities import ENTITIES, Entity
from lakelens.tracker.items import Tracker

QUARANTINE_SCHEMA = "entity string, record_id string, ingest_date date, failed_rules array<string>, record string"


class TrackerSilver:
    """The five entity tables, their three bridge tables, and the quarantine tables."""

    def __init__(self, spark: SparkSession, location: str, dataset: str):
        self.spark = spark
        self.folder = f"{location}/{dataset}"
        self.tables: dict[str, KeyedTable] = {}
        for entity in ENTITIES.values():
            bridge_schemas = {
                bridge.name: f"{entity.key} bigint, {bridge.column} string"
                for bridge in entity.bridges
            }
            for name, schema in {
                entity.name: entity.silver_schema,
                **bridge_schemas,
            }.items():
                self.tables[name] = KeyedTable(
                    spark, f"{self.folder}/{name}", schema, [entity.key]
                )

    def versions(self) -> dict[str, int]:
        """Return the current version of each entity table."""
        return {name: self.tables[name].version() for name in ENTITIES}

    def read(self) -> Tracker:
        """Read the current rows of the five entity tables."""
        return Tracker(*(self.tables[name].read() for name in ENTITIES))

    def merge(self, entity: Entity, bronze_df: DataFrame) -> int:
        """Upsert the valid bronze rows that are newer than the stored rows, and sync the bridge tables.

        The result is the same regardless of how rows are batched, ordered or replayed.
        """
        table = self.tables[entity.name]
        n_changed = table.upsert(table.newer(entity.current(bronze_df), entity.recency))
        bridge_updates = {
            bridge.name: partial(
                self.tables[bridge.name].follow,
                table,
                partial(entity.bridge_rows, bridge),
            )
            for bridge in entity.bridges
        }
        run_concurrently(self.spark, bridge_updates)
        return n_changed

    def quarantine_days(
        self, entity: Entity, bronze_df: DataFrame, days: Period = ALL_TIME
    ) -> int:
        """Overwrite the quarantine for `days` with the invalid rows. `bronze_df` must cover those days in full."""
        return self.quarantine(entity.name).replace_days(
            entity.quarantined(bronze_df), days
        )

    def quarantine(self, entity: str) -> PartitionedTable:
        """Return an entity's quarantine table, partitioned by `ingest_date`."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/quarantine/{entity}",
            QUARANTINE_SCHEMA,
            "ingest_date",
        )

    def quarantined(self) -> DataFrame:
        """Return all quarantined rows with their failed rules and original values."""
        return storage.conform_to_schema(
            union_all(self.quarantine(name).read() for name in ENTITIES),
            QUARANTINE_SCHEMA,
        )


def bronze_to_silver(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    dataset: str,
    days: Period = ALL_TIME,
) -> dict[str, int]:
    """Merge the bronze rows for `days` into silver and return the changed and quarantined row counts."""
    bronze = TrackerBronze(spark, bronze_location, dataset)
    silver = TrackerSilver(spark, silver_location, dataset)
    storage.require_path(spark, bronze.folder)
    steps = {}
    for name, entity in ENTITIES.items():
        bronze_df = bronze.records(name).read_days(days)
        steps[name] = partial(silver.merge, entity, bronze_df)
        steps[f"{name}_quarantined"] = partial(
            silver.quarantine_days, entity, bronze_df, days
        )
    return run_concurrently(spark, steps, "Silver rows written")


def merge_with_report(
    silver: TrackerSilver, entity: Entity, bronze_df: DataFrame
) -> DataFrame:
    """Merge bronze rows and return the merged table with each row's `previous` version and merge `action`.

    The action is inserted, updated, stale (the batch had no newer version of the key) or untouched.
    """
    table = silver.tables[entity.name]
    previous = table.read().select(entity.key, struct("*").alias("previous"))
    silver.merge(entity, bronze_df)
    batch_keys = entity.current(bronze_df).select(
        entity.key, lit(True).alias("was_offered")
    )
    is_same_version = struct(*entity.recency) == struct(
        *(f"previous.{name}" for name in entity.recency)
    )
    action = (
        when(col(f"previous.{entity.key}").isNull(), "inserted")
        .when(~is_same_version, "updated")
        .when(col("was_offered"), "stale")
        .otherwise("untouched")
    )
    merged = (
        table.read()
        .join(previous, entity.key, "left")
        .join(batch_keys, entity.key, "left")
    )
    return merged.withColumn("action", action).drop("was_offered")
