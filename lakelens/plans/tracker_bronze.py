"""Write extracted tracker records to the landing zone and load them into bronze unchanged."""

from collections.abc import Mapping
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelens.functions.times import ALL_TIME, Period
from lakelens.session import run_concurrently
from lakelens.sources import landing, raw, storage
from lakelens.sources.landing import LandingZone
from lakelens.sources.tables import PartitionedTable


class LoadCounts(TypedDict):
    """Counts of valid records and malformed lines loaded for an entity."""

    records: int
    broken_lines: int


class TrackerBronze:
    """Per-entity tables of raw records and malformed lines, partitioned by `ingest_date`."""

    def __init__(self, spark: SparkSession, location: str, dataset: str):
        self.spark = spark
        self.folder = f"{location}/{dataset}"

    def records(self, entity: str) -> PartitionedTable:
        """Return the bronze table of an entity."""
        path = raw.table_path(self.folder, f"raw_{entity}")
        return PartitionedTable(
            self.spark, path, raw.SCHEMAS[f"raw_{entity}"], "ingest_date"
        )

    def broken_lines(self, entity: str) -> PartitionedTable:
        """Return the dead-letter table for an entity's malformed lines."""
        path = f"{self.folder}/broken_lines/{entity}"
        return PartitionedTable(
            self.spark, path, "broken_line string, ingest_date date", "ingest_date"
        )


def land_records(
    spark: SparkSession,
    extracted: Mapping[str, DataFrame],
    landing_location: str,
    days: Period = ALL_TIME,
) -> dict[str, int]:
    """Write each entity's extracted records for `days` to the landing zone. Rerunning a day overwrites it."""
    zone = LandingZone(spark, landing_location)
    date_filter = days.holds_date(col("ingest_date"))
    steps = {
        entity: partial(zone.land, entity, df.filter(date_filter))
        for entity, df in extracted.items()
    }
    return run_concurrently(spark, steps, "Lines landed")


def landing_to_bronze(
    spark: SparkSession,
    landing_location: str,
    bronze_location: str,
    dataset: str,
    days: Period,
) -> dict[str, LoadCounts]:
    """Load the lines landed during `days` into bronze, routing malformed lines to a dead-letter table.

    Each day is a separate partition, so reloading it creates no duplicates and leaves other days unchanged.
    """
    storage.require_path(spark, landing_location)
    zone = LandingZone(spark, landing_location)
    bronze = TrackerBronze(spark, bronze_location, dataset)

    def load_entity(entity: str) -> LoadCounts:
        landed_days = zone.days(entity, days)
        parsed = landing.parse_lines(entity, zone.lines(entity, days)).persist()
        try:
            lines, observation = storage.observe_row_count(parsed)
            n_records = bronze.records(entity).replace_days(
                landing.get_valid_records(lines), landed_days
            )
            malformed = landing.broken_lines(parsed)
            # Skip the second scan if every line was valid. An empty write loses the observed line count.
            if n_records and n_records == observation.get["n_rows"]:
                malformed = malformed.limit(0)
            return LoadCounts(
                records=n_records,
                broken_lines=bronze.broken_lines(entity).replace_days(
                    malformed, landed_days
                ),
            )
        finally:
            parsed.unpersist()

    steps = {entity: partial(load_entity, entity) for entity in raw.RECORD_SCHEMAS}
    return run_concurrently(spark, steps, "Lines loaded")
