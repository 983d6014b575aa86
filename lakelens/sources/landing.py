"""The landing zone: tracker records as JSON lines under `<entity>/date=<day>/`, exactly as extracted."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct, to_json, when
from pyspark.sql.types import StructType

from lakelens.functions.json_text import has_json_type, parse_json_object
from lakelens.functions.times import ALL_TIME, Period
from lakelens.sources import storage
from lakelens.sources.raw import RECORD_SCHEMAS
from lakelens.sources.tables import PartitionedTable

LINES_SCHEMA = "line string, date date"

# Identifying fields that must be non-null for a record to be valid.
REQUIRED_FIELDS = {
    "issues": ("issue_id", "repo", "number"),
    "pull_requests": ("pr_id", "repo", "number"),
    "comments": ("comment_id",),
    "project_items": ("project_item_id",),
    "timeline": ("event_uid",),
}


@dataclass(frozen=True)
class LandingZone:
    """Reads and writes the landing files for all five entities under one location."""

    spark: SparkSession
    location: str

    def land(self, entity: str, records: DataFrame) -> int:
        """Write records partitioned by `ingest_date`, overwriting only those dates. Return the line count."""
        fields = struct(*records.drop("ingest_date").columns)
        line = to_json(fields, {"ignoreNullFields": "false"})
        lines = records.select(line.alias("line"), col("ingest_date").alias("date"))
        return self._table(entity).replace_partitions(lines)

    def days(
        self, entity: str, period: Collection[date] | Period = ALL_TIME
    ) -> list[date]:
        """List the ingested dates within `period`, oldest first."""
        return self._table(entity).days(period)

    def lines(
        self, entity: str, days: Collection[date] | Period = ALL_TIME
    ) -> DataFrame:
        """Read each raw `line` and its `ingest_date` for `days`, without scanning other partitions."""
        raw_df = (
            self._table(entity).read_days(days)
            if self.days(entity, days)
            else storage.empty_dataframe(self.spark, LINES_SCHEMA)
        )
        return raw_df.withColumnRenamed("date", "ingest_date")

    def stream_lines(self, entity: str) -> DataFrame:
        """Return the streaming equivalent of `lines`, processing each file once."""
        path = self._table(entity).path
        storage.make_folder(self.spark, path)
        return (
            storage.file_stream_reader(self.spark, LINES_SCHEMA)
            .text(path)
            .withColumnRenamed("date", "ingest_date")
        )

    def files(
        self, entity: str, days: Collection[date] | Period = ALL_TIME
    ) -> set[tuple[date, str]]:
        """Return the date and URL of each input file of `lines`, without reading the files."""
        urls = self.lines(entity, days).inputFiles()
        return {
            (date.fromisoformat(re.findall("/date=([^/]+)/", url)[-1]), url)
            for url in urls
        }

    def _table(self, entity: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.location}/{entity}",
            LINES_SCHEMA,
            "date",
            file_format="text",
        )


def parse_lines(entity: str, lines: DataFrame) -> DataFrame:
    """Parse each JSON line into a record, preserving its `ingest_date`.

    `broken_line` holds the raw text if the line is not a JSON object matching the entity's schema, otherwise null.
    A JSON type mismatch, such as a number in a string field, marks the line as malformed instead of being coerced.
    """
    fields = StructType.fromDDL(RECORD_SCHEMAS[entity])
    record = col("record")
    values = {
        field.name: record[field.name].try_cast(field.dataType).alias(field.name)
        for field in fields
    }
    is_valid = record.isNotNull()
    for field in fields:
        is_valid &= has_json_type(record[field.name], field.dataType)
    for name in REQUIRED_FIELDS[entity]:
        is_valid &= values[name].isNotNull()
    # Use a generator: Spark would inline a projection into later filters and parse the line once per field.
    parsed_df = lines.select(
        "*",
        explode(array(parse_json_object(col("line"), *fields.names))).alias("record"),
    )
    return parsed_df.select(
        *values.values(),
        "ingest_date",
        when(~is_valid, col("line")).alias("broken_line"),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records."""
    return parsed_df.filter(col("broken_line").isNull()).drop("broken_line")


def broken_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text and `ingest_date` of malformed lines."""
    return parsed_df.filter(col("broken_line").isNotNull()).select(
        "broken_line", "ingest_date"
    )
