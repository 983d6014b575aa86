"""Schemas and rules for cleaning, validating and deduplicating the five tracker entities."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    to_json,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StructType

from lakelens.functions.arrays import name_set
from lakelens.functions.cells import trimmed_or_null
from lakelens.functions.times import fractional_days, iso_timestamp, utc_date
from lakelens.operators import quality
from lakelens.operators.ranking import latest_per_key

# Board statuses: new, in progress, on hold, done. Issue types: general, improvement, incident, bug.
NEW = "신규"
IN_PROGRESS = "진행중"
ON_HOLD = "보류"
DONE = "완료"
GENERAL = "일반"
IMPROVEMENT = "개선"
INCIDENT = "장애"
BUG = "버그"


def _lower(text: Column) -> Column:
    return lower(trim(text))


def _upper(text: Column) -> Column:
    return upper(trim(text))


def _issue_state(text: Column) -> Column:
    return when(_upper(text).isin("OPEN", "CLOSED"), _upper(text))


def _pull_request_state(text: Column) -> Column:
    return when(_upper(text) == "MERGED", "CLOSED").otherwise(_issue_state(text))


@dataclass(frozen=True)
class BridgeTable:
    """A table with one row per element of an array column in its parent table."""

    name: str
    array: str
    column: str


@dataclass(frozen=True)
class Entity:
    """The bronze-to-silver definition of one tracker record type.

    `cleaners` maps column names to functions that parse or normalize them. A row is valid if all `required`
    columns are non-null after cleaning. The current version of a key is its latest valid row, ordered by
    `recency`. `finished_at` lists the candidate end timestamps for lead time, in order of precedence.
    """

    name: str
    key: str
    silver_schema: str
    cleaners: Mapping[str, Callable[[Column], Column]]
    required: tuple[str, ...]
    recency: tuple[str, ...] = ("updated_at", "ingest_date", "updated_at_text")
    finished_at: tuple[str, ...] = ()
    bridges: tuple[BridgeTable, ...] = ()

    def current(self, bronze: DataFrame) -> DataFrame:
        """Return the latest valid, typed version of each record, ignoring duplicates and stale late arrivals."""
        # Rank valid rows first and filter afterwards so Spark does not parse each timestamp twice.
        typed = bronze.withColumns(self._typed_columns).withColumn(
            "is_valid", quality.passes_rules(self._rules)
        )
        return (
            latest_per_key(typed, [self.key], ["is_valid", *self.recency])
            .filter("is_valid")
            .select(self._silver)
        )

    def quarantined(self, bronze: DataFrame) -> DataFrame:
        """Return each invalid row with its failed rules and its original values as JSON in `record`."""
        raw_json = to_json(
            struct(*bronze.drop("ingest_date").columns), {"ignoreNullFields": "false"}
        )
        return quality.find_violations(
            bronze.withColumns({**self._typed_columns, "record": raw_json}), self._rules
        ).select(
            lit(self.name).alias("entity"),
            col(self.key).cast("string").alias("record_id"),
            "ingest_date",
            "failed_rules",
            "record",
        )

    def bridge_rows(self, bridge: BridgeTable, silver: DataFrame) -> DataFrame:
        """Explode an array column of `silver` into rows for the given bridge table."""
        return silver.select(self.key, explode(bridge.array).alias(bridge.column))

    @cached_property
    def _typed_columns(self) -> dict[str, Column]:
        columns = {name: clean(col(name)) for name, clean in self.cleaners.items()}
        if "updated_at_text" in self.recency:
            columns["updated_at_text"] = col("updated_at")
        return columns

    @cached_property
    def _rules(self) -> dict[str, Column]:
        return {f"bad_{name}": isnotnull(name) for name in self.required}

    @cached_property
    def _silver(self) -> list[Column | str]:
        derived = {"created_date": utc_date("created_at")}
        if self.finished_at:
            derived["lead_time"] = fractional_days(
                "created_at", coalesce(*self.finished_at)
            )
        column_names = StructType.fromDDL(self.silver_schema).names
        return [
            derived[name].alias(name) if name in derived else name
            for name in column_names
        ]


_TIMESTAMP_CLEANERS = {"created_at": iso_timestamp, "updated_at": iso_timestamp}
_ITEM_CLEANERS = {
    **_TIMESTAMP_CLEANERS,
    "closed_at": iso_timestamp,
    "author": _lower,
    "labels": name_set,
    "assignees": name_set,
}
_ITEM_SCHEMA_PREFIX = (
    "repo string, number bigint, title string, body string, state string, author string, "
    "created_at timestamp, updated_at timestamp, closed_at timestamp"
)
_ITEM_SCHEMA_SUFFIX = "created_date date, lead_time double, ingest_date date, updated_at_text string, labels array<string>"
_CARD_FIELDS = ("status", "customer_name", "issue_type", "channel", "platform")

ISSUES = Entity(
    name="issues",
    key="issue_id",
    silver_schema=f"issue_id bigint, {_ITEM_SCHEMA_PREFIX}, {_ITEM_SCHEMA_SUFFIX}, assignees array<string>",
    cleaners={**_ITEM_CLEANERS, "state": _issue_state},
    required=("created_at", "updated_at", "state"),
    finished_at=("closed_at",),
    bridges=(
        BridgeTable("issue_labels", "labels", "label_name"),
        BridgeTable("issue_assignees", "assignees", "assignee"),
    ),
)
PULL_REQUESTS = Entity(
    name="pull_requests",
    key="pr_id",
    silver_schema=f"pr_id bigint, {_ITEM_SCHEMA_PREFIX}, merged_at timestamp, {_ITEM_SCHEMA_SUFFIX}",
    cleaners={
        **_ITEM_CLEANERS,
        "state": _pull_request_state,
        "merged_at": iso_timestamp,
    },
    required=("created_at", "updated_at", "state"),
    finished_at=("merged_at", "closed_at"),
    bridges=(BridgeTable("pr_labels", "labels", "label_name"),),
)
COMMENTS = Entity(
    name="comments",
    key="comment_id",
    silver_schema=(
        "comment_id bigint, parent_type string, parent_id bigint, author string, body string, "
        "created_at timestamp, updated_at timestamp, created_date date, ingest_date date, "
        "updated_at_text string"
    ),
    cleaners={**_TIMESTAMP_CLEANERS, "parent_type": _upper, "author": _lower},
    required=("created_at", "updated_at"),
)
PROJECT_ITEMS = Entity(
    name="project_items",
    key="project_item_id",
    silver_schema=(
        "project_item_id bigint, issue_id bigint, status string, customer_name string, issue_type string, "
        "channel string, platform string, updated_at timestamp, ingest_date date, updated_at_text string"
    ),
    cleaners={
        "updated_at": iso_timestamp,
        **dict.fromkeys(_CARD_FIELDS, trimmed_or_null),
    },
    required=("updated_at",),
)
TIMELINE = Entity(
    name="timeline",
    key="event_uid",
    silver_schema=(
        "event_uid string, parent_type string, parent_id bigint, event_type string, detail string, "
        "created_at timestamp, created_date date, ingest_date date"
    ),
    cleaners={"created_at": iso_timestamp, "parent_type": _upper},
    required=("created_at",),
    recency=("ingest_date",),
)

ENTITIES = {
    entity.name: entity
    for entity in (ISSUES, PULL_REQUESTS, COMMENTS, PROJECT_ITEMS, TIMELINE)
}
