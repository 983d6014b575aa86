"""Factories for synthetic bronze tracker records with sensible defaults."""

from datetime import date

from lakelens.tracker.entities import ENTITIES
from lakelens.tracker.items import Tracker
from tests.support import table


def day(day_of_month: int) -> date:
    return date(2025, 1, day_of_month)


def timestamp_for_day(day_of_month: int) -> str:
    return f"{day(day_of_month)}T00:00:00Z"


def _make_item(number: int, on: int) -> dict:
    time_fields = {
        "created_at": timestamp_for_day(1),
        "updated_at": timestamp_for_day(on),
        "ingest_date": day(on),
    }
    return {"repo": "o/r", "number": number, "state": "open", **time_fields}


def issue(key: int, on: int = 1, **fields) -> dict:
    return {"issue_id": key, **_make_item(key, on), **fields}


def make_pull_request(key: int, on: int = 1, **fields) -> dict:
    return {"pr_id": key, **_make_item(100 + key, on), **fields}


def make_comment(key: int, parent_id: int | None, on: int = 1, **fields) -> dict:
    time_fields = {
        "created_at": timestamp_for_day(on),
        "updated_at": timestamp_for_day(on),
        "ingest_date": day(on),
    }
    return {
        "comment_id": key,
        "parent_type": "ISSUE",
        "parent_id": parent_id,
        **time_fields,
        **fields,
    }


def card(key: int, issue_id: int | None, on: int = 1, **fields) -> dict:
    return {
        "project_item_id": key,
        "issue_id": issue_id,
        "updated_at": timestamp_for_day(on),
        "ingest_date": day(on),
        **fields,
    }


def make_event(key: str, parent_id: int, on: int = 1, **fields) -> dict:
    time_fields = {"created_at": timestamp_for_day(on), "ingest_date": day(on)}
    return {
        "event_uid": key,
        "parent_type": "ISSUE",
        "parent_id": parent_id,
        **time_fields,
        **fields,
    }


def bronze(spark, records: list[dict]) -> dict:
    """Build one bronze DataFrame per entity, matching each record's first field name to the entity's key column."""
    return {
        name: table(
            spark,
            f"raw_{name}",
            [record for record in records if next(iter(record)) == entity.key],
        )
        for name, entity in ENTITIES.items()
    }


def silver(spark, records: list[dict]) -> Tracker:
    return Tracker(
        *(ENTITIES[name].current(df) for name, df in bronze(spark, records).items())
    )
