"""Build a chronological history of each customer's contracts, monthly usage and support cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_position,
    col,
    concat,
    greatest,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_date,
    when,
)

from lakelens.customers.master import CONTRACT_ORDER_COLUMNS, get_latest_contracts
from lakelens.functions.cells import is_calendar_month
from lakelens.functions.times import DAY_MILLIS
from lakelens.operators.joins import lookup, store_for_join
from lakelens.operators.ordered import with_running_aggregates
from lakelens.operators.ranking import latest_per_key
from lakelens.sources.storage import materialize

# Event types, in tie-break order for events with the same timestamp.
EVENT_TYPES = ["contract", "usage", "opened", "closed"]
QUOTA_COLUMNS = ("contract_gb", "contract_users")
USAGE_COLUMNS = ("usage_bytes", "active_users")
ITEM_COLUMNS = ("project_item_id", "issue_type", "title")


def build_customer_history(
    contracts: DataFrame, usage: DataFrame, items: DataFrame
) -> DataFrame:
    """Return numbered events per customer with a contract, with the quota, usage and open items after each event.

    Contracts take effect on their signing date and monthly usage at month end. An item's close time is clamped to be
    no earlier than its creation time. The latest contract and usage are forward-filled as whole records, so their
    null fields are preserved.
    """
    customers = store_for_join(
        get_latest_contracts(contracts).select("customer_name", "domain")
    )
    events = materialize(
        _contract_events(contracts)
        .unionByName(_usage_events(customers, usage), allowMissingColumns=True)
        .unionByName(
            _item_events(lookup(items, customers, ["customer_name"], "left_semi")),
            allowMissingColumns=True,
        )
    )
    event_type = col("event_type")
    history = with_running_aggregates(
        events,
        ["customer_name"],
        ["event_at", array_position(lit(EVENT_TYPES), event_type), "project_item_id"],
        sums={
            "event_no": lit(1),
            "open_items": when(event_type == "opened", 1)
            .when(event_type == "closed", -1)
            .otherwise(0),
        },
        maxima={
            "quota": when(event_type == "contract", struct("event_at", *QUOTA_COLUMNS)),
            "used": when(event_type == "usage", struct("event_at", *USAGE_COLUMNS)),
        },
    )
    ffill_columns = [
        *(f"quota.{name}" for name in QUOTA_COLUMNS),
        *(f"used.{name}" for name in USAGE_COLUMNS),
    ]
    return history.select(
        "customer_name",
        "event_no",
        "event_at",
        "event_type",
        *ITEM_COLUMNS,
        *ffill_columns,
        "open_items",
    )


def _event_columns(event_type: str, event_at: Column) -> list[Column]:
    return [event_at.alias("event_at"), lit(event_type).alias("event_type")]


def _start_of_day(day: Column | str) -> Column:
    return timestamp_millis(unix_date(day).cast("long") * DAY_MILLIS)


def _contract_events(contracts: DataFrame) -> DataFrame:
    dated_contracts = contracts.dropna(subset="contract_date")
    latest_per_day = latest_per_key(
        dated_contracts, ["customer_name", "contract_date"], CONTRACT_ORDER_COLUMNS
    )
    return latest_per_day.select(
        "customer_name",
        *_event_columns("contract", _start_of_day("contract_date")),
        *QUOTA_COLUMNS,
    )


def _usage_events(customers: DataFrame, usage: DataFrame) -> DataFrame:
    valid_usage = usage.filter(
        is_calendar_month("usage_month") & col("usage_month").startswith("20")
    )
    month_end = _start_of_day(
        add_months(concat("usage_month", lit("-01")).try_cast("date"), 1)
    )
    return valid_usage.join(customers, "domain").select(
        "customer_name", *_event_columns("usage", month_end), *USAGE_COLUMNS
    )


def _item_events(items: DataFrame) -> DataFrame:
    opened_event = struct(*_event_columns("opened", col("created_at")))
    closed_event = when(
        col("state") == "CLOSED",
        struct(*_event_columns("closed", greatest("closed_at", "created_at"))),
    )
    return items.select(
        "customer_name",
        *ITEM_COLUMNS,
        inline(array_compact(array(opened_event, closed_event))),
    )
