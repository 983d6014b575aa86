"""Lead time and SLA metrics for serving items."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from lakelens.functions.numbers import percent
from lakelens.functions.times import (
    ALL_TIME,
    DAY_MILLIS,
    Period,
    utc_midnight,
    millis_between,
    utc_date,
    utc_quarter,
)
from lakelens.operators.ordered import with_row_numbers
from lakelens.tracker.entities import BUG, DONE, GENERAL, IMPROVEMENT, INCIDENT
from lakelens.tracker.measures import (
    along_axes,
    by_dimensions,
    days_to_close,
    is_resolved,
)

TARGET_DAYS = {INCIDENT: 1, BUG: 7, GENERAL: 7, IMPROVEMENT: 30}


def _filter_resolved_in_period(items: DataFrame, closed_period: Period) -> DataFrame:
    resolved = items.filter(
        is_resolved() & closed_period.holds_instant(col("closed_at"))
    )
    return resolved.withColumn("days", days_to_close())


def _lead_time_aggregates() -> list[Column]:
    return [
        count("*").alias("n_items"),
        avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    ]


def compute_overall_stats(
    items: DataFrame, closed_period: Period = ALL_TIME
) -> DataFrame:
    """Return the count and mean, min and max lead time (whole days) of resolved items, or no row if there are none."""
    return (
        _filter_resolved_in_period(items, closed_period)
        .agg(*_lead_time_aggregates())
        .filter("n_items > 0")
    )


def compute_stats_by_axis(
    items: DataFrame, axes: Sequence[str], closed_period: Period = ALL_TIME
) -> DataFrame:
    """Compute lead time statistics per category of each axis, ranked by descending mean."""
    stats = (
        along_axes(_filter_resolved_in_period(items, closed_period), axes)
        .groupBy("axis", "category")
        .agg(*_lead_time_aggregates())
    )
    ranked = with_row_numbers(
        stats, ["axis"], [desc("avg_days"), asc_nulls_last("category")], "rank"
    )
    return ranked.select(
        "axis", "category", col("rank").cast("int"), *stats.columns[2:]
    )


def compute_mean_calendar_days(
    items: DataFrame, dimensions: Sequence[str], closed_period: Period = ALL_TIME
) -> DataFrame:
    """Compute mean calendar days to close for items marked done on the board, regardless of issue state."""
    closed_date = utc_date("closed_at")
    done_items = items.filter(
        (col("status") == DONE)
        & closed_date.isNotNull()
        & closed_period.holds_date(closed_date)
    )
    days = datediff(closed_date, utc_date("created_at"))
    return by_dimensions(done_items, dimensions).agg(
        count("*").alias("cnt"), avg(days).alias("avg_days")
    )


def compute_percentiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 lead time in days per closing quarter and type. The rank error is 1 / accuracy."""
    percentiles = (50, 90, 99)
    days = millis_between("created_at", "closed_at") / DAY_MILLIS
    estimates = percentile_approx(
        days, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        items.filter(is_resolved())
        .groupBy(utc_quarter("closed_at").alias("quarter_start"), "issue_type")
        .agg(
            count("*").alias("n_items"),
            *(estimates[i].alias(f"p{p}_days") for i, p in enumerate(percentiles)),
        )
    )


def recurring_issues(items: DataFrame, min_issues: int = 2) -> DataFrame:
    """Find customers who raised the same issue type repeatedly in a quarter. Issues with multiple cards count once."""
    issues = (
        items.dropna(subset=["customer_name", "issue_type"])
        .select(
            "customer_name",
            "issue_type",
            "issue_id",
            "created_at",
            days_to_close().alias("days"),
        )
        .distinct()
    )
    return (
        issues.groupBy(
            utc_quarter("created_at").alias("quarter_start"),
            "customer_name",
            "issue_type",
        )
        .agg(
            count("*").alias("n_issues"),
            count("days").alias("n_closed"),
            avg("days").alias("avg_days"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(col("n_issues") >= min_issues)
    )


def sla_compliance(
    items: DataFrame, as_of: date, target_days: Mapping[str, float] = TARGET_DAYS
) -> DataFrame:
    """Count each customer's items that met, breached or are still within the SLA target for their type.

    An unresolved item is in breach once its age exceeds the target. Types without a target are excluded.
    """
    target_millis = map_from_arrays(
        lit(list(target_days)),
        lit([round(days * DAY_MILLIS) for days in target_days.values()]),
    )
    elapsed_millis = millis_between(
        "created_at",
        when(is_resolved(), col("closed_at")).otherwise(utc_midnight(as_of)),
    )
    is_breached = elapsed_millis > target_millis[col("issue_type")]
    return (
        items.filter(col("issue_type").isin(*target_days))
        .groupBy("customer_name")
        .agg(
            count_if(~is_breached & is_resolved()).alias("n_met"),
            count_if(is_breached).alias("n_breached"),
            count_if(~is_breached & ~is_resolved()).alias("n_pending"),
        )
        .withColumn(
            "compliance_pct", percent(col("n_met"), col("n_met") + col("n_breached"))
        )
    )
