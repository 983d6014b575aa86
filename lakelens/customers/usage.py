"""Monthly usage analytics: growth rates, surge detection and storage forecasting.

Silver usage has one row per domain and month, so a window partitioned by domain has one row per recorded month,
regardless of how many extracts the domain has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    inline,
    lag,
    least,
    lit,
    ln,
    median,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from lakelens.customers.cleaning import USAGE_MEASURES
from lakelens.customers.master import BYTES_PER_GB
from lakelens.customers.revenue import filter_active_contracts
from lakelens.functions.cells import is_calendar_month
from lakelens.functions.numbers import band, percent, rounded_ratio
from lakelens.operators.joins import lookup

# Inclusive lower bound of each usage tier, in bytes.
USAGE_TIERS = ((10**12, "Enterprise"), (10**11, "Large"), (10**10, "Medium"))


def usage_tier(usage_bytes: Column) -> Column:
    """Map storage usage to a tier; null usage maps to `Small`."""
    return band(usage_bytes, USAGE_TIERS, "Small")


def _lag_by_month(column: Column | str) -> Column:
    return lag(column).over(Window.partitionBy("domain").orderBy("usage_month"))


def usage_growth(usage: DataFrame) -> DataFrame:
    """Compute percent growth in storage and users since the domain's previous recorded month, plus the usage tier."""

    def growth_rate(measure: str) -> Column:
        previous_value = col(f"previous_{measure}")
        delta = col(measure).cast("decimal(20,0)") - previous_value
        return when(previous_value > 0, rounded_ratio(delta * 100, previous_value))

    lag_cols = {
        f"previous_{measure}": _lag_by_month(measure)
        for measure in ("usage_bytes", "active_users")
    }
    return usage.withColumns(lag_cols).select(
        "domain",
        "usage_month",
        "usage_bytes",
        "active_users",
        "mail_count",
        growth_rate("usage_bytes").alias("usage_growth_rate"),
        growth_rate("active_users").alias("user_growth_rate"),
        usage_tier(col("usage_bytes")).alias("usage_tier"),
    )


def detect_usage_surges(
    usage: DataFrame, contracts: DataFrame, min_growth_percent: int = 50
) -> DataFrame:
    """Return sales leads: measures that surged between consecutive recorded months, with the customer to contact."""
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            _lag_by_month("usage_month").alias("previous_month"),
            _lag_by_month(measure).cast("long").alias("previous_value"),
            col(measure).cast("long").alias("current_value"),
        )
        for measure in USAGE_MEASURES
    ]
    previous_value = col("previous_value").cast("decimal(20,0)")
    delta = col("current_value") - previous_value
    surges_df = (
        usage.filter(is_calendar_month("usage_month"))
        .select("domain", "usage_month", array(*measure_structs).alias("steps"))
        .select("domain", "usage_month", inline("steps"))
        .filter(
            (previous_value > 0) & (delta * 100 >= previous_value * min_growth_percent)
        )
        .withColumn("growth_pct", percent(delta, previous_value))
    )
    owners_df = (
        filter_active_contracts(contracts)
        .groupBy("domain")
        .agg(F.min("customer_name").alias("customer_name"))
    )
    return surges_df.join(owners_df, "domain", "left")


def _month_index(month: Column) -> Column:
    return substring(month, 1, 4).try_cast("int") * 12 + substring(
        month, 6, 2
    ).try_cast("int")


def forecast_storage(
    usage: DataFrame,
    customers: DataFrame,
    cutoff_month: str,
    target_month: str,
    min_months: int = 6,
) -> DataFrame:
    """Forecast each customer's storage in `target_month` from usage history through `cutoff_month`.

    Assumes exponential growth at the median monthly rate. Each of the last three recorded months is projected
    to the target month and the median is taken, so both the rate and the baseline are robust to a single outlier.
    """
    month = _month_index(col("usage_month"))
    log_bytes = ln("usage_bytes")
    history_df = usage.filter(
        is_calendar_month("usage_month")
        & (col("usage_month") <= cutoff_month)
        & (col("usage_bytes") > 0)
    ).select(
        "domain",
        struct(month.alias("month"), log_bytes.alias("level"), "usage_bytes").alias(
            "point"
        ),
        ((log_bytes - _lag_by_month(log_bytes)) / (month - _lag_by_month(month))).alias(
            "step"
        ),
    )
    trends_df = history_df.groupBy("domain").agg(
        count("*").alias("n_months"),
        coalesce(median("step"), lit(0.0)).alias("trend"),
        F.slice(sort_array(collect_list("point"), asc=False), 1, 3).alias("recent"),
    )
    target_index = _month_index(lit(target_month))
    projections = transform(
        "recent",
        lambda point: point["level"] + col("trend") * (target_index - point["month"]),
    )
    median_projection = get(sort_array(projections), shiftright(size("recent"), 1))
    forecast_bytes = least(exp(median_projection), lit(float(2**63)))
    quota_bytes = col("contract_gb").cast("long") * BYTES_PER_GB
    return lookup(
        customers, trends_df.filter(col("n_months") >= min_months), ["domain"]
    ).select(
        "customer_name",
        "domain",
        "n_months",
        col("recent")[0]["usage_bytes"].alias("last_bytes"),
        "contract_gb",
        forecast_bytes.alias("forecast_bytes"),
        ((quota_bytes > 0) & (forecast_bytes > quota_bytes))
        .eqNullSafe(True)
        .alias("over_quota"),
    )
