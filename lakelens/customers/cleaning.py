"""Parse manually entered bronze sheet rows into typed silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, when

from lakelens.functions.cells import month_label, sheet_date, whole_number, yes_or_no
from lakelens.operators.quality import drop_missing_required

# Status markers that can appear in `contract_no` instead of a number. Korean for "ended" and "planned".
TERMINATED_MARK = "종료"
SCHEDULED_MARK = "예정"
USAGE_MEASURES = {"mail_count": "int", "usage_bytes": "bigint", "active_users": "int"}


def clean_usage(sheet: DataFrame) -> DataFrame:
    """Return one row per month and domain, dropping extracts with no date or domain."""
    parsed = sheet.filter(col("extract_date").isNotNull()).select(
        month_label("extract_date").alias("usage_month"),
        trim("domain_name").alias("domain"),
        *(
            whole_number(name, data_type).alias(name)
            for name, data_type in USAGE_MEASURES.items()
        ),
    )
    return aggregate_peak_usage(drop_missing_required(parsed, ["domain"]))


def aggregate_peak_usage(usage: DataFrame) -> DataFrame:
    """Aggregate extracts by month and domain, taking the maximum of each measure independently.

    Max is associative, so stored aggregates can be re-aggregated with new rows.
    """
    return usage.groupBy("usage_month", "domain").agg(
        *(F.max(name).alias(name) for name in USAGE_MEASURES)
    )


def clean_contracts(sheet: DataFrame) -> DataFrame:
    """Return one row per contract term, dropping rows with no customer name or domain.

    Missing quotas default to 0 and unparseable quotas become null. `contract_date` falls back to `open_date`.
    """
    contract_no = col("contract_no")
    status = when(contract_no == TERMINATED_MARK, "TERMINATED").when(
        contract_no == SCHEDULED_MARK, "SCHEDULED"
    )
    open_date = sheet_date("open_date")
    parsed = sheet.select(
        when(contract_no.rlike(r"\A\d+\z"), contract_no.try_cast("int")).alias("id"),
        status.otherwise("ACTIVE").alias("contract_status"),
        trim("customer_name").alias("customer_name"),
        trim("domain_name").alias("domain"),
        trim("public_sector_type").alias("public_sector_type"),
        trim("csp").alias("csp"),
        whole_number(coalesce("contract_gb", lit("0")), "int").alias("contract_gb"),
        whole_number(coalesce("contract_users", lit("0")), "int").alias(
            "contract_users"
        ),
        open_date.alias("open_date"),
        coalesce(sheet_date("contract_date"), open_date).alias("contract_date"),
    )
    return drop_missing_required(parsed, ["customer_name", "domain"])


def clean_contacts(sheet: DataFrame) -> DataFrame:
    """Return one row per contact, dropping rows with no domain."""
    parsed = sheet.select(
        trim("domain_name").alias("domain"),
        trim("contact_name").alias("contact_name"),
        trim("email").alias("email"),
        yes_or_no("is_current_contact").alias("is_current_contact"),
    )
    return drop_missing_required(parsed, ["domain"])
