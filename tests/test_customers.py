"""Tests for customer data cleaning and analytics on small hand-written datasets."""

from datetime import date

import pytest

from lakelens.customers import cleaning, master, revenue, segments, usage
from lakelens.plans.customer import (
    CONTACTS_SCHEMA,
    CONTRACTS_SCHEMA,
    CUSTOMER_MASTER_SCHEMA,
    USAGE_SCHEMA,
)
from tests.support import collect_dicts, table, collect_tuples


def create_monthly_usage_df(spark, domain: str, bytes_by_month: dict):
    rows = [
        {"usage_month": month, "domain": domain, "usage_bytes": n}
        for month, n in bytes_by_month.items()
    ]
    return table(spark, USAGE_SCHEMA, rows)


def test_clean_usage_takes_max_of_each_metric_independently(spark):
    ingest_date = date(2025, 8, 1)
    raw_rows = [
        ("25. 07. 31", " a ", "10", "500", "3", ingest_date),
        ("2025-7", "a", "20", "400", None, ingest_date),
        ("", "\ta", "x", None, "", ingest_date),
        (None, "a", "1", "1", "1", ingest_date),
        ("25.7.1", "  ", "1", "1", "1", ingest_date),
    ]
    cleaned_df = cleaning.clean_usage(table(spark, "usage_sheet", raw_rows))
    assert collect_tuples(cleaned_df) == [
        ("", "\ta", None, None, None),
        ("2025-07", "a", 20, 500, 3),
    ]


def test_clean_contracts_parses_number_quota_and_dates(spark):
    customer = {"customer_name": "c", "domain_name": "d"}
    raw_rows = [
        {
            **customer,
            "contract_no": "7",
            "contract_gb": "1,024",
            "open_date": "25. 7. 3",
            "contract_date": "25.2.30",
        },
        {**customer, "contract_no": "종료", "contract_gb": ""},
        {**customer, "contract_no": "예정"},
        {**customer, "contract_no": "종료 ", "contract_gb": "5"},
        {"customer_name": " ", "domain_name": "d"},
        {},
    ]
    cleaned_df = cleaning.clean_contracts(table(spark, "contract_sheet", raw_rows))
    assert collect_tuples(
        cleaned_df, "id", "contract_status", "contract_gb", "contract_date"
    ) == [
        (None, "ACTIVE", 5, None),
        (None, "SCHEDULED", 0, None),
        (None, "TERMINATED", None, None),
        (7, "ACTIVE", 1024, date(2025, 7, 3)),
    ]


def test_customer_master_uses_domain_of_latest_contract(spark):
    contracts = [
        {"customer_name": "c", "domain": "old", "contract_date": date(2024, 1, 1)},
        {
            "customer_name": "c",
            "domain": "new",
            "contract_date": date(2025, 1, 1),
            "contract_gb": 1,
        },
        {"customer_name": "c", "domain": "tie", "contract_date": date(2025, 1, 1)},
        {"customer_name": "C", "domain": "quiet"},
    ]
    contacts = [
        {"domain": "new", "is_current_contact": flag} for flag in (True, False, None)
    ]
    usage_df = create_monthly_usage_df(spark, "new", {"2025-01": 5, "2025-02": 4})
    result_df = master.customer_master(
        table(spark, CONTRACTS_SCHEMA, contracts),
        table(spark, CONTACTS_SCHEMA, contacts),
        usage_df,
    )
    columns = (
        "customer_name",
        "domain",
        "total_contacts",
        "active_contacts",
        "latest_usage_bytes",
    )
    assert collect_tuples(result_df, *columns) == [
        ("C", "quiet", 0, 0, None),
        ("c", "new", 3, 1, 4),
    ]


def test_growth_rate_uses_previous_available_month(spark):
    bytes_by_month = {
        "2025-01": 100,
        "2025-03": 150,
        "2025-04": 0,
        "2025-05": 1,
        "2025-06": 10**18,
        "n/a": None,
    }
    result_df = usage.usage_growth(create_monthly_usage_df(spark, "a", bytes_by_month))
    rates = [
        rate
        for _, rate in collect_tuples(result_df, "usage_month", "usage_growth_rate")
    ]
    assert rates == [None, 50.0, -100.0, None, 1e20, None]


def test_usage_tier_lower_bounds_are_inclusive(spark):
    sizes = dict(zip("12345", [10**12, 10**11, 10**10, 10**10 - 1, None]))
    tiers = collect_tuples(
        usage.usage_growth(create_monthly_usage_df(spark, "a", sizes)),
        "usage_month",
        "usage_tier",
    )
    assert [tier for _, tier in tiers] == [
        "Enterprise",
        "Large",
        "Medium",
        "Small",
        "Small",
    ]


def test_surge_requires_at_least_50_percent_growth(spark):
    bytes_by_month = {
        "2025-01": 100,
        "2025-02": 150,
        "2025-03": 224,
        "2025-04": 2**63 - 1,
        "2025-13": 1,
    }
    surges_df = usage.detect_usage_surges(
        create_monthly_usage_df(spark, "a", bytes_by_month),
        table(spark, CONTRACTS_SCHEMA, []),
    )
    assert collect_tuples(surges_df, "usage_month", "customer_name") == [
        ("2025-02", None),
        ("2025-04", None),
    ]


def test_headroom_states_at_boundary_values(spark):
    cases = [
        (79, 100),
        (80, 100),
        (100, 100),
        (101, 100),
        (5, 0),
        (None, 100),
        (5, None),
    ]
    rows = [
        {"customer_name": str(n), "latest_active_users": used, "contract_users": quota}
        for n, (used, quota) in enumerate(cases)
    ]
    result_df = master.compute_contract_headroom(
        table(spark, CUSTOMER_MASTER_SCHEMA, rows)
    )
    actual = [
        row[1:]
        for row in collect_tuples(
            result_df, "customer_name", "seats_state", "headroom_users"
        )
    ]
    assert (
        actual
        == [("OK", 21), ("NEAR", 20), ("NEAR", 0), ("OVER", -1)]
        + [("UNKNOWN", None)] * 3
    )


def test_contract_ranking_uses_dense_rank_with_nulls_last(spark):
    sizes = [2**31 - 1, 500, 500, -(2**31), None]
    contracts = [{"contract_status": "ACTIVE", "contract_gb": gb} for gb in sizes]
    terminated_contract = {"contract_status": "TERMINATED", "contract_gb": 900}
    ranked_df = revenue.rank_contracts_by_storage(
        table(spark, CONTRACTS_SCHEMA, [*contracts, terminated_contract])
    )
    assert collect_tuples(ranked_df, "revenue_rank", "contract_gb") == list(
        zip([1, 2, 2, 3, 4], sizes)
    )


def test_forecast_ignores_outlier_and_future_months(spark):
    bytes_by_month = {
        f"2025-{month:02}": round(10**9 * 1.1**month) for month in (1, 2, 3, 5, 6, 7, 8)
    }
    bytes_by_month |= {"2025-09": 10**6, "2025-10": 10**15, "n/a": 1}
    customers_df = table(
        spark,
        CONTRACTS_SCHEMA,
        [{"customer_name": "c", "domain": "a", "contract_gb": 3}],
    )
    (row,) = collect_dicts(
        usage.forecast_storage(
            create_monthly_usage_df(spark, "a", bytes_by_month),
            customers_df,
            "2025-09",
            "2025-12",
        )
    )
    assert (row["n_months"], row["last_bytes"], row["over_quota"]) == (8, 10**6, True)
    assert row["forecast_bytes"] == pytest.approx(10**9 * 1.1**12)


def test_identical_customers_cluster_into_one_peer_group(spark):
    rows = [
        {"customer_name": name, **dict.fromkeys(segments.SIZE_COLUMNS, 7)}
        for name in "abc"
    ]
    groups_df = segments.cluster_peer_groups(
        table(spark, CUSTOMER_MASTER_SCHEMA, [*rows, {"customer_name": "unsized"}])
    )
    assert collect_tuples(groups_df, "customer_name", "group_size") == [
        ("a", 3),
        ("b", 3),
        ("c", 3),
    ]
