"""Test tracker entities and analytics on small, handwritten datasets."""

from datetime import date

import pytest

from lakelens.insights.summaries import build_history_summaries
from lakelens.tracker import cases, items, keywords, leadtime, text_models
from lakelens.tracker.entities import BUG, DONE, INCIDENT, ISSUES
from tests.records import (
    timestamp_for_day,
    bronze,
    card,
    make_comment,
    day,
    make_event,
    issue,
    make_pull_request,
    silver,
)
from tests.support import collect_dicts, collect_tuples


def build_serving_items(spark, records):
    tracker = silver(spark, records)
    return items.serving_items(tracker.issues, tracker.project_items)


def test_deduplication_keeps_latest_valid_version(spark):
    versions = [
        issue(1, title="latest instant", updated_at="2025-01-02T01:00:00Z"),
        issue(
            1, on=9, title="later text and load", updated_at="2025-01-02T09:00:00+09:00"
        ),
        issue(1, on=9, title="invalid", state="merged"),
        issue(2, on=2, title="earlier load", updated_at=timestamp_for_day(1)),
        issue(2, on=3, title="greater text", updated_at="2025-01-01T09:00:00+09:00"),
        issue(2, on=3, title="smaller text", updated_at=timestamp_for_day(1)),
        issue(3, created_at="soon", state=None),
    ]
    assert collect_tuples(silver(spark, versions).issues, "issue_id", "title") == [
        (1, "latest instant"),
        (2, "greater text"),
    ]
    quarantined_df = ISSUES.quarantined(bronze(spark, versions)["issues"])
    expected_failures = [("1", ["bad_state"]), ("3", ["bad_created_at", "bad_state"])]
    assert (
        collect_tuples(quarantined_df, "record_id", "failed_rules") == expected_failures
    )
    assert (
        quarantined_df.filter(
            "get_json_object(record, '$.created_at') = 'soon'"
        ).count()
        == 1
    )


def test_issue_and_pull_request_with_same_id_keep_separate_child_records(spark):
    records = [
        issue(1),
        make_pull_request(1, state=" Merged"),
        make_comment(50, 1, parent_type=" pr"),
        make_event("e", 1),
    ]
    records += [make_comment(n, 1, on=min(n, 6)) for n in range(1, 8)]
    records += [
        make_comment(60, 2),
        make_comment(61, None),
        make_comment(62, 1, parent_type=None),
        card(1, 5),
        card(2, None),
    ]
    tracker = silver(spark, records)
    details_df = items.with_comment_ids_only(items.build_item_details(tracker))
    assert collect_tuples(
        details_df, "item_type", "state", "n_comments", "recent_comment_ids", "n_events"
    ) == [
        ("ISSUE", "OPEN", 7, [7, 6, 5, 4, 3], 1),
        ("PR", "CLOSED", 1, [50], 0),
    ]
    expected_orphans = [("comments", "60"), ("comments", "62"), ("project_items", "1")]
    assert (
        collect_tuples(items.find_orphans(tracker), "child_table", "child_id")
        == expected_orphans
    )


def test_lead_time_distinguishes_elapsed_time_from_calendar_days(spark):
    overnight_issue = issue(
        1,
        state="closed",
        created_at="2025-01-01T23:00:00Z",
        closed_at="2025-01-02T01:00:00Z",
    )
    items_df = build_serving_items(
        spark,
        [
            overnight_issue,
            issue(2, closed_at=timestamp_for_day(9)),
            card(1, 1, status=DONE),
            card(2, 2),
        ],
    )
    assert collect_tuples(leadtime.compute_overall_stats(items_df)) == [(1, 0.0, 0, 0)]
    assert collect_tuples(
        leadtime.compute_mean_calendar_days(items_df, ["engineer"])
    ) == [(None, 1, 1.0)]
    assert (
        collect_tuples(leadtime.compute_overall_stats(items_df.filter("issue_id = 2")))
        == []
    )


def test_sla_compliance_at_boundary_values(spark):
    issues = [
        issue(1, state="closed", closed_at=timestamp_for_day(2)),
        issue(2, state="closed", closed_at="2025-01-02T00:00:00.001Z"),
        issue(3, created_at=timestamp_for_day(9)),
        issue(4, created_at=timestamp_for_day(8)),
    ]
    items_df = build_serving_items(
        spark,
        [*issues, *(card(n, n, issue_type=INCIDENT) for n in range(1, 5)), card(9, 1)],
    )
    assert collect_tuples(
        leadtime.sla_compliance(items_df, day(10)), "n_met", "n_breached", "n_pending"
    ) == [(1, 2, 1)]


def test_terms_above_ten_percent_document_frequency_are_stop_words(spark):
    titles = ["rare RARE common", "rare common", "common", *[None] * 17]
    records = [
        row
        for n, title in enumerate(titles)
        for row in (issue(n, title=title), card(n, n))
    ]
    assert collect_tuples(
        keywords.top_keywords(build_serving_items(spark, records), ["repo"])
    ) == [("o/r", 1, "rare", 2)]


def test_cases_link_only_by_exact_number_references_in_same_repository(spark):
    records = [
        issue(1, body="see #2."),
        issue(2, title="#2 #999"),
        issue(3, body="#01 x#1 #1a ##1 #1가 #99999999999999999999"),
        issue(4, repo="other/r", body="#1"),
        make_pull_request(3),
        make_comment(1, 3, parent_type="PR", body="```\n#2\n```"),
    ]
    tracker = silver(spark, records)
    groups_df = cases.linked_case_groups(
        items.union_items(tracker.issues, tracker.pull_requests), tracker.comments
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 4, 1), (103, 1, 3)]
    assert collect_tuples(groups_df, "number", "group_number", "group_size") == expected


def test_repeat_case_matching_returns_all_matches_for_many_duplicates(spark):
    resolved_issues = [
        issue(n, body="Disk FULL again", state="closed", closed_at=timestamp_for_day(3))
        for n in (1, 2)
    ]
    duplicate_issues = [
        issue(n, body="again: disk full", created_at=timestamp_for_day(5))
        for n in range(10, 2510)
    ]
    other_issues = [
        issue(3, body="disk full again"),
        issue(4, body="disk full again a b", created_at=timestamp_for_day(2)),
        issue(5),
    ]
    matches_df = cases.repeat_case_matches(
        silver(spark, resolved_issues + duplicate_issues + other_issues).issues
    )
    expected = [(4, resolved_id, 0.6, 2.0) for resolved_id in (1, 2)]
    assert collect_tuples(matches_df) == expected + [
        (n, resolved_id, 1.0, 2.0) for n in range(10, 2510) for resolved_id in (1, 2)
    ]


@pytest.mark.parametrize(
    "known_types, expected",
    [([], None), ([BUG], BUG), ([BUG, INCIDENT] * 10, INCIDENT)],
)
def test_issue_type_suggestions_handle_empty_and_small_training_sets(
    spark, known_types, expected
):
    records = [
        issue(99, title=INCIDENT, created_at=timestamp_for_day(20)),
        card(99, 99, issue_type=BUG),
    ]
    for n, issue_type in enumerate(known_types):
        records += [issue(n, title=issue_type), card(n, n, issue_type=issue_type)]
    result = text_models.suggest_issue_types(
        build_serving_items(spark, records), date(2025, 1, 10)
    )
    (row,) = collect_dicts(result.suggestions)
    assert (row["issue_type"], row["predicted_type"]) == (BUG, expected)
    assert result.accuracy == {None: None, BUG: 1.0, INCIDENT: 0.0}[expected]
    assert (
        row["confidence"] is None if expected is None else 0.5 < row["confidence"] <= 1
    )


def test_identical_issues_are_assigned_to_same_cluster(spark):
    records = [
        issue(1, title="a b"),
        issue(2, title="a b"),
        issue(3, body="c"),
        issue(4, body="?!"),
    ]
    clusters_df = text_models.cluster_issues(silver(spark, records).issues)
    expected = [(1, 2, ["a", "b"]), (2, 2, ["a", "b"]), (3, 1, ["c"])]
    assert (
        collect_tuples(clusters_df, "issue_id", "pattern_size", "keywords") == expected
    )


def test_history_summary_reports_customer_issue_statistics(spark):
    records = [
        issue(1, title="spf fails", state="closed", closed_at=timestamp_for_day(4)),
        issue(2, title="spf again", created_at=timestamp_for_day(6)),
        *(card(n, 1, customer_name="Acme", issue_type=INCIDENT) for n in (1, 2)),
        card(3, 2, customer_name="Acme"),
        make_comment(1, 1, body="looking"),
        make_comment(2, 1, on=3, author="Eng-01", body="<b>fixed</b>"),
        make_event("e", 1, event_type="reopened"),
        *(
            row
            for n in range(10, 30)
            for row in (issue(n), card(n, n, customer_name="Other"))
        ),
    ]
    tracker = silver(spark, records)
    summaries_df = build_history_summaries(
        build_serving_items(spark, records), tracker.comments, tracker.timeline
    )
    assert dict(collect_tuples(summaries_df, "customer_name", "summary"))["Acme"] == (
        "Acme raised 2 issue(s) from 2025-01-01 to 2025-01-06, with 1 incident(s) and 1 reopened. "
        "Closing one took 3.0 days on average. Still open: 1, the oldest being o/r#2. Recurring topics: spf. "
        'Most discussed is o/r#1 "spf fails" with 2 comment(s), the last by eng-01: "fixed"'
    )
