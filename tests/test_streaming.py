"""Test streaming jobs against the batch SQL with out-of-order input, mid-batch failures and restarts."""

import os
import time
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from lakelens.plans.tracker_silver import TrackerSilver
from lakelens.search.hybrid import Collection
from lakelens.sources import landing
from lakelens.sources.keyed import KeyedTable
from lakelens.sources.landing import LandingZone
from lakelens.sources.raw import SCHEMAS, read_table
from lakelens.streaming.conversations import BudgetAlerts, MessageStore
from lakelens.streaming.journal import Journal
from lakelens.streaming.search import SearchResponder
from lakelens.streaming.tracker import CardStatusCounts, SilverLoader
from lakelens.tracker.entities import ISSUES
from tests.records import card, issue
from tests.support import (
    assert_same_table,
    run_sql_definition,
    stopping_before_write,
    table,
    collect_tuples,
    utc,
)


def make_stream_feeder(spark, job, data_dir: str, table_name: str, input_dir: str):
    """Return three random splits of a table and a function that appends an optional split and runs the stream."""

    def feed_stream(split_df=None) -> None:
        if split_df is not None:
            split_df.write.parquet(input_dir, "append")
        job.start(
            spark.readStream.schema(SCHEMAS[table_name]).parquet(input_dir)
        ).awaitTermination()

    return (
        read_table(spark, data_dir, table_name).randomSplit([1.0] * 3, seed=5),
        feed_stream,
    )


@pytest.mark.parametrize(
    "job_type, name, stop_at, definition",
    [
        (BudgetAlerts, "chat_log", "alerts", "stream_token_budget_alerts"),
        (MessageStore, "chat_log", "messages", "stream_conversation_store"),
        (CardStatusCounts, "raw_project_items", "cards", "stream_customer_item_status"),
    ],
)
def test_stream_matches_batch_sql_after_restart_and_replay(
    spark, small, tmp_path, job_type, name, stop_at, definition
):
    job = job_type(spark, str(tmp_path / "job"))
    splits, feed_stream = make_stream_feeder(
        spark, job, small, name, str(tmp_path / "inbox")
    )
    feed_stream(splits[0])
    with stopping_before_write(stop_at):
        feed_stream(splits[1])
    feed_stream(splits[2])
    job.apply(splits[2], 2)
    assert_same_table(job.read(), run_sql_definition(small, definition))


def test_late_message_in_earlier_block_updates_budget_crossing(spark, tmp_path):
    def make_messages(*seqs):
        # Synthetic messages of four tokens each.
        base_record = {
            "conv_id": 1,
            "ts": utc("2025-12-01T10:00"),
            "op": "message",
            "content": "x" * 12,
        }
        return table(spark, "chat_log", [{**base_record, "seq": seq} for seq in seqs])

    alerts = BudgetAlerts(spark, str(tmp_path), budget=8)
    steps = [
        ((0, 50_000), []),
        ((50_001, 90_000), [(50_001, 12, 16)]),
        ((1, 50_000), [(50_000, 12, 20)]),
    ]
    for batch_id, (seqs, expected) in enumerate(steps):
        alerts.apply(make_messages(*seqs), batch_id)
        assert (
            collect_tuples(
                alerts.read(), "crossed_seq", "tokens_at_crossing", "total_tokens"
            )
            == expected
        )


def backdate_file_one_month(path) -> None:
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def test_search_requests_are_answered_exactly_once_after_restart(spark, tiny, tmp_path):
    job = SearchResponder(
        spark,
        str(tmp_path / "job"),
        Collection.of(read_table(spark, tiny, "chunk_vectors")),
    )
    splits, feed_stream = make_stream_feeder(
        spark, job, tiny, "search_requests", str(tmp_path / "inbox")
    )
    with stopping_before_write("answers"):
        feed_stream(splits[0])
    feed_stream(splits[1].union(splits[2]))
    feed_stream()
    assert_same_table(job.read(), run_sql_definition(tiny, "stream_search_requests"))


def test_full_scan_runs_only_when_group_loses_all_tracked_cards(spark, tmp_path):
    job = CardStatusCounts(spark, str(tmp_path), remembered=2)

    def apply_batch(*cards) -> tuple[int, list]:
        """Apply (id, day, status) cards; return the full scan count and each status's item count and latest day."""
        batch_df = table(
            spark,
            "raw_project_items",
            [card(key, None, day, status=status) for key, day, status in cards],
        )
        with (
            patch.object(
                KeyedTable, "read", autospec=True, side_effect=KeyedTable.read
            ) as read_spy,
            patch.object(
                KeyedTable, "read_keys", autospec=True, side_effect=KeyedTable.read_keys
            ) as read_keys_spy,
        ):
            job.apply(batch_df, 0)
        counts_df = job.read().select(
            "status", "n_items", F.day("last_updated_at").alias("day")
        )
        return read_spy.call_count - read_keys_spy.call_count, collect_tuples(counts_df)

    assert apply_batch(*((key, key, "new") for key in (2, 3, 4, 5))) == (
        0,
        [("new", 4, 5)],
    )
    assert apply_batch((5, 6, "done")) == (0, [("done", 1, 6), ("new", 3, 4)])
    assert apply_batch((4, 7, "done"), (1, 1, "new")) == (
        1,
        [("done", 2, 7), ("new", 3, 3)],
    )
    assert apply_batch((4, 8, "new"), (5, 9, "new"), (3, 1, "done")) == (
        0,
        [("new", 5, 9)],
    )


def test_micro_batch_runs_with_adaptive_query_execution(spark, tmp_path):
    class ConfigRecordingJob(CardStatusCounts):
        def apply(self, batch_df, batch_id):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    aqe_settings = []
    ConfigRecordingJob(spark, str(tmp_path)).replay(
        [table(spark, "raw_project_items", [card(1, 1)])]
    )
    assert aqe_settings == ["true"]


def test_journal_reads_only_batches_containing_incoming_keys(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), ["k"])
    for batch_id, key in enumerate("aba"):
        history_df = journal.append(
            table(spark, "k string, n int", [(key, batch_id)]), batch_id
        )
    assert collect_tuples(history_df) == [("a", 0), ("a", 2)]
    assert not [path for path in history_df.inputFiles() if "batch=1" in path]


def test_landed_files_are_ingested_into_silver_exactly_once(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    silver = TrackerSilver(spark, str(tmp_path), "silver")

    def land_and_ingest(*records) -> None:
        zone.land("issues", table(spark, "raw_issues", records))
        SilverLoader(zone, silver, ISSUES).start(
            zone.stream_lines("issues")
        ).awaitTermination()

    land_and_ingest()
    land_and_ingest(issue(1, on=2, labels=["a", "b"]), issue(2, on=2, state="?"))
    # Synthetic JSON line, deliberately truncated.
    (tmp_path / "landing/issues/date=2025-01-02/extra.jsonl").write_text(
        '{"issue_id": 3, "re\n'
    )
    backdate_file_one_month(tmp_path / "landing/issues/date=2025-01-02/extra.jsonl")
    land_and_ingest(issue(1, on=3, labels=["b"]))
    land_and_ingest(issue(1, on=1, labels=["stale"]))
    land_and_ingest()
    assert (
        silver.tables["issues"].version(),
        collect_tuples(silver.tables["issue_labels"].read()),
    ) == (2, [(1, "b")])
    assert collect_tuples(silver.quarantined(), "record_id", "failed_rules") == [
        (None, ["bad_json"]),
        ("2", ["bad_state"]),
    ]
    land_and_ingest(issue(1, on=2, labels=["a", "b"]), issue(2, on=2, state="?"))
    assert collect_tuples(silver.quarantined(), "record_id", "failed_rules") == [
        ("2", ["bad_state"])
    ]


def test_date_partition_is_reparsed_only_if_it_has_files_outside_batch(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "landed 파일"))
    silver = TrackerSilver(spark, str(tmp_path), "silver")

    def add_file(path: str, text: str) -> None:
        Path(zone.location, "issues", path).parent.mkdir(exist_ok=True)
        Path(zone.location, "issues", path).write_text(text)

    def run_loader() -> tuple[set, list]:
        """Ingest new files; return the reparsed partitions and each quarantined row's day and failed rules."""
        with patch.object(
            landing, "parse_lines", wraps=landing.parse_lines
        ) as parse_spy:
            SilverLoader(zone, silver, ISSUES).start(
                zone.stream_lines("issues")
            ).awaitTermination()
        reparsed = {
            Path(url).parent.name
            for call in parse_spy.call_args_list[1:]
            for url in call.args[1].inputFiles()
        }
        return reparsed, collect_tuples(
            silver.quarantined(), F.day("ingest_date"), array_join("failed_rules", ",")
        )

    records = [
        issue(1, title=None, body=""),
        issue(2, state=None),
        issue(2, state=None),
        issue(3, on=2, state="?"),
    ]
    zone.land("issues", table(spark, "raw_issues", records))
    # The malformed lines and empty files below are deliberate synthetic inputs.
    add_file("date=2025-01-02/odd lines.jsonl", '{"issue_id": null}\n\n')
    expected_quarantined = [
        (1, "bad_state"),
        (1, "bad_state"),
        (2, "bad_json"),
        (2, "bad_json"),
        (2, "bad_state"),
    ]
    assert run_loader() == (set(), expected_quarantined)

    add_file("date=2025-01-01/late.jsonl", '{"issue_id": 4, "re\n')
    zone.land(
        "issues",
        table(spark, "raw_issues", [issue(5, on=3), issue(6, on=3, created_at="")]),
    )
    expected_quarantined = [
        (1, "bad_json"),
        *expected_quarantined,
        (3, "bad_created_at"),
    ]
    assert run_loader() == ({"date=2025-01-01"}, expected_quarantined)

    add_file(
        "date=2025-01-03/late.jsonl", '{"issue_id": 7, "repo": "o/r", "number": 7}\n'
    )
    expected_quarantined.append((3, "bad_created_at,bad_state,bad_updated_at"))
    assert run_loader() == ({"date=2025-01-03"}, expected_quarantined)

    add_file("date=2025-01-04/empty.jsonl", "")
    assert run_loader() == (set(), expected_quarantined)
    assert collect_tuples(silver.tables["issues"].read(), "issue_id") == [(1,), (5,)]


def test_running_stream_ingests_files_landed_after_start(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    silver = TrackerSilver(spark, str(tmp_path), "silver")
    query = SilverLoader(zone, silver, ISSUES).start(
        zone.stream_lines("issues"), every="200 milliseconds"
    )
    try:
        zone.land("issues", table(spark, "raw_issues", [issue(1, on=2)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        silver.tables["issues"].read(), "issue_id", F.day("ingest_date")
    ) == [(1, 2)]
