"""Tests for the batch jobs: reruns, out-of-order runs, and recovery from partial failures."""

import json
import os
import re
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5, unhex

from lakelens import cli
from lakelens.documents.embedding import HASHING_ENCODER, hashed_words
from lakelens.functions.times import Period
from lakelens.operators.joins import build_key_filter
from lakelens.plans import conversations, customer, daily, queries, vector_sync
from lakelens.plans.tracker_bronze import TrackerBronze, landing_to_bronze
from lakelens.plans.tracker_silver import TrackerSilver, bronze_to_silver
from lakelens.plans.vector_sync import VectorStore
from lakelens.search.hybrid import Collection, hybrid_search
from lakelens.sources.raw import (
    RUN_DATE,
    SCHEMAS,
    location_and_dataset,
    read_table,
    table_path,
)
from lakelens.sources.tables import PartitionedTable
from lakelens.streaming.conversations import MessageStore
from lakelens.tracker.entities import ENTITIES
from tests.records import bronze
from tests.support import (
    assert_same_table,
    run_sql_definition,
    optimized_plan,
    stopping_before_write,
    table,
    collect_tuples,
)


def test_bronze_scans_for_malformed_lines_only_after_a_parse_failure(spark, tmp_path):
    landing_file = tmp_path / "landing/comments/date=2025-01-01/lines.jsonl"
    landing_file.parent.mkdir(parents=True)
    bronze_layer = TrackerBronze(spark, str(tmp_path), "bronze")
    records_table = bronze_layer.records("comments")
    malformed_table = bronze_layer.broken_lines("comments")

    def load(*lines: str) -> tuple[list, list, bool]:
        landing_file.write_text("".join(f"{line}\n" for line in lines))
        replace_days = PartitionedTable.replace_days
        with patch.object(
            PartitionedTable, "replace_days", autospec=True, side_effect=replace_days
        ) as write_spy:
            landing_to_bronze(
                spark, str(tmp_path / "landing"), str(tmp_path), "bronze", Period()
            )
        scanned = any(
            call.args[1].inputFiles()
            for call in write_spy.call_args_list
            if call.args[0] == malformed_table
        )
        return (
            collect_tuples(records_table.read(), "comment_id"),
            collect_tuples(malformed_table.read(), "broken_line"),
            scanned,
        )

    # Synthetic test data: one valid line and one deliberately truncated line.
    valid = '{"comment_id": 7}'
    truncated = '{"comment_id": 8, "bo'
    assert load(valid, truncated, "") == ([(7,)], [("",), (truncated,)], True)
    assert load(valid, valid) == ([(7,), (7,)], [], False)
    assert load(truncated) == ([], [(truncated,)], True)
    assert load()[:2] == ([], [])


def test_silver_is_idempotent_and_order_independent(spark, tiny, tmp_path):
    location, dataset = location_and_dataset(tiny)
    split_date = date(2025, 7, 1)
    with stopping_before_write("issue_labels"):
        bronze_to_silver(
            spark, location, str(tmp_path), dataset, Period.after(split_date)
        )
    for period in (Period(last=split_date), Period.after(split_date)):
        counts = bronze_to_silver(spark, location, str(tmp_path), dataset, period)
    assert [counts[name] for name in ENTITIES] == [0] * 5
    silver = TrackerSilver(spark, str(tmp_path), dataset)
    assert_same_table(
        silver.read().issues.drop("updated_at_text"),
        run_sql_definition(tiny, "current_issues"),
    )
    assert_same_table(
        silver.read().timeline, run_sql_definition(tiny, "timeline_silver")
    )
    assert_same_table(
        silver.quarantined().drop("record"),
        run_sql_definition(tiny, "quality_quarantine"),
    )
    bridges = run_sql_definition(tiny, "label_assignee_bridges").to_pylist()
    for name in ("issue_labels", "issue_assignees", "pr_labels"):
        expected = sorted(
            (row["parent_id"], row["name"]) for row in bridges if row["bridge"] == name
        )
        assert collect_tuples(silver.tables[name].read()) == expected


def test_initial_sync_encodes_all_chunks_with_a_uid_without_a_join(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), "d")
    texts = [("a", "x"), ("a", "x"), ("b", None), ("c", ""), (None, "y")]
    chunks_df = table(
        spark,
        "chunk_vectors",
        [{"chunk_uid": uid, "chunk_text": text} for uid, text in texts],
    )
    with patch.object(
        vector_sync, "_with_vectors", wraps=vector_sync._with_vectors
    ) as encode_spy:
        store.sync(
            chunks_df.withColumn("text_hash", unhex(md5("chunk_text"))),
            HASHING_ENCODER,
            RUN_DATE,
        )
    assert collect_tuples(store.collection.read(), "chunk_uid") == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert "Join" not in optimized_plan(encode_spy.call_args.args[0])


def test_sync_is_incremental_and_recovers_from_interruption(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), "d")
    next_run_date = date(2026, 1, 2)

    def sync(texts: dict, run_date: date, encoder=HASHING_ENCODER) -> dict:
        chunks_df = table(
            spark,
            "chunk_vectors",
            [{"chunk_uid": uid, "chunk_text": texts[uid]} for uid in texts],
        )
        return dict(
            collect_tuples(
                store.sync(
                    chunks_df.withColumn("text_hash", unhex(md5("chunk_text"))),
                    encoder,
                    run_date,
                )
            )
        )

    assert sync({"a": "x", "b": "y", "c": "z"}, RUN_DATE) == dict.fromkeys("abc", "new")
    with stopping_before_write("vector_sync_state"):
        sync({"a": "x", "b": "edited", "c": "z", "d": "added"}, next_run_date)
    current_texts = {"a": "x", "b": "y", "d": "added"}
    assert sync(current_texts, next_run_date) == {"b": "changed", "c": "deleted"}
    assert collect_tuples(store.state.read(), "chunk_uid", "synced_on") == [
        ("a", RUN_DATE),
        ("b", next_run_date),
        ("d", next_run_date),
    ]
    assert collect_tuples(store.collection.read(), "chunk_uid") == [
        ("a",),
        ("b",),
        ("d",),
    ]
    assert sync(current_texts, next_run_date, replace(HASHING_ENCODER, load=None)) == {}
    assert sync(
        current_texts, next_run_date, replace(HASHING_ENCODER, name="next")
    ) == dict.fromkeys("abd", "changed")


def test_search_after_sync_reuses_indexes_and_reflects_all_changes(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), "d")
    requests_df = table(
        spark, "search_requests", [{"request_id": 1, "query_text": "spf"}]
    )

    def sync(texts: dict):
        chunks_df = table(
            spark,
            "chunk_vectors",
            [(uid, uid, "o/r", "PR", 0, texts[uid], None) for uid in texts],
        )
        store.sync(
            chunks_df.withColumn("text_hash", unhex(md5("chunk_text"))),
            HASHING_ENCODER,
            RUN_DATE,
        )
        return chunks_df

    sync({"same": "spf", "edited": "spf " * 5, "removed": "spf " * 9})
    store.build_indexes(HASHING_ENCODER.dim)
    chunks_df = sync({"same": "spf", "edited": "spf spf", "added": "spf " * 3})
    for path in Path(store.collection.path, "changes").rglob("version=1/part-*"):
        path.write_bytes(b"deliberately unreadable")
    hits = collect_tuples(
        store.search(requests_df, chunks_df, HASHING_ENCODER).hits,
        "rank",
        "chunk_uid",
        F.round("score", 3),
    )
    assert hits == [(1, "added", 1.8), (2, "edited", 1.4), (3, "same", 1.0)]


def sync_and_get_chunks(store: VectorStore, texts: dict):
    chunks_df = table(
        store.spark,
        "chunk_vectors",
        [(uid, uid, "o/r", "PR", 0, texts[uid], None) for uid in texts],
    )
    chunks_df = chunks_df.withColumn("text_hash", unhex(md5("chunk_text")))
    store.sync(chunks_df, HASHING_ENCODER, RUN_DATE)
    return chunks_df


def test_vector_is_stored_as_a_single_value_and_round_trips(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), "d")
    texts = {f"c{n:02}": f"spf {n}" for n in range(30)}
    sync_and_get_chunks(store, texts)
    expected = hashed_words(list(texts.values())).astype(np.float32).tolist()
    footers = [
        pq.read_metadata(path) for path in Path(store.collection.path).rglob("part-*")
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert (
        0
        < sum(
            group.column(n).num_values
            for group in row_groups
            for n in range(group.num_columns)
        )
        < 20 * len(texts)
    )
    assert collect_tuples(store.vectors(), "chunk_uid", "dense_vector") == list(
        zip(texts, expected)
    )


def test_store_supports_mixed_array_and_packed_vectors(spark, tmp_path):
    source, store = (
        VectorStore(spark, str(tmp_path), name) for name in ("source", "d")
    )
    sync_and_get_chunks(source, {"array": "spf"})
    array_table = replace(
        store.collection,
        schema=store.collection.schema.removesuffix(", packed_vector binary"),
    )
    array_table.upsert(source.vectors())
    chunks_df = sync_and_get_chunks(store, {"array": "spf", "packed": "spf spf"})
    assert collect_tuples(
        store.collection.read().dropna(subset="packed_vector"), "chunk_uid"
    ) == [("packed",)]
    assert (
        collect_tuples(store.audit(chunks_df), "dense_dim", "synced")
        == [(1024, True)] * 2
    )
    assert (
        collect_tuples(store.vectors(), "dense_vector")
        == collect_tuples(source.vectors(), "dense_vector") * 2
    )
    requests_df = table(
        spark, "search_requests", [{"request_id": 1, "query_text": "spf"}]
    )
    hits = collect_tuples(
        store.search(requests_df, chunks_df, HASHING_ENCODER).hits,
        "rank",
        "chunk_uid",
        F.round("score", 3),
    )
    assert hits == [(1, "packed", 1.4), (2, "array", 1.0)]


def test_interrupted_sync_of_large_backlog_keeps_written_batches(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), "d")
    chunks_df = table(
        spark,
        "chunk_vectors",
        [{"chunk_uid": f"c{n}", "chunk_text": "text"} for n in range(40)],
    )
    chunks_df = chunks_df.withColumn("text_hash", lit(b"hash"))
    with stopping_before_write("vector_sync_state"):
        store.sync(chunks_df, HASHING_ENCODER, RUN_DATE, chunks_per_write=15)
    n_stored = store.collection.read().count()
    assert 0 < n_stored < 40
    assert (
        store.sync(chunks_df, HASHING_ENCODER, RUN_DATE, chunks_per_write=15).count()
        == 40 - n_stored
    )
    assert collect_tuples(store.collection.read(), "chunk_uid") == collect_tuples(
        chunks_df, "chunk_uid"
    )


@pytest.mark.parametrize("failures, expected", [(2, "bsssgv"), (3, "bsss")])
def test_stage_is_retried_twice_before_the_run_fails(monkeypatch, failures, expected):
    calls = []

    def create_stage_stub(stage_code: str):
        def run(*_):
            calls.append(stage_code)
            if stage_code == "s" and calls.count("s") <= failures:
                raise OSError("storage is down")

        return run

    for name, stage_code in zip(
        ("landing_to_bronze", "bronze_to_silver", "silver_to_gold", "sync_vectors"),
        "bsgv",
    ):
        monkeypatch.setattr(daily, name, create_stage_stub(stage_code))
    with pytest.raises(OSError) if failures == 3 else nullcontext():
        daily.run_daily(
            None,
            daily.Locations.under("lake"),
            "d",
            Period(),
            RUN_DATE,
            None,
            retry_wait_seconds=0,
        )
    assert "".join(calls) == expected


def test_customer_commands_do_not_duplicate_daily_snapshots_or_months(
    spark, tiny, tmp_path, capsys
):
    lake_args = ["--lake", str(tmp_path), "--dataset", "mail"]
    for run_date in ("2025-12-31", "2026-01-01", "2026-01-01"):
        cli.main(["load-sheets", *lake_args, "--run-date", run_date, "--exports", tiny])
        cli.main(["clean-customers", *lake_args, "--run-date", run_date])
        cli.main(["snapshot-customers", *lake_args, "--run-date", run_date])
    load_counts, clean_counts, snapshot_counts = map(
        json.loads, capsys.readouterr().out.splitlines()[-3:]
    )
    assert clean_counts["usage"] == {
        "before": load_counts["usage_sheet"],
        "after": snapshot_counts["usage_analytics"],
    }
    gold = customer.CustomerGold(spark, str(tmp_path / "gold"), "mail")
    assert gold.customer_master.dates() == [date(2025, 12, 31), RUN_DATE]
    for snapshot_table, name in (
        (gold.customer_master, "customer_master"),
        (gold.usage_analytics, "usage_growth"),
        (gold.revenue_analytics, "revenue_rank"),
    ):
        assert_same_table(
            snapshot_table.as_of(RUN_DATE).drop("snapshot_date"),
            run_sql_definition(tiny, name),
        )

    with pytest.raises(FileNotFoundError, match="no snapshot"):
        cli.main(["snapshot-customers", *lake_args, "--run-date", "2025-01-01"])

    untouched_partition = tmp_path / "silver/mail/usage/usage_month=2024-06"
    files = sorted(untouched_partition.iterdir())
    cli.main(
        [
            "refresh-usage",
            *lake_args,
            "--run-date",
            "2026-01-02",
            "--first-day",
            "2025-12-01",
        ]
    )
    assert (
        json.loads(capsys.readouterr().out)["usage"] > 0
        and sorted(untouched_partition.iterdir()) == files
    )


def test_chat_commands_store_the_same_messages_in_batch_and_streaming(
    spark, tiny, tmp_path
):
    common_args = ["--lake", str(tmp_path), "--dataset", "mail", "--data", tiny]
    cli.main(["apply-chat-log", *common_args, "--run-date", "2026-01-01"])
    cli.main(["stream", "messages", *common_args])
    streamed_df = (
        MessageStore(spark, str(tmp_path / "streams/mail/messages")).read().drop("seq")
    )
    snapshot_df = conversations.messages_table(
        spark, str(tmp_path / "silver"), "mail"
    ).as_of(RUN_DATE)
    assert streamed_df.count() > 0
    assert_same_table(snapshot_df.select(streamed_df.columns), streamed_df)


@pytest.mark.parametrize(
    "command", ["load-tracker", "merge-tracker", "build-documents"]
)
def test_missing_input_layer_raises(spark, tmp_path, command):
    with pytest.raises(FileNotFoundError):
        cli.main([command, "--lake", str(tmp_path), "--dataset", "mistyped"])


def test_invalid_arguments_are_rejected(spark, tmp_path):
    lake_args = ["--lake", str(tmp_path), "--dataset", "mail"]
    with pytest.raises(ValueError, match="after its last day"):
        cli.main(
            [
                "merge-tracker",
                *lake_args,
                "--first-day",
                "2025-12-01",
                "--last-day",
                "2025-01-01",
            ]
        )
    with pytest.raises(SystemExit):
        cli.main(
            [
                "sync-vectors",
                *lake_args,
                "--run-date",
                "2026-01-01",
                "--encoder",
                "nowhere",
            ]
        )


def test_queries_are_listed_and_run_by_name(spark, tiny, capsys):
    cli.main(["list-queries"])
    assert (
        "revenue_by_csp: Active contracts per cloud provider."
        in capsys.readouterr().out
    )
    cli.main(["query", "revenue_by_csp", "--data", tiny])
    assert "total_contract_gb" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", tiny])
