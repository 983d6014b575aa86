"""Tests for table storage, scratch directories, sheet exports and the landing zone."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, split

from lakelens.functions.times import Period
from lakelens.session import run_concurrently
from lakelens.sources import landing, sheets, storage
from lakelens.sources.keyed import CHANGES, DELETED_COLUMN, FULL, SHELF_SIZE, KeyedTable
from lakelens.sources.tables import (
    BatchTable,
    MonthlyTable,
    PartitionedTable,
    SnapshotTable,
)
from tests.support import final_plan, optimized_plan, settings, table, collect_tuples

KEY_VALUE_SCHEMA = "k int, v string"
JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), KEY_VALUE_SCHEMA, ["k"])


def get_part_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_upserts_replace_and_delete_by_key_and_keep_history(spark, keyed):
    assert collect_tuples(keyed.read()) == []
    keyed.upsert(
        table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    )
    initial_mtimes = get_part_file_mtimes(keyed.path)
    keyed.upsert(
        table(spark, KEY_VALUE_SCHEMA, [(1, "x")]),
        remove=table(spark, "k int", [(1,), (2,)]),
    )
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(2, "back")]))
    assert collect_tuples(keyed.read()) == [(1, "x"), (2, "back"), (3, "d")]
    assert collect_tuples(keyed.read(2)) == [(1, "x"), (3, "d")]
    assert collect_tuples(keyed.written_since(1)) == [(1, "x"), (2, "back")]
    assert initial_mtimes.items() <= get_part_file_mtimes(keyed.path).items()


def test_failed_or_empty_write_does_not_commit_a_version(spark, keyed):
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    failing_df = spark.range(8).selectExpr(
        "id as k", "if(id = 7, raise_error('lost'), 'b') as v"
    )
    with pytest.raises(Exception, match="lost"):
        keyed.upsert(failing_df)
    assert keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [])) == 0
    assert (keyed.version(), collect_tuples(keyed.read())) == (1, [(1, "a")])
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(2, "c")]))
    assert collect_tuples(keyed.read()) == [(1, "a"), (2, "c")]


def test_compaction_bounds_read_amplification(spark, keyed):
    keyed = replace(keyed, compact_after=2)
    for n in range(4):
        keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(n % 3, str(n))]))
    assert collect_tuples(keyed.read()) == [(0, "3"), (1, "1"), (2, "2")]
    assert len({path.rpartition("/")[0] for path in keyed.read().inputFiles()}) == 2
    assert collect_tuples(keyed.read(1)) == [(0, "0")]


def test_large_table_is_not_rewritten_for_small_changes(spark, keyed):
    keyed = replace(keyed, compact_after=2)
    keyed.upsert(spark.range(50_000).selectExpr("id as k", "md5(string(id)) as v"))
    for n in range(3):
        keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(n, "new")]))
    assert not Path(keyed.path, "full").exists()
    assert collect_tuples(keyed.read_keys(table(spark, "k int", [(2,), (-1,)]))) == [
        (2, "new")
    ]


def test_table_with_long_history_lists_only_recent_version_directories(spark, keyed):
    # Use empty versions to simulate a stream that has run for a day and was just compacted.
    for kind, version in [
        *((CHANGES, n) for n in range(1, 1441)),
        *((FULL, n) for n in range(14, 1441, 16)),
    ]:
        Path(keyed._folder(kind, version)).mkdir(parents=True)
        Path(keyed._folder(kind, version), storage.FINISHED_MARKER).touch()
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    listed_paths = []
    original_matching_paths = storage._matching_paths

    def record_listed_paths(*args) -> list[str]:
        listed_paths.extend(paths := original_matching_paths(*args))
        return paths

    with patch.object(storage, "_matching_paths", record_listed_paths):
        assert collect_tuples(keyed.read()) == [(1, "a")]
    assert keyed.version() == 1441 and len(listed_paths) <= 3 * SHELF_SIZE


def test_reading_a_few_keys_avoids_a_full_scan(spark, keyed):
    keyed = replace(keyed, prune_from_bytes=0)
    keyed.upsert(spark.range(400_000).selectExpr("id * 7 % 400000 as k", "'old' as v"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        keyed.compact()
    matched_df = keyed.read_keys(
        table(spark, "k int", [(3,), (5,), (399_000,), (None,)])
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert sorted(row.k for row in matched_df.collect()) == [3, 5, 399_000]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 3 <= scan.metrics().apply("numOutputRows").value() <= 100_000


@pytest.mark.parametrize(("n_added", "n_scans"), [(0, 3), (20_000, 1)])
def test_key_filter_is_applied_only_when_batch_is_smaller_than_table(
    spark, keyed, tmp_path, n_added, n_scans
):
    keyed.upsert(spark.range(1000).selectExpr("nullif(id, 0) as k", "'m' as v"))
    keyed.upsert(
        table(spark, KEY_VALUE_SCHEMA, [(5, "y")]), remove=table(spark, "k int", [(6,)])
    )
    newer_rows = [(None, "a"), (1, "x"), (1, "x"), (6, "a")]
    stale_rows = [(2, "m"), (3, ""), (4, None), (5, "x")]
    added_df = spark.range(1000, 1000 + n_added).selectExpr(
        "int(id) as k", "md5(string(id)) as v"
    )
    table(spark, KEY_VALUE_SCHEMA, newer_rows + stale_rows).union(added_df).coalesce(
        1
    ).write.parquet(str(tmp_path / "batch"))
    newer_df = keyed.newer(spark.read.parquet(str(tmp_path / "batch")), ["v"])
    assert collect_tuples(newer_df) == collect_tuples(
        table(spark, KEY_VALUE_SCHEMA, newer_rows).union(added_df)
    )
    scans = [
        line
        for line in optimized_plan(newer_df).splitlines()
        if "Relation" in line and DELETED_COLUMN not in line
    ]
    assert len(scans) == n_scans


def test_reconcile_writes_only_differences_within_scope(spark, keyed):
    keyed.upsert(
        table(
            spark, KEY_VALUE_SCHEMA, [(1, "same"), (2, ""), (3, "gone"), (9, "outside")]
        )
    )
    desired_df = table(spark, KEY_VALUE_SCHEMA, [(1, "same"), (2, None), (4, "new")])
    assert keyed.reconcile(desired_df, keyed.read().filter("k < 9")) == 3
    assert collect_tuples(keyed.read()) == [
        (1, "same"),
        (2, None),
        (4, "new"),
        (9, "outside"),
    ]


def test_derived_table_catches_up_on_multiple_source_versions(spark, keyed, tmp_path):
    derived_table = replace(keyed, path=str(tmp_path / "letters"))

    def explode_letters(df):
        return df.select("k", explode(split("v", "")).alias("v")).filter("v != ''")

    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(1, "ab"), (2, "c"), (3, "d")]))
    derived_table.follow(keyed, explode_letters)
    keyed.upsert(
        table(spark, KEY_VALUE_SCHEMA, [(1, "zz")]),
        remove=table(spark, "k int", [(2,)]),
    )
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [(1, "b"), (3, "")]))
    derived_table.follow(keyed, explode_letters)
    assert collect_tuples(derived_table.read()) == [(1, "b")]
    assert derived_table.follow(keyed, explode_letters) == 0


def test_snapshots_are_read_as_of_a_date(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    snapshot_table.write(table(spark, KEY_VALUE_SCHEMA, [(1, "jan")]), JAN)
    snapshot_table.write(table(spark, KEY_VALUE_SCHEMA, [(1, "mar")]), MAR)
    assert collect_tuples(snapshot_table.as_of(date(2024, 12, 31))) == []
    assert collect_tuples(snapshot_table.as_of(MAR)) == [(1, "mar", MAR)]
    snapshot_table.write(table(spark, KEY_VALUE_SCHEMA, []), MAR)
    assert collect_tuples(snapshot_table.as_of(MAR)) == []
    assert collect_tuples(snapshot_table.as_of(FEB)) == [(1, "jan", JAN)]


def test_replace_days_clears_in_range_partitions_without_new_rows(spark, tmp_path):
    daily_table = PartitionedTable(
        spark, str(tmp_path / "days"), "v string, day date", "day"
    )
    daily_table.replace_partitions(
        table(spark, daily_table.schema, [("a", JAN), ("b", FEB), ("c", MAR)])
    )
    assert (
        daily_table.replace_days(
            table(spark, daily_table.schema, [("new", MAR)]), Period(FEB, MAR)
        )
        == 1
    )
    assert collect_tuples(daily_table.read()) == [("a", JAN), ("new", MAR)]
    assert collect_tuples(daily_table.read_days(Period.after(JAN))) == [("new", MAR)]
    assert collect_tuples(daily_table.read_days(Period.after(MAR))) == []


def test_arbitrary_month_labels_round_trip_through_partitioning(spark, tmp_path):
    labels = [
        "2025-01",
        "",
        " ",
        "n/a",
        "미정",
        "007",
        "a=b%20",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    monthly_table = MonthlyTable(
        spark, str(tmp_path / "months"), "month string, n int", "month"
    )
    monthly_table.replace_months(
        table(spark, "month string, n int", [(label, 1) for label in labels])
    )
    assert collect_tuples(monthly_table.read()) == [
        (label, 1) for label in sorted(labels)
    ]
    monthly_table.overwrite(monthly_table.read().filter("month = '2025-01'"))
    assert [path.name for path in (tmp_path / "months").glob("month=*")] == [
        "month=2025-01"
    ]
    assert all(
        path.name.endswith(".snappy.parquet") for path in get_part_file_mtimes(tmp_path)
    )


def test_read_months_uses_dynamic_partition_pruning(spark, tmp_path):
    monthly_table = MonthlyTable(
        spark, str(tmp_path / "months"), "month string, n int", "month"
    )
    monthly_table.replace_months(
        table(
            spark, "month string, n int", [("2025-01", 1), ("2025-02", 2), ("n/a", 3)]
        )
    )
    for path in get_part_file_mtimes(tmp_path / "months/month=2025-01"):
        path.write_bytes(b"deliberately unreadable")
    pruned_df = monthly_table.read_months(
        table(spark, "month string", [("2025-02",), ("n/a",), ("n/a",)])
    )
    assert "dynamicpruningexpression(month" in final_plan(pruned_df) and collect_tuples(
        pruned_df
    ) == [("2025-02", 2), ("n/a", 3)]


@pytest.mark.parametrize("n_renames, expected", [(0, 1), (1, 2), (2, 2)])
def test_overwrite_is_atomic_when_interrupted(spark, tmp_path, n_renames, expected):
    monthly_table = MonthlyTable(
        spark, str(tmp_path / "months"), "month string, n int", "month"
    )
    monthly_table.replace_months(table(spark, "month string, n int", [("2025-01", 1)]))
    allowed_renames = [storage.rename] * n_renames
    with patch.object(
        storage, "rename", lambda *args: allowed_renames.pop()(*args)
    ), pytest.raises(IndexError):
        monthly_table.overwrite(monthly_table.read().withColumn("n", col("n") + 1))
    assert collect_tuples(monthly_table.read()) == [("2025-01", expected)]


def test_batch_replay_is_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (0, 1, 1):
        batch_table.write(table(spark, KEY_VALUE_SCHEMA, [(batch_id, "a")]), batch_id)
    assert collect_tuples(batch_table.read()) == [(0, "a"), (1, "a")]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_directories(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            unscoped_dir = Path(storage.create_scratch_folder(spark, "kept"))
            with storage.scratch_scope(spark):
                run_concurrently(
                    spark, {"step": lambda: storage.materialize(spark.range(3))}
                )
                assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [unscoped_dir]


@pytest.mark.parametrize(
    "record_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_read_export_preserves_csv_values(spark, tmp_path, record_end, encoding):
    # The contacts are synthetic test data.
    rows = [
        (" a.example ", 'say "hi", ok', "back\\slash\\", "줄\n바꿈"),
        ("#b", "x\r\ny", "\t", "end\r"),
        (None, None, None, None),
        ('"', '\\"', "null", " Y "),
    ]
    with open(
        tmp_path / "contact_sheet.csv", "w", newline="", encoding=encoding
    ) as file:
        csv.writer(file, lineterminator=record_end).writerows(
            [("도메인\r명", "담당\n자명", "이메일", "현재\r\n_담당"), *rows]
        )
    loaded_df = sheets.read_export(spark, str(tmp_path), "contact_sheet")
    assert loaded_df.columns == [
        "domain_name",
        "contact_name",
        "email",
        "is_current_contact",
    ]
    assert [tuple(row) for row in loaded_df.collect()] == rows


def test_missing_export_column_raises(spark, tmp_path):
    (tmp_path / "contact_sheet.csv").write_text(
        "도메인명,담당자명,현재_담당\na,b,c\n", encoding="utf-8"
    )
    with pytest.raises(ValueError, match="이메일"):
        sheets.read_export(spark, str(tmp_path), "contact_sheet")


def test_parquet_export_headers_are_resolved_per_file(spark, tmp_path):
    def write_export_file(name: str, *headers: str) -> None:
        partition_dir = tmp_path / "contact_sheet.parquet/ingest_date=2025-01-01"
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({header: [header[0]] for header in headers}),
            partition_dir / f"{name} 파일.parquet",
        )

    write_export_file("plain", "도메인명", "담당자명", "이메일", "현재_담당")
    write_export_file("wrapped", "이메\n일", "도메인명", "현재\r\n_담당", "담당자명")
    assert (
        collect_tuples(sheets.read_export(spark, str(tmp_path), "contact_sheet"))
        == [("도", "담", "이", "현", JAN)] * 2
    )
    write_export_file("short", "도메인명", "담당자명", "현재_담당")
    with pytest.raises(ValueError, match="이메일"):
        sheets.read_export(spark, str(tmp_path), "contact_sheet")


def test_records_round_trip_through_the_landing_zone(spark, tmp_path):
    base = {"repo": "o/r", "number": 1, "ingest_date": JAN}
    records = [
        {
            **base,
            "issue_id": 2**62,
            "title": "",
            "body": 'a\r\n"\\\x00\u2028😀',
            "labels": [None, "", "x"],
        },
        {**base, "issue_id": 1, "labels": []},
        {**base, "issue_id": 1, "labels": []},
    ]
    zone = landing.LandingZone(spark, str(tmp_path))
    extracted_df = table(spark, "raw_issues", records)
    zone.land("issues", extracted_df)
    assert collect_tuples(
        landing.get_valid_records(landing.parse_lines("issues", zone.lines("issues")))
    ) == collect_tuples(extracted_df)


def test_malformed_lines_are_separated_from_valid_records(spark):
    # Synthetic test data: deliberately malformed lines.
    malformed = [
        '{"comment_id": 1, "bo',
        '{"comment_id": "x"}',
        '{"body": "no id"}',
        '{"comment_id": 1} x',
        "[]",
        "",
    ]
    malformed += [
        f'{{"comment_id": 1, {field}}}'
        for field in ('"author": 7', '"body": {"x": 1}', '"parent_id": "2"')
    ]
    lines_df = table(
        spark,
        "line string, ingest_date date",
        [(line, JAN) for line in ['{"comment_id": 7}', *malformed]],
    )
    parsed_df = landing.parse_lines("comments", lines_df)
    assert collect_tuples(landing.get_valid_records(parsed_df), "comment_id") == [(7,)]
    assert collect_tuples(landing.broken_lines(parsed_df)) == [
        (line, JAN) for line in sorted(malformed)
    ]


def test_array_field_accepts_only_strings_and_nulls(spark):
    # Synthetic test data: some labels deliberately have the wrong type.
    labels = [
        "null",
        "[]",
        "[null]",
        '["a", null]',
        '"a"',
        '[{"name": "bug"}]',
        '["a", 1]',
        "[true]",
        '[["a"]]',
    ]
    lines = [
        (f'{{"issue_id": {n}, "repo": "o/r", "number": 1, "labels": {x}}}', JAN)
        for n, x in enumerate(labels)
    ]
    parsed_df = landing.parse_lines(
        "issues", table(spark, "line string, ingest_date date", lines)
    )
    assert collect_tuples(
        landing.get_valid_records(parsed_df), "issue_id", "labels"
    ) == [*enumerate([None, [], [None], ["a", None]])]
    assert landing.broken_lines(parsed_df).count() == 5
