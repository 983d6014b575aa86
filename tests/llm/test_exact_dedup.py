"""Tests for merge-tree exact deduplication, checked against grouping directly by text."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, left, lit, lower, when

from lakelens.llm import exact_dedup, queries
from tests.llm.samples import DOCS_SCHEMA, make_corpus
from tests.support import (
    assert_same_table,
    run_sql_definition,
    collect_dicts,
    table,
    collect_tuples,
)


def test_sample_duplicate_groups_match_sql(spark, odd):
    assert_same_table(
        queries.exact_copies(spark, odd), run_sql_definition(odd, "exact_copies")
    )


def test_merge_rounds_halve_nodes_and_keep_runs_sorted_distinct_and_bounded(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 397).cast("string"))
    digests = spark.range(3000).select(
        exact_dedup.content_key(text),
        (col("id") % 8).alias("holder"),
        col("id").alias("identifier"),
    )
    runs = exact_dedup.build_leaf_runs(digests, n_shards=10)
    for expected_nodes in ({0, 2, 4, 6}, {0, 4}, {0}):
        runs = exact_dedup.merge_round(runs)
        rows = collect_dicts(runs)
        assert {row["holder"] for row in rows} == expected_nodes
        assert sum(entry["n_rows"] for row in rows for entry in row["run"]) == 3000
        for row in rows:
            run_digests = [entry["content"]["digest"] for entry in row["run"]]
            assert run_digests == sorted(set(run_digests)) and len(run_digests) < 80
    min_ids = {"hot" if n % 3 == 0 else n % 397: n for n in reversed(range(3000))}
    assert sorted(
        entry["identifier"] for row in rows for entry in row["run"]
    ) == sorted(min_ids.values())


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_handles_nulls_extreme_ids_and_duplicate_rows(spark, keep, choose):
    rows = [
        (1, None),
        (2, ""),
        (-(2**63), "a"),
        (2**63 - 1, "a"),
        (None, "a"),
        (None, "b"),
    ]
    rows += [(3, "A"), (3, "A"), (3, "c")]
    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id))
    actual = exact_dedup.find_duplicates(
        table(spark, DOCS_SCHEMA, rows).repartition(5), keep, rounds=2, run_entries=2
    )
    assert sorted(
        collect_tuples(actual, "doc_id", "keep_id", "group_size", "kept"), key=repr
    ) == sorted(expected, key=repr)


def test_deduplicates_hot_key_after_normalising(spark):
    docs = spark.range(18_000).selectExpr(
        "id as doc_id", "elt(int(id % 3) + 1, 'hot', 'HOT', string(id)) as text"
    )
    counts = (
        exact_dedup.find_duplicates(docs, normalise=lower)
        .groupBy("group_size", "kept")
        .count()
    )
    assert collect_tuples(counts) == [
        (1, True, 6000),
        (12_000, False, 11_999),
        (12_000, True, 1),
    ]


def test_digest_collision_raises(spark):
    original_content_key = exact_dedup.content_key
    with patch.object(
        exact_dedup,
        "content_key",
        lambda text: original_content_key(left(text, lit(1))),
    ):
        with pytest.raises(exact_dedup.DigestCollisionError):
            exact_dedup.find_duplicates(make_corpus(spark, ["ab", "ac"]))
