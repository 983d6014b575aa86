"""Tests for search, using a few handwritten chunks with two-dimensional vectors."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from lakelens.search import dense, evaluation, hybrid, keyword, queries, requests
from lakelens.search.hybrid import Collection, Weights
from lakelens.sources.raw import read_table, table_path
from tests.support import (
    arrow_table,
    assert_same_table,
    run_sql_definition,
    collect_dicts,
    final_plan,
    table,
    collect_tuples,
)


def create_chunks_df(spark, *chunks):
    """Create a chunks DataFrame from `(uid, text, vector)` tuples, where uid is `document#index`."""
    rows = [
        (uid, uid.split("#")[0], "o/r", "ISSUE", int(uid.split("#")[1]), text, vector)
        for uid, text, vector in chunks
    ]
    return table(spark, "chunk_vectors", rows)


def create_search_requests_df(spark, *overrides):
    defaults = {"query_text": "spf", "dense_vector": [1.0, 0.0]}
    rows = [
        {"request_id": n, **defaults, **fields} for n, fields in enumerate(overrides)
    ]
    return table(spark, "search_requests", rows)


def test_request_validation_assigns_the_first_matching_status(spark):
    requests_df = create_search_requests_df(
        spark,
        {"query_text": "\u3000\t", "top_k": 0},
        {"query_text": "?!", "top_k": 51},
        {"query_text": "?!", "dense_vector": None},
        {"dense_vector": [1.0, float("nan")]},
        {"repo": "", "doc_types": ["issue", "ISSUE", "", None], "top_k": 17},
        {"repo": "O/R"},
    )
    report_df = requests.build_validation_report(
        requests.validate_requests(requests_df, 2),
        create_chunks_df(spark, ("a#0", None, None)),
    )
    assert collect_tuples(report_df) == [
        (0, "blank_query", 0, None, None),
        (1, "bad_top_k", 51, None, None),
        (2, "no_tokens", 5, None, None),
        (3, "bad_vector", 5, None, None),
        (4, "accepted", 17, 50, 1),
        (5, "accepted", 5, 15, 0),
    ]


def test_fusion_treats_a_missing_score_as_zero(spark):
    chunks_df = create_chunks_df(
        spark,
        ("a#0", "other", [0.9, 0.0]),
        ("b#0", "spf SPF", [0.5, 0.0]),
        ("c#0", "spf", []),
    )
    result = hybrid.hybrid_search(
        create_search_requests_df(spark, {}, {"query_text": None}),
        Collection.of(chunks_df, 2),
    )
    hits = collect_tuples(result.hits, "rank", "doc_uid", "score")
    assert [(uid, round(score, 6)) for _, uid, score in hits] == [
        ("b", 1.1),
        ("a", 0.54),
        ("c", 0.4),
    ]
    assert collect_tuples(result.rejected) == [(1, "blank_query")]


def test_returns_fewer_than_top_k_hits_when_one_document_fills_the_prefetch(spark):
    same_doc_chunks = [(f"a#{n}", "spf", [1.0, 0.0]) for n in range(6)]
    collection = Collection.of(
        create_chunks_df(spark, *same_doc_chunks, ("b#0", "spf", [0.5, 0.0])), 2
    )
    assert collect_tuples(
        hybrid.hybrid_search(
            create_search_requests_df(spark, {"top_k": 2}), collection
        ).hits,
        "chunk_uid",
    ) == [("a#0",)]


@pytest.mark.parametrize("weights", [(-0.1, 1.0), (0.0, 0.0)])
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError):
        Weights(*weights)


@pytest.mark.parametrize(
    "search", [queries.sparse_search, queries.bm25_search, queries.dense_search]
)
def test_only_top_k_pairs_per_task_are_shuffled(spark, tiny, search):
    plan = final_plan(search(spark, tiny))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert not [
        keys for keys in shuffle_keys if "request_id" in keys and "chunk_uid" in keys
    ]
    assert "row_number(), 50, Partial" in plan


@pytest.mark.parametrize(
    "is_indexed, is_broadcast", [(False, True), (True, True), (False, False)]
)
def test_hot_term_scores_are_aggregated_in_bounded_size_tasks(
    spark, tmp_path, monkeypatch, is_indexed, is_broadcast
):
    monkeypatch.setattr(keyword, "MATCHES_PER_TASK", 1000, raising=False)
    if not is_broadcast:
        monkeypatch.setattr(keyword, "broadcast_if_small", lambda df: df)
    collection = Collection.of(
        create_chunks_df(spark, *((f"d{n:04}#0", "spf", None) for n in range(2000))), 2
    )
    if is_indexed:
        collection = collection.with_keyword_index(str(tmp_path))
    requests_df = requests.accepted(
        requests.validate_requests(
            create_search_requests_df(spark, *[{"top_k": 1}] * 20), 2
        )
    )
    with patch.object(keyword, "_best", wraps=keyword._best) as best_spy:
        hits = collect_tuples(
            collection.sparse_hits(requests_df),
            "request_id",
            "rank",
            "chunk_uid",
            "score",
        )
    assert hits == [
        (request_id, n + 1, f"d{n:04}#0", 1.0)
        for request_id in range(20)
        for n in range(3)
    ]
    partition_sizes = dict(
        collect_tuples(best_spy.call_args.args[0].groupBy(spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 20 * 2000 and max(partition_sizes) <= 2000


def test_persisted_keyword_index_matches_sql_definition(spark, small, tmp_path):
    vectors_df = keyword.with_sparse_vector(read_table(spark, small, "chunk_vectors"))
    keyword.KeywordIndex(spark, str(tmp_path)).build(vectors_df)
    hits_df = keyword.KeywordIndex(spark, str(tmp_path)).search(
        queries.accepted_requests(spark, small)
    )
    assert_same_table(
        hits_df.drop("top_k", "prefetch"), run_sql_definition(small, "sparse_search")
    )
    for path in tmp_path.rglob("part-*"):
        terms = pq.read_table(path)["term_index"].to_pylist()
        assert terms == sorted(terms)


def test_indexed_keyword_search_prunes_buckets_and_text_column(spark, tiny, tmp_path):
    unindexed = Collection.of(read_table(spark, tiny, "chunk_vectors"))
    requests_df = queries.accepted_requests(spark, tiny)
    hits_df = unindexed.with_keyword_index(str(tmp_path)).sparse_hits(requests_df)
    plan = final_plan(hits_df)
    assert re.search(
        r"PartitionFilters: \[bucket#\d+ IN.*PushedFilters: \[In\(term_index", plan
    )
    assert "chunk_text" not in plan
    assert_same_table(hits_df, unindexed.sparse_hits(requests_df))


def test_indexed_hybrid_search_closely_matches_exact_search(spark, small):
    exact_hits = {
        (hit["request_id"], hit["chunk_uid"])
        for hit in run_sql_definition(small, "hybrid_search_job").to_pylist()
    }
    indexed_hits = collect_tuples(
        queries.hybrid_search_indexed(spark, small), "request_id", "chunk_uid"
    )
    assert len(exact_hits.intersection(indexed_hits)) >= 0.95 * max(
        len(exact_hits), len(indexed_hits)
    )


def test_related_documents_exclude_self_and_break_ties_by_uid(spark):
    duplicates = [(f"c{n}#0", None, [1.0, 0.0]) for n in range(5)]
    edge_cases = [
        ("x#0", None, [1.0]),
        ("x#1", None, [0.5, 0.5]),
        ("x#2", None, [9.0, 9.0]),
        ("y#0", None, None),
    ]
    related_df = dense.find_related_documents(
        create_chunks_df(spark, *duplicates, *edge_cases), k=2, dim=2
    )
    expected = {"c0": "12", "c1": "02", "c2": "01", "c3": "01", "c4": "01", "x": "01"}
    assert collect_tuples(related_df, "doc_uid", "rank", "related_doc_uid") == [
        (uid, rank, f"c{n}")
        for uid, related_ids in expected.items()
        for rank, n in enumerate(related_ids, 1)
    ]


def test_evaluation_scores_each_method_against_relevance_judgments(spark):
    chunks_df = create_chunks_df(
        spark,
        ("meaning#0", "other", [1.0, 0.0]),
        ("near#0", "other", [0.5, 0.0]),
        ("words#0", "spf spf", [0.0, 1.0]),
        ("spam#0", "spf spf spf", [-9.0, 0.0]),
    )
    requests_df = requests.accepted(
        requests.validate_requests(create_search_requests_df(spark, {"top_k": 2}), 2)
    )
    judgments_df = table(
        spark, "request_id bigint, doc_uid string", [(0, "meaning"), (0, "words")]
    )
    weight_grid = [Weights(1, 0), Weights(0, 1), Weights()]
    report_df = evaluation.evaluate_weights(
        requests_df, Collection.of(chunks_df, 2), judgments_df, weight_grid
    )
    assert collect_tuples(
        report_df, "method", "precision", "recall", "mean_reciprocal_rank", "is_chosen"
    ) == [
        ("dense", 0.5, 0.5, 1.0, False),
        ("hybrid", 1.0, 1.0, 1.0, True),
        ("keyword", 0.5, 0.5, 0.5, False),
    ]


def test_evaluation_uses_majority_vote_and_selects_the_best_method(spark, tmp_path):
    def create_vector(first_component: float) -> list[float]:
        return [first_component] + [0.0] * 1023

    chunks = [
        ("meaning", "PR", "other", 1),
        ("near", "PR", "other", 0.5),
        ("words", "PR", "# spf spf", 0),
    ]
    chunks += [("spam", "PR", "spf spf spf", -9), ("filtered", "ISSUE", "spf", 1)]
    votes = [
        ("meaning", True),
        ("words", True),
        ("words", True),
        ("words", False),
        ("filtered", True),
    ]
    votes += [("gone", True), ("spam", None), ("near", False), ("near", True)]
    judgments = [(n, 1, uid, None, relevant) for n, (uid, relevant) in enumerate(votes)]
    tables = {
        "chunk_vectors": [
            (uid, uid, "o/r", doc_type, 0, text, create_vector(x))
            for uid, doc_type, text, x in chunks
        ],
        "search_requests": [(1, None, "spf", None, ["pr"], 2, create_vector(1))],
        "search_judgments": [*judgments, judgments[-1]],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), table_path(tmp_path, name))
    report_df = queries.search_quality_evaluation(spark, tmp_path).filter(
        "is_chosen or method != 'hybrid'"
    )
    expected = [("dense", 0.5, False), ("hybrid", 1.0, True), ("keyword", 0.5, False)]
    assert collect_tuples(report_df, "method", "recall", "is_chosen") == expected


def test_sample_evaluation_selects_weights_on_the_tuning_split(spark, small):
    rows = collect_dicts(queries.search_quality_evaluation(spark, small))
    chosen = {row["split"]: row for row in rows if row["is_chosen"]}
    assert len(rows) == 2 * len(evaluation.WEIGHT_GRID) and sorted(chosen) == [
        "held_out",
        "tuning",
    ]
    assert chosen["tuning"]["recall"] == pytest.approx(
        max(r["recall"] for r in rows if r["split"] == "tuning")
    )
