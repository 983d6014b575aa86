"""Tests for each pipeline stage, and for every query on empty and dirty tables. All texts are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakelens.llm import queries
from lakelens.sources.raw import table_path
from tests.llm.samples import DOCS_SCHEMA, generate_prose, words
from tests.support import arrow_table, collect_tuples

# Input column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "text_hash document row kept score rank start content matches host rule count words Label".split()
LEAKED_TEXT = " ".join(words(30, "leak"))
LOW_QUALITY_TEXTS = {
    n: "### ".join(words(2, n) * (n - 80)).upper() for n in range(100, 130)
}
ROWS = [
    *((n, generate_prose(60 + 9 * n, n)) for n in range(60)),
    *LOW_QUALITY_TEXTS.items(),
    (200, generate_prose(60, 0)),
    (1, generate_prose(69, 1)),
    (201, generate_prose(78, 2).replace(" ", "  ")),
    (
        202,
        f"{generate_prose(100, 'before')} {LEAKED_TEXT} {generate_prose(100, 'after')}",
    ),
    (None, generate_prose(87, 3)),
    (None, generate_prose(200, "without an id")),
]
ROWS_WITH_EDGE_CASES = [
    *ROWS,
    (300, None),
    (301, ""),
    (302, generate_prose(50_000, "long")),
    (None, None),
]
QUERIES = [
    queries.quality_scores,
    queries.texts_without_repeats,
    queries.tokens_per_line,
    queries.exact_copies,
    queries.stored_token_ids,
    queries.personal_data,
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.piece_ids,
    queries.near_copies,
]


def write_corpus(data_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": (DOCS_SCHEMA, rows),
        "labels": (
            "doc_id bigint, quality int",
            [(doc_id, int(doc_id not in LOW_QUALITY_TEXTS)) for doc_id, _ in rows],
        ),
        "benchmark": (
            "item_id bigint, text string",
            [(1, LEAKED_TEXT), (1, LEAKED_TEXT), (None, None)] if rows else [],
        ),
        "pages": ("page_id bigint, url string", rows),
    }
    for name, (schema, records) in tables.items():
        full_schema = ", ".join(
            [schema, *(f"{column} string" for column in CONFLICTING_COLUMNS)]
        )
        pq.write_table(
            arrow_table(
                full_schema, [(*row, None, *CONFLICTING_COLUMNS[1:]) for row in records]
            ),
            table_path(data_dir, name),
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ROWS)
    docs, remaining_ids = queries.read_table(spark, data_dir, "documents"), [
        doc_id for doc_id, _ in ROWS
    ]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        (LOW_QUALITY_TEXTS, [0, 1, None], [201], [202], []),
        strict=True,
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted(
            (doc_id for (doc_id,) in collect_tuples(docs, "doc_id")), key=repr
        ) == sorted(remaining_ids, key=repr), name
        if dropped_ids:
            assert docs.schema == input_docs.schema and set(
                collect_tuples(docs)
            ) <= set(collect_tuples(input_docs))
    assert docs.filter("not round_trip or n_pieces = 0").isEmpty()


@pytest.mark.parametrize("rows", [[], ROWS_WITH_EDGE_CASES], ids=["empty", "untidy"])
def test_every_query_returns_expected_row_count(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, rows)
    expected = dict.fromkeys(QUERIES, len(rows)) | {
        queries.benchmark_leaks: len(set(rows))
    }
    if not rows:
        expected[corpus_pipeline.run] = 0
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda query: query(spark, data_dir).toArrow().num_rows, expected
        )
    assert dict(zip(expected, counts)) == expected
