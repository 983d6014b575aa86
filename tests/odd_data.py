"""Edge-case copies of a sample dataset, with deliberately corrupted values, duplicate rows and hot keys."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakelens.sources.raw import SCHEMAS, table_path

NON_NULL_COLUMNS = {
    "usage_sheet": {"ingest_date"},
    "raw_issues": {"ingest_date", "issue_id", "number", "repo"},
    "raw_pull_requests": {"ingest_date", "pr_id", "number", "repo"},
    "raw_comments": {"ingest_date", "comment_id"},
    "raw_project_items": {"ingest_date", "project_item_id"},
    "raw_timeline": {"ingest_date", "event_uid"},
    "chunk_vectors": {"chunk_uid", "doc_uid", "repo", "doc_type", "chunk_index"},
    "search_requests": {"request_id", "requested_at"},
    "search_judgments": {"judgment_id", "request_id", "doc_uid"},
    "word_vectors": {"token"},
    "chat_log": {"conv_id", "seq", "ts", "op"},
    "reply_lines": {"response_id", "seq", "ts"},
    "documents": {"doc_id"},
}
# To simulate data skew, about a third of a table's rows copy these columns from a single row.
HOT_KEY_COLUMNS = {
    "usage_sheet": ["domain_name"],
    "contract_sheet": ["domain_name"],
    "contact_sheet": ["domain_name"],
    "raw_comments": ["parent_type", "parent_id"],
    "raw_timeline": ["parent_type", "parent_id", "created_at"],
    "raw_project_items": ["issue_id"],
    "chunk_vectors": ["chunk_text", "dense_vector"],
}
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\t",
        "\xa0",
        "a\r\nb",
        "a\x00b",
        'x,"y"\\',
        "미정 😀",
        "|",
        "```",
        "%/=",
        "null",
    ),
    *(
        "9" * 300,
        str(2**63 - 1),
        str(-(2**31)),
        "99.99.99",
        "1582-10-10T00:00:00",
        "9999-12-31T23:59:59.999Z",
    ),
]


def write_corrupted_copy(source: str, target: Path) -> str:
    """Write a corrupted copy of each table as a directory of three Parquet files. Duplicate rows remain identical."""
    for name in SCHEMAS:
        original = pq.read_table(table_path(source, name))
        rows = original.to_pylist()
        corrupted_rows = [_corrupt_row(name, row, rows[0]) for row in rows]
        if name not in (
            "chunk_vectors",
            "search_requests",
            "word_vectors",
            "documents",
        ):
            corrupted_rows += corrupted_rows[::20]
        random.Random(name).shuffle(corrupted_rows)
        table_dir = Path(table_path(target, name))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(corrupted_rows[part::3], original.schema),
                table_dir / f"{part}.parquet",
            )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for path in Path(source).glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), target / path.name)
    return str(target)


def _corrupt_row(table_name: str, row: dict, hot_key_row: dict) -> dict:
    rng, row = random.Random(repr(row)), dict(row)
    if rng.random() < 1 / 3:
        row.update(
            {
                column: hot_key_row[column]
                for column in HOT_KEY_COLUMNS.get(table_name, [])
            }
        )
    for column, value in row.items():
        if column not in NON_NULL_COLUMNS.get(table_name, ()) and rng.random() < 0.04:
            row[column] = _edge_case_value(value, rng) if rng.random() < 0.5 else None
    return row


def _edge_case_value(value, rng: random.Random):
    if isinstance(value, str):
        return rng.choice(EDGE_CASE_TEXTS)
    if isinstance(value, bool):
        return not value
    if isinstance(value, int):
        return rng.choice([-1, 0, 2**31 - 1])
    return [None, *value[1:]] if isinstance(value, list) else None
