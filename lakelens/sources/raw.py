"""Raw table schemas and readers. Each table is a `<name>.parquet` file or folder in the dataset's folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakelens.functions.times import Period
from lakelens.sources import storage

# Run date and reporting year for the predefined queries.
RUN_DATE = date(2026, 1, 1)
REPORT_YEAR = Period.year(2025)

_ITEM = (
    "repo string, number bigint, title string, body string, state string, author string, "
    "labels array<string>, assignees array<string>, created_at string, updated_at string, closed_at string"
)

# Schemas of tracker records as extracted; their bronze tables add the ingest date.
RECORD_SCHEMAS = {
    "issues": f"issue_id bigint, {_ITEM}",
    "pull_requests": f"pr_id bigint, {_ITEM}, merged_at string",
    "comments": (
        "comment_id bigint, parent_type string, parent_id bigint, author string, body string, "
        "created_at string, updated_at string"
    ),
    "project_items": (
        "project_item_id bigint, issue_id bigint, status string, customer_name string, issue_type string, "
        "channel string, platform string, updated_at string"
    ),
    "timeline": (
        "event_uid string, parent_type string, parent_id bigint, event_type string, detail string, "
        "created_at string"
    ),
}

SCHEMAS = {
    "usage_sheet": (
        "extract_date string, domain_name string, mail_count string, usage_bytes string, "
        "active_users string, ingest_date date"
    ),
    "contract_sheet": (
        "contract_no string, customer_name string, domain_name string, public_sector_type string, "
        "csp string, contract_gb string, contract_users string, open_date string, contract_date string"
    ),
    "contact_sheet": "domain_name string, contact_name string, email string, is_current_contact string",
    **{
        f"raw_{entity}": f"{schema}, ingest_date date"
        for entity, schema in RECORD_SCHEMAS.items()
    },
    "chunk_vectors": (
        "chunk_uid string, doc_uid string, repo string, doc_type string, chunk_index bigint, "
        "chunk_text string, dense_vector array<float>"
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp, query_text string, repo string, "
        "doc_types array<string>, top_k int, dense_vector array<float>"
    ),
    "search_judgments": "judgment_id bigint, request_id bigint, doc_uid string, assessor string, relevant boolean",
    "word_vectors": "token string, dense_vector array<float>",
    "chat_log": (
        "conv_id bigint, seq bigint, ts timestamp, op string, message_id string, msg_type string, "
        "content string, blocks array<struct<type string, text string>>, tool_name string, "
        "tool_call_id string, tool_calls array<struct<id string, name string, args string>>"
    ),
    "reply_lines": "response_id bigint, seq bigint, ts timestamp, line string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream of existing and new files."""
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # File streams require a folder or a glob pattern, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return storage.file_stream_reader(spark, SCHEMAS[name]).parquet(path)


def location_and_dataset(data_dir: str) -> tuple[str, str]:
    """Split a dataset path into the layer location and dataset name that jobs expect."""
    location, separator, dataset = str(data_dir).rstrip("/").rpartition("/")
    return location if separator else ".", dataset
