"""Build a daily snapshot of current messages from the chat log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakelens.chat.history import get_current_messages
from lakelens.sources.tables import SnapshotTable

MESSAGES_SCHEMA = (
    "conv_id bigint, message_id string, message_no bigint, msg_type string, content string, n_blocks int, "
    "n_edits bigint, updated_at timestamp"
)


def messages_table(
    spark: SparkSession, silver_location: str, dataset: str
) -> SnapshotTable:
    """Return the table of messages in non-deleted conversations, with one snapshot per run date."""
    return SnapshotTable(
        spark, f"{silver_location}/{dataset}/messages", MESSAGES_SCHEMA
    )


def apply_log(
    chat_log: DataFrame, silver_location: str, dataset: str, run_date: date
) -> int:
    """Apply the log's messages, edits and deletions, write the snapshot, and return the message count."""
    return messages_table(chat_log.sparkSession, silver_location, dataset).write(
        get_current_messages(chat_log), run_date
    )
