"""Chat log helpers. Entries are ordered by `seq` within a conversation and may arrive duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

ENTRY_KEY = ["conv_id", "seq"]
MESSAGE_KEY = ["conv_id", "message_id"]


def filter_entries(log: DataFrame, op: str) -> DataFrame:
    """Filter entries by operation: create, message, edit, feedback or delete. Does not deduplicate."""
    return log.filter(col("op") == op)


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by `conv_id` and `seq`. Rows with the same key are assumed to be identical."""
    return entries.dropDuplicates(ENTRY_KEY)
