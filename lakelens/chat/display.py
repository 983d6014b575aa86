"""Extract and repair user-visible message text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, coalesce, col, size

from lakelens.chat.log import ENTRY_KEY, filter_entries, deduplicate_entries
from lakelens.functions.markdown import ends_in_table, repair_table

VISIBLE_BLOCK_TYPES = ("text", "output_text")


def extract_visible_texts(log: DataFrame) -> DataFrame:
    """Concatenate each message's non-empty text blocks, separated by a blank line. Drop messages with none.

    Falls back to `content` when `blocks` is null.
    """
    block_texts = F.filter(
        "blocks", lambda block: block["type"].isin(*VISIBLE_BLOCK_TYPES)
    )["text"]
    texts = F.filter(coalesce(block_texts, array("content")), lambda text: text != "")
    return deduplicate_entries(
        filter_entries(log, "message")
        .withColumn("texts", texts)
        .filter(size("texts") > 0)
        .select(
            *ENTRY_KEY,
            "msg_type",
            size("texts").alias("n_blocks"),
            array_join("texts", "\n\n").alias("visible_text"),
        )
    )


def repair_trailing_tables(visible_messages: DataFrame) -> DataFrame:
    """Return assistant replies that end in a Markdown table, repairing the table if it was truncated."""
    text = col("visible_text")
    replies = visible_messages.filter((col("msg_type") == "ai") & ends_in_table(text))
    return replies.select(*ENTRY_KEY, repair_table(text).alias("repair")).select(
        *ENTRY_KEY, "repair.*"
    )
