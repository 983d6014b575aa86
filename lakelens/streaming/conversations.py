"""Streaming jobs that process the chat log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from lakelens.chat import history, tokens
from lakelens.chat.log import MESSAGE_KEY
from lakelens.operators.joins import broadcast_if_small, lookup
from lakelens.sources.keyed import KeyedTable
from lakelens.streaming.journal import BlockSummaries, Journal
from lakelens.streaming.runner import TableJob

TOKEN_BLOCKS_SCHEMA = "conv_id bigint, block bigint, tokens bigint, opening array<struct<seq bigint, ts timestamp, so_far bigint>>"
ALERTS_SCHEMA = "conv_id bigint, crossed_seq bigint, crossed_at timestamp, tokens_at_crossing bigint, total_tokens bigint"
MESSAGES_SCHEMA = (
    "conv_id bigint, message_id string, seq bigint, msg_type string, content string, n_edits bigint, "
    "updated_at timestamp"
)


class BudgetAlerts(TableJob):
    """Maintains one alert per conversation over the token budget. Late messages can change the crossing point."""

    def __init__(
        self, spark: SparkSession, folder: str, budget: int = tokens.TOKEN_BUDGET
    ):
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/alerts", ALERTS_SCHEMA, ["conv_id"])
        )
        summarize = partial(tokens.token_blocks, budget=budget)
        self._blocks = BlockSummaries(
            spark, folder, "conv_id", TOKEN_BLOCKS_SCHEMA, summarize
        )
        self._budget = budget

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tokens_df = tokens.estimate_message_tokens(batch_df).select(
            "conv_id", "seq", "ts", "tokens"
        )
        self.table.upsert(
            tokens.find_budget_crossings(
                self._blocks.update(tokens_df, batch_id), self._budget
            )
        )


class MessageStore(TableJob):
    """Maintains the latest state of each message in non-deleted conversations.

    Events may be out of order: an edit can arrive before its message, and a message after its conversation is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            folder,
            KeyedTable(spark, f"{folder}/messages", MESSAGES_SCHEMA, MESSAGE_KEY),
        )
        self._journal = Journal(spark, f"{folder}/journal", MESSAGE_KEY)
        self._deleted = KeyedTable(
            spark, f"{folder}/deleted_conversations", "conv_id bigint", ["conv_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_version = self._deleted.version()
        self._deleted.upsert(history.deleted_conversations(batch_df))
        newly_deleted_df = broadcast_if_small(
            self._deleted.written_since(previous_version)
        )
        events_df = batch_df.filter(
            col("op").isin("message", "edit") & isnotnull("message_id")
        ).select(*MESSAGE_KEY, "seq", "ts", "op", "msg_type", "content")
        updates_df = history.apply_message_edits(
            self._journal.append(events_df, batch_id)
        )
        self.table.upsert(
            lookup(
                updates_df,
                broadcast_if_small(self._deleted.read()),
                ["conv_id"],
                "left_anti",
            ),
            remove=self.table.read_keys(newly_deleted_df),
        )
