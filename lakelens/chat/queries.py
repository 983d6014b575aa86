"""Built-in conversation queries over the chat log in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelens.chat import context, display, history, tokens
from lakelens.chat.context import ClearingRule
from lakelens.chat.log import ENTRY_KEY
from lakelens.sources.raw import read_table

# The to-do list holds the assistant's plan, so the default rule excludes it from clearing.
DEFAULT_RULE = ClearingRule(excluded_tools=["write_todos"])
FALLBACK_RULE = ClearingRule(trigger=500, keep=1)


def _read_chat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_log")


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token count of each message."""
    messages = tokens.estimate_message_tokens(_read_chat_log(spark, data_dir))
    return messages.select(
        *ENTRY_KEY, "msg_type", "content_tokens", "call_tokens", "tokens"
    )


def conversation_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag conversations that exceed the token budget."""
    return tokens.check_conversation_budgets(message_tokens(spark, data_dir))


def context_editing_job(
    spark: SparkSession, data_dir: str, rule: ClearingRule = DEFAULT_RULE
) -> DataFrame:
    """Return all messages, with old tool results cleared in conversations over the token threshold."""
    pruned = context.apply_clearing_rules(
        tokens.estimate_message_tokens(_read_chat_log(spark, data_dir)), [rule]
    )
    return pruned.select(
        *ENTRY_KEY,
        "msg_type",
        "tool_name",
        "tool_call_id",
        "content",
        "tokens",
        "cleared"
    )


def context_rule_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token savings per conversation from the default rule followed by the stricter fallback rule."""
    messages = tokens.estimate_message_tokens(_read_chat_log(spark, data_dir))
    savings = context.compute_context_savings(messages, [DEFAULT_RULE, FALLBACK_RULE])
    stages = ("tokens_before", "tokens_after_first", "tokens_after_second")
    totals = [col("totals")[i].alias(name) for i, name in enumerate(stages)]
    return savings.select("conv_id", *totals, "n_rules_fired", "n_cleared")


def visible_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user-visible text of each message."""
    return display.extract_visible_texts(_read_chat_log(spark, data_dir))


def markdown_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replies that end in a Markdown table, with truncated tables repaired."""
    return display.repair_trailing_tables(visible_message_text(spark, data_dir))


def conversation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-deleted conversations with their ordered message ids."""
    return history.build_conversation_index(_read_chat_log(spark, data_dir))


def reply_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and dislikes per day."""
    return history.aggregate_daily_feedback(_read_chat_log(spark, data_dir))
