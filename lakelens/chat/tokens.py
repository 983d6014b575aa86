"""Estimate context window usage per message and conversation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from lakelens.chat.log import filter_entries, deduplicate_entries
from lakelens.functions.arrays import bind
from lakelens.functions.json_text import is_json_object, respaced
from lakelens.functions.text import estimated_model_tokens
from lakelens.operators.ordered import counter_block

TOKEN_BUDGET = 7000


def _estimate_call_tokens(call: Column) -> Column:
    args = when(is_json_object(call["args"]), respaced(call["args"]))
    return estimated_model_tokens(call["name"]) + bind(args, estimated_model_tokens)


def estimate_message_tokens(log: DataFrame) -> DataFrame:
    """Return deduplicated messages with `content_tokens`, `call_tokens` and their sum `tokens`. Edits are ignored.

    A tool call's token count covers its name, plus its whitespace-normalized arguments if they are a JSON object.
    """
    call_tokens = aggregate(
        "tool_calls",
        lit(0).cast("long"),
        lambda acc, call: acc + _estimate_call_tokens(call),
    )
    token_cols = {
        "content_tokens": estimated_model_tokens(col("content")),
        "call_tokens": coalesce(call_tokens, lit(0)),
    }
    messages = deduplicate_entries(
        filter_entries(log, "message").withColumns(token_cols)
    )
    return messages.withColumn("tokens", col("content_tokens") + col("call_tokens"))


def check_conversation_budgets(
    messages: DataFrame, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Aggregate total and tool-result tokens per conversation, and flag conversations that exceed the budget."""
    return messages.groupBy("conv_id").agg(
        count("*").alias("n_messages"),
        F.sum("tokens").alias("total_tokens"),
        F.sum(when(col("msg_type") == "tool", col("tokens")).otherwise(0)).alias(
            "tool_tokens"
        ),
        (F.sum("tokens") > budget).alias("over_budget"),
    )


def token_blocks(messages: DataFrame, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Sum `tokens` per conversation and `seq` block, collecting messages that could cross the budget in `opening`."""
    tokens = col("tokens")
    running_total = col("so_far")
    candidate = when(
        (tokens > 0) & (running_total - tokens <= budget),
        struct("seq", "ts", running_total),
    )
    return (
        deduplicate_entries(messages)
        .withColumn("block", counter_block("seq"))
        .withColumn(
            "so_far",
            F.sum(tokens).over(Window.partitionBy("conv_id", "block").orderBy("seq")),
        )
        .groupBy("conv_id", "block")
        .agg(
            F.sum(tokens).alias("tokens"),
            sort_array(collect_list(candidate)).alias("opening"),
        )
    )


def find_budget_crossings(blocks: DataFrame, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Find the message where each conversation's running total first exceeds the budget, from `token_blocks` output."""
    conv_window = Window.partitionBy("conv_id")
    prior_tokens = col("before")
    totals = {
        "before": F.sum("tokens").over(conv_window.orderBy("block")) - col("tokens"),
        "total_tokens": F.sum("tokens").over(conv_window),
    }
    crossing = get(
        F.filter("opening", lambda message: prior_tokens + message["so_far"] > budget),
        0,
    )
    return (
        blocks.withColumns(totals)
        .filter((prior_tokens <= budget) & (prior_tokens + col("tokens") > budget))
        .select(
            "conv_id",
            crossing["seq"].alias("crossed_seq"),
            crossing["ts"].alias("crossed_at"),
            (prior_tokens + crossing["so_far"]).alias("tokens_at_crossing"),
            "total_tokens",
        )
    )
