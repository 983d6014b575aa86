"""Prune conversations that exceed a token threshold by replacing old tool results with a placeholder.

Earlier rules affect whether a rule fires, but not which results it would clear. Each message therefore gets
a bitmask with one bit per rule, and the rules are evaluated on a small set of totals aggregated by conversation
and bitmask. This avoids collecting an entire conversation in a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    isnotnull,
    lit,
    struct,
    when,
)

from lakelens.chat.log import ENTRY_KEY
from lakelens.chat.tokens import TOKEN_BUDGET
from lakelens.functions.text import estimated_model_tokens
from lakelens.operators.joins import salted_lookup, union_all
from lakelens.operators.ranking import top_per_group
from lakelens.sources.storage import materialize

# Shown to the model in place of a cleared result. Korean for "earlier call result omitted".
CLEARED_RESULT_PLACEHOLDER = "[이전 호출 결과 생략됨]"


@dataclass(frozen=True)
class ClearingRule:
    """Clear all but the latest `keep` tool results when a conversation exceeds `trigger` tokens.

    Retention is by call id, so an older result that shares a retained id is also retained. Results from
    `excluded_tools` are never cleared and do not count towards `keep`.
    """

    trigger: int = TOKEN_BUDGET
    keep: int = 3
    excluded_tools: Sequence[str] = ()

    def __post_init__(self):
        if self.keep < 0:
            raise ValueError(f"keep must not be negative: {self.keep}")

    def is_candidate(self) -> Column:
        """Return whether a message is a tool result that this rule may clear."""
        is_excluded = col("tool_name").isin(list(self.excluded_tools)).eqNullSafe(True)
        return col("msg_type").eqNullSafe("tool") & ~is_excluded


def apply_clearing_rules(
    messages: DataFrame, rules: Sequence[ClearingRule]
) -> DataFrame:
    """Apply the rules in order to messages with token counts, updating `content` and `tokens` and adding `cleared`.

    All messages and tool calls are preserved, so each result stays paired with its call.
    """
    metadata = _extract_message_metadata(messages)
    retained_calls = _get_retained_calls(metadata, rules)
    decisions = (
        _evaluate_rules(metadata, retained_calls, rules)
        .filter("fired != 0")
        .join(retained_calls, "conv_id", "left")
    )
    tool_results = salted_lookup(
        metadata.filter("msg_type = 'tool'"), decisions, ["conv_id"], "seq"
    )
    to_clear = tool_results.filter(_is_cleared(_clearing_bitmask(rules)))
    is_cleared = isnotnull("cleared")
    return (
        messages.drop("cleared", "content_tokens", "call_tokens")
        .join(
            to_clear.select(*ENTRY_KEY, lit(True).alias("cleared")), ENTRY_KEY, "left"
        )
        .withColumns(
            {
                "content": when(is_cleared, CLEARED_RESULT_PLACEHOLDER).otherwise(
                    col("content")
                ),
                "tokens": when(is_cleared, _placeholder_tokens()).otherwise(
                    col("tokens")
                ),
                "cleared": is_cleared,
            }
        )
    )


def compute_context_savings(
    messages: DataFrame, rules: Sequence[ClearingRule]
) -> DataFrame:
    """Count rules fired and messages cleared per conversation, with token `totals` initially and after each rule."""
    n_cleared = _sum_over_patterns(
        lambda p: when(_is_cleared(p["marks"]), p["n_messages"]).otherwise(0)
    )
    metadata = _extract_message_metadata(messages)
    return _evaluate_rules(
        metadata, _get_retained_calls(metadata, rules), rules
    ).select(
        "conv_id",
        "totals",
        bit_count("fired").alias("n_rules_fired"),
        n_cleared.alias("n_cleared"),
    )


def _extract_message_metadata(messages: DataFrame) -> DataFrame:
    """Materialize only the columns the rules need, so repeated passes don't scan the message text."""
    return materialize(
        messages.select(*ENTRY_KEY, "msg_type", "tool_name", "tool_call_id", "tokens")
    )


def _placeholder_tokens() -> Column:
    return estimated_model_tokens(lit(CLEARED_RESULT_PLACEHOLDER))


def _is_cleared(bitmask: Column) -> Column:
    return bitmask.bitwiseAND(col("fired")) != 0


def _sum_over_patterns(value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        "patterns", lit(0).cast("long"), lambda acc, pattern: acc + value_fn(pattern)
    )


def _rule_call_key(rule_index: int) -> Column:
    """Build a composite key from the rule index and call id. Struct comparison treats null ids as equal."""
    return struct(lit(rule_index).alias("rule"), "tool_call_id")


def _get_retained_calls(
    messages: DataFrame, rules: Sequence[ClearingRule]
) -> DataFrame:
    """Collect the calls each rule would retain, at most `keep` per rule and conversation."""
    latest_calls = union_all(
        top_per_group(
            messages.filter(rule.is_candidate()), ["conv_id"], [desc("seq")], rule.keep
        ).select("conv_id", _rule_call_key(rule_index).alias("call"))
        for rule_index, rule in enumerate(rules)
    )
    return latest_calls.groupBy("conv_id").agg(collect_list("call").alias("kept_calls"))


def _clearing_bitmask(rules: Sequence[ClearingRule]) -> Column:
    """Build a bitmask where bit i is set if rule i would clear the message. Requires the `kept_calls` column."""
    bitmask = lit(0)
    for rule_index, rule in enumerate(rules):
        is_retained = array_contains(
            "kept_calls", _rule_call_key(rule_index)
        ).eqNullSafe(True)
        bitmask += when(rule.is_candidate() & ~is_retained, 1 << rule_index).otherwise(
            0
        )
    return bitmask


def _evaluate_rules(
    messages: DataFrame, retained_calls: DataFrame, rules: Sequence[ClearingRule]
) -> DataFrame:
    """Compute each conversation's `fired` rule bitmask and its token `totals` initially and after each rule."""
    total_tokens = _sum_over_patterns(
        lambda p: when(
            _is_cleared(p["marks"]), p["n_messages"] * _placeholder_tokens()
        ).otherwise(p["tokens"])
    )
    conversations = (
        salted_lookup(messages, retained_calls, ["conv_id"], "seq", "left")
        .groupBy("conv_id", _clearing_bitmask(rules).alias("marks"))
        .agg(count("*").alias("n_messages"), F.sum("tokens").alias("tokens"))
        .groupBy("conv_id")
        .agg(collect_list(struct("marks", "n_messages", "tokens")).alias("patterns"))
        .withColumn("fired", lit(0))
        .withColumn("totals", array(total_tokens))
    )
    for rule_index, rule in enumerate(rules):
        fired_bit = when(
            element_at("totals", -1) > rule.trigger, 1 << rule_index
        ).otherwise(0)
        conversations = conversations.withColumn("fired", col("fired") + fired_bit)
        conversations = conversations.withColumn(
            "totals", concat("totals", array(total_tokens))
        )
    return conversations
