"""Tests for conversations and replies. All chat turns and reply lines are synthetic."""

import json
import random

import pytest

from lakelens.chat import context, display, history, tokens
from lakelens.chat.context import CLEARED_RESULT_PLACEHOLDER, ClearingRule
from tests.support import collect_dicts, table, collect_tuples, utc

NOON = utc("2025-12-01T12:00")


def make_chat_log(spark, *entries):
    rows = [
        {"conv_id": 1, "seq": seq, "ts": NOON, "op": "message", **entry}
        for seq, entry in enumerate(entries)
    ]
    return table(spark, "chat_log", rows + rows[::2])


def create_reply_lines_df(spark, *lines):
    return table(
        spark, "reply_lines", [(1, seq, NOON, line) for seq, line in enumerate(lines)]
    )


def data(**chunk) -> str:
    return f"data: {json.dumps(chunk)}"


def test_tool_call_tokens_include_name_and_valid_arguments(spark):
    calls = [
        {"name": "find", "args": '{"a":1,\n "b":"x,y"}'},
        {"name": None, "args": "[1]"},
        None,
    ]
    messages_df = tokens.estimate_message_tokens(
        make_chat_log(spark, {"content": "abcd", "tool_calls": calls}, {})
    )
    assert collect_tuples(messages_df, "seq", "content_tokens", "call_tokens") == [
        (0, 2, 2 + 6),
        (1, 0, 0),
    ]


def get_cleared_ids_sequentially(messages: list[dict], rules) -> set[int]:
    cleared = set()
    for rule in rules:
        if (
            sum(6 if m["seq"] in cleared else m["tokens"] for m in messages)
            > rule.trigger
        ):
            results = [
                m
                for m in messages
                if m["msg_type"] == "tool" and m["tool_name"] not in rule.excluded_tools
            ]
            retained_call_ids = [m["tool_call_id"] for m in results[::-1][: rule.keep]]
            cleared |= {
                m["seq"] for m in results if m["tool_call_id"] not in retained_call_ids
            }
    return cleared


def test_chained_clearing_rules_match_sequential_application(spark):
    rng = random.Random(4)
    conversations = [
        [
            {
                "conv_id": conv_id,
                "seq": seq,
                "msg_type": rng.choice(["tool", "tool", "ai", None]),
                "tool_name": rng.choice(["plan", "search", None]),
                "tool_call_id": rng.choice([*"abcde", None]),
                "tokens": rng.choice([0, 10, 50]),
            }
            for seq in range(rng.randint(1, 14))
        ]
        for conv_id in range(300)
    ]
    rules = [ClearingRule(200, 3, ["plan"]), ClearingRule(150, 1), ClearingRule(180, 0)]
    schema = "conv_id bigint, seq bigint, msg_type string, tool_name string, tool_call_id string, tokens bigint"
    messages_df = table(spark, f"{schema}, content string", sum(conversations, []))
    expected = [
        (c[0]["conv_id"], seq, CLEARED_RESULT_PLACEHOLDER, 6)
        for c in conversations
        for seq in get_cleared_ids_sequentially(c, rules)
    ]
    edited_df = context.apply_clearing_rules(messages_df, rules)
    assert collect_tuples(
        edited_df.filter("cleared"), "conv_id", "seq", "content", "tokens"
    ) == sorted(expected)
    assert edited_df.count() == messages_df.count()


def test_clearing_content_is_idempotent_and_preserves_tool_calls(spark):
    call = {
        "msg_type": "ai",
        "tool_calls": [{"id": "0", "name": "search", "args": "{}"}],
    }
    results = [
        {"msg_type": "tool", "tool_call_id": str(n), "content": "x" * 400}
        for n in range(3)
    ]
    rules = [ClearingRule(trigger=10, keep=1)]
    edited_df = context.apply_clearing_rules(
        tokens.estimate_message_tokens(make_chat_log(spark, call, *results)), rules
    )
    assert [text for _, text in collect_tuples(edited_df, "seq", "content")] == [
        None,
        CLEARED_RESULT_PLACEHOLDER,
        CLEARED_RESULT_PLACEHOLDER,
        "x" * 400,
    ]
    assert collect_tuples(
        context.apply_clearing_rules(edited_df, rules), "seq", "content"
    ) == collect_tuples(edited_df, "seq", "content")
    assert (
        collect_dicts(edited_df.filter("seq = 0"))[0]["tool_calls"]
        == call["tool_calls"]
    )


def test_ignores_edits_before_creation_and_messages_after_deletion(spark):
    log_df = make_chat_log(
        spark,
        {"op": "edit", "message_id": "m", "content": "too early"},
        {
            "message_id": "m",
            "content": "first",
            "blocks": [{"type": "text", "text": "t"}],
        },
        {"message_id": "m", "content": "reused id"},
        {"message_id": "n", "content": "kept"},
        {"op": "edit", "message_id": "m", "content": None},
        {"conv_id": 2, "op": "delete"},
        {"conv_id": 2, "message_id": "late"},
    )
    columns = "message_no", "message_id", "content", "n_blocks", "n_edits"
    assert collect_tuples(history.get_current_messages(log_df), *columns) == [
        (1, "m", None, 0, 1),
        (2, "n", "kept", 0, 0),
    ]
    assert collect_tuples(
        history.build_conversation_index(log_df), "conv_id", "title", "message_ids"
    ) == [(1, None, ["m", "n"])]


def test_blocks_take_precedence_over_plain_content(spark):
    blocks = [
        {"type": "text", "text": " "},
        None,
        {"type": "image", "text": "x"},
        {"type": "output_text", "text": "b"},
    ]
    log_df = make_chat_log(
        spark,
        {"content": "plain"},
        {"content": "hidden", "blocks": []},
        {"blocks": blocks},
        {"content": ""},
    )
    assert collect_tuples(
        display.extract_visible_texts(log_df), "seq", "visible_text"
    ) == [(0, "plain"), (2, " \n\nb")]
