"""Derive current state from the chat log: active conversations, their messages, and user feedback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from lakelens.chat.log import MESSAGE_KEY, filter_entries, deduplicate_entries
from lakelens.functions.numbers import percent
from lakelens.functions.times import utc_date
from lakelens.operators.joins import count_rows_per_key, lookup, salted_lookup
from lakelens.operators.ordered import (
    counter_block,
    collect_ordered_list,
    with_row_numbers,
)
from lakelens.operators.ranking import first_per_key


def deleted_conversations(log: DataFrame) -> DataFrame:
    """Return the `conv_id` of each deleted conversation. Deletion is permanent, regardless of later entries."""
    return filter_entries(log, "delete").select("conv_id").distinct()


def _get_messages_with_id(log: DataFrame) -> DataFrame:
    return filter_entries(log, "message").filter(isnotnull("message_id"))


def apply_message_edits(log: DataFrame) -> DataFrame:
    """Return each message's first entry with `content` and `updated_at` from its latest edit, plus `n_edits`.

    An edit applies only if its `seq` is greater than the message's. Deletions are not applied.
    """
    first_seqs = (
        _get_messages_with_id(log)
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("seq").alias("sent_seq"))
    )
    edits = (
        lookup(
            deduplicate_entries(filter_entries(log, "edit")), first_seqs, MESSAGE_KEY
        )
        .filter(col("seq") > col("sent_seq"))
        .groupBy(*MESSAGE_KEY)
        .agg(
            count("*").alias("n_edits"),
            max_by(struct("content", "ts"), "seq").alias("last_edit"),
        )
    )
    latest_version = coalesce("last_edit", struct("content", "ts"))
    return (
        first_per_key(_get_messages_with_id(log), MESSAGE_KEY, ["seq"])
        .join(edits, MESSAGE_KEY, "left")
        .withColumns(
            {"content": latest_version["content"], "updated_at": latest_version["ts"]}
        )
        .fillna(0, ["n_edits"])
        .drop("last_edit")
    )


def get_current_messages(log: DataFrame) -> DataFrame:
    """Return each non-deleted conversation's messages, numbered from 1. An edit replaces a message's blocks."""
    n_blocks = when(
        (col("n_edits") == 0) & isnotnull("blocks"), size("blocks")
    ).otherwise(0)
    output_cols = ["msg_type", "content", "n_blocks", "n_edits", "updated_at"]
    messages = (
        apply_message_edits(log)
        .withColumn("n_blocks", n_blocks)
        .select(*MESSAGE_KEY, "seq", *output_cols)
    )
    deleted_ids = deleted_conversations(log)
    row_counts = count_rows_per_key(log, ["conv_id"])
    active_messages = salted_lookup(
        messages, deleted_ids, ["conv_id"], "seq", "left_anti", row_counts
    )
    numbered = with_row_numbers(
        active_messages, ["conv_id"], ["seq"], "message_no", counter_block("seq")
    )
    return numbered.select(*MESSAGE_KEY, "message_no", *output_cols)


def build_conversation_index(log: DataFrame) -> DataFrame:
    """Return one row per non-deleted conversation with its title, first and last activity, and ordered message ids."""
    active_conversations = (
        log.groupBy("conv_id")
        .agg(
            F.min("ts").alias("created_at"),
            F.max("ts").alias("updated_at"),
            bool_or(col("op") == "delete").alias("is_deleted"),
        )
        .filter("not is_deleted")
    )
    titles = (
        filter_entries(log, "create")
        .groupBy("conv_id")
        .agg(min_by("content", "seq").alias("title"))
    )
    first_seqs = (
        _get_messages_with_id(log).groupBy(*MESSAGE_KEY).agg(F.min("seq").alias("seq"))
    )
    message_id_lists = collect_ordered_list(
        first_seqs, "conv_id", "seq", "message_id", "message_ids"
    )
    message_ids = coalesce("message_ids", array())
    return (
        active_conversations.join(titles, "conv_id", "left")
        .join(message_id_lists, "conv_id", "left")
        .select(
            "conv_id",
            "title",
            "created_at",
            "updated_at",
            size(message_ids).cast("long").alias("n_messages"),
            message_ids.alias("message_ids"),
        )
    )


def aggregate_daily_feedback(log: DataFrame) -> DataFrame:
    """Count likes and dislikes of assistant replies by reply date, using only the latest vote for each reply."""
    replies = first_per_key(
        _get_messages_with_id(log).filter(col("msg_type") == "ai"), MESSAGE_KEY, ["seq"]
    )
    votes = (
        filter_entries(log, "feedback")
        .filter(col("content").isin("like", "dislike"))
        .groupBy(*MESSAGE_KEY)
        .agg(max_by(col("content") == "like", "seq").alias("liked"))
    )
    return (
        replies.join(votes, MESSAGE_KEY, "left")
        .groupBy(utc_date("ts").alias("reply_date"))
        .agg(
            count("*").alias("n_replies"),
            count_if("liked").alias("n_likes"),
            count_if(~col("liked")).alias("n_dislikes"),
            percent(count_if("liked"), count("liked")).alias("like_pct"),
        )
    )
