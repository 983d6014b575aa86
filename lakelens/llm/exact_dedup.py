"""Exact deduplication by merging sorted runs of digests up binomial trees. No Python runs on the executors.

Digests are split into shards of about `run_entries`, each with its own tree, so run size does not grow with the
corpus. Input partitions are assigned round-robin to the tree's `2 ** rounds` nodes (the `holder` column). In each
round, a node sends its run to its parent (its own id with the lowest set bit cleared), which merges the runs it
receives. A run has one entry per distinct text, so even a text that dominates the corpus is shuffled as one entry
per node.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bitwise_not,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    xxhash64,
)

from lakelens.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_documents,
    filter_kept_documents,
)
from lakelens.operators.joins import build_key_filter, salted_lookup
from lakelens.sources.storage import materialize, materialize_with_count

MERGE_ROUNDS = 3
RUN_ENTRIES = 1024

# Merges keep the smallest sort key (`identifier`). Each function maps a `doc_id` to its key and is its own inverse.
ID_SORT_KEYS = {"smallest": col, "largest": bitwise_not}


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest, length and checksum."""


def find_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    rounds: int = MERGE_ROUNDS,
    run_entries: int = RUN_ENTRIES,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and the binary SHA-256 `digest` for each row.

    Rows with identical text, after `normalise` if given, form a group; null and empty texts are treated as equal.
    `keep_id` is the group's smallest or largest id, depending on `keep`, and is null only if all its ids are null.
    Rows with the same id and text all count towards `group_size` and get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    Entries are merged only if their digest, length and a second hash all match. As a final check, the texts in each
    group are compared directly, and `DigestCollisionError` is raised rather than dropping a distinct text.
    """
    if keep not in ID_SORT_KEYS:
        raise ValueError(f"keep must be one of {sorted(ID_SORT_KEYS)}, not {keep!r}")
    sort_key = ID_SORT_KEYS[keep]
    texts = select_keyed_documents(docs)
    if normalise:
        texts = texts.withColumn("text", normalise(col("text")))
    node_id = (spark_partition_id() % 2**rounds).alias("holder")
    digests, n_rows = materialize_with_count(
        texts.select(*DOCUMENT_KEY_COLUMNS, content_key(col("text")), node_id)
    )

    runs = build_leaf_runs(
        digests.withColumn("identifier", sort_key("doc_id")),
        math.ceil(n_rows / run_entries) or 1,
    )
    for _ in range(rounds):
        runs = merge_round(runs)
    # Runs are never empty. With plain `inline`, Spark would add a non-empty filter that recomputes the last merge.
    entries = runs.select(inline_outer("run"))
    groups = materialize(
        entries.select("content", sort_key("identifier").alias("keep_id"), "n_rows")
    )

    members = materialize(
        salted_lookup(
            digests.drop("holder"), groups, ["content"], "doc_id", sizes=groups
        )
    )
    _check_digest_collisions(texts, members.filter("n_rows > 1"))
    return members.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "keep_id",
        "n_rows as group_size",
        "doc_id <=> keep_id as kept",
        "content.digest",
    )


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Keep one row per distinct text, as chosen by `find_duplicates`, even if several rows share its id."""
    return filter_kept_documents(docs, find_duplicates(docs, keep))


def content_key(text: Column) -> Column:
    """Build a text's deduplication key: its digest, plus a byte length and checksum to verify digest matches."""
    digest = unhex(sha2(text, 256)).alias("digest")
    return struct(
        digest, octet_length(text).alias("n_bytes"), xxhash64(text).alias("check")
    ).alias("content")


def build_leaf_runs(digests: DataFrame, n_shards: int) -> DataFrame:
    """Build a sorted `run` of `(content, identifier, n_rows)` entries for each shard and node."""
    entries = digests.groupBy("holder", "content").agg(
        F.min("identifier").alias("identifier"), count("*").alias("n_rows")
    )
    shard = pmod(xxhash64("content.digest"), lit(n_shards)).alias("shard")
    run = sort_array(collect_list(struct("content", "identifier", "n_rows")))
    return entries.groupBy(shard, "holder").agg(run.alias("run"))


def merge_round(runs: DataFrame) -> DataFrame:
    """Merge each shard's runs into one run per parent node. The root is its own parent."""
    parent = col("holder").bitwiseAND(col("holder") - 1).alias("holder")
    # The sort is a natural merge sort: it detects the sorted runs in its input and only merges them.
    parent_runs = runs.groupBy("shard", parent).agg(
        sort_array(flatten(collect_list("run"))).alias("merged")
    )
    merged = col("merged")

    def is_boundary(index: Column) -> Column:
        return ~get(merged, index)["content"].eqNullSafe(
            get(merged, index - 1)["content"]
        )

    def slice_group(start: Column, group_index: Column) -> Column:
        return F.slice(merged, start + 1, get("bounds", group_index + 1) - start)

    def reduce_group(group: Column) -> Column:
        return struct(
            group[0]["content"].alias("content"),
            array_min(group["identifier"]).alias("identifier"),
            aggregate(
                group["n_rows"], lit(0).cast("long"), lambda total, n: total + n
            ).alias("n_rows"),
        )

    with_bounds = parent_runs.withColumn(
        "bounds", F.filter(sequence(lit(0), size(merged)), is_boundary)
    )
    starts = F.slice("bounds", 1, size("bounds") - 1)
    return with_bounds.select(
        "shard",
        "holder",
        transform(transform(starts, slice_group), reduce_group).alias("run"),
    )


def _check_digest_collisions(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise if different texts share a content key. Only duplicated texts are shuffled, each once per task."""
    duplicates = duplicates.select(document_key(), "content").distinct()
    duplicate_texts = build_key_filter(duplicates.select("document"))(
        texts.select(document_key(), "text")
    )
    distinct_texts = (
        duplicate_texts.join(duplicates, "document")
        .select("content", "text")
        .distinct()
    )
    if (
        collision := distinct_texts.groupBy("content")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise DigestCollisionError(
            f"Different texts have the digest {collision.content.digest.hex()}"
        )
