"""Corpus-wide deduplication of lines, paragraphs and passages.

Texts are split into units, and only their digests and offsets are grouped, in a single shuffle. The few very frequent
units (hot keys) bypass that shuffle: their first occurrences are computed by an aggregation and broadcast, so a line
that appears in every document does not cause partition skew.
"""

from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    length,
    sort_array,
    struct,
    when,
)

from lakelens.llm.batches import (
    apply_in_slices,
    cache_per_worker,
    sanitize_utf8,
    to_python_strings,
)
from lakelens.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    doc_id_sort_fields,
    select_keyed_documents,
)
from lakelens.llm.text_units import UNITS_SCHEMA, UnitSplitter, UnitRules
from lakelens.operators.joins import count_rows_per_key, store_for_join
from lakelens.sources.storage import materialize, materialize_with_count

DIGEST_COLUMNS = ["high", "low"]
# A unit is common if its count exceeds both `COMMON_ROWS` and 1 / `MAX_COMMON_UNITS` of all occurrences.
# This caps the number of common units at `MAX_COMMON_UNITS`, which bounds the broadcast size.
COMMON_ROWS = 1000
MAX_COMMON_UNITS = 400_000


def find_duplicate_spans(
    docs: DataFrame, rules: UnitRules = UnitRules(), rank: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `start` and `end` for every occurrence of a unit after the first.

    `first_doc_id` and `first_start` locate the first occurrence. Offsets are code points in the original text, with
    `end` exclusive. Occurrences are ordered by `rank` (an expression over `docs`, nulls last), then by `doc_id`, text
    hash and offset. An occurrence that overlaps the first, as in a run of one repeated word, is not a duplicate.
    """
    get_splitter = cache_per_worker(docs.sparkSession, lambda: UnitSplitter(rules))
    units = apply_in_slices(
        lambda texts: get_splitter()(texts), UNITS_SCHEMA, sanitize_utf8("text")
    )
    rank_cols = (
        []
        if rank is None
        else [struct(rank.isNull().alias("is_null"), rank.alias("value")).alias("rank")]
    )
    occurrences = (
        select_keyed_documents(docs, *rank_cols).select("*", inline(units)).drop("text")
    )
    sort_key = struct(
        *(["rank"] if rank_cols else []), *doc_id_sort_fields(), "start", "end"
    )
    return (
        _with_first_occurrence(occurrences, sort_key)
        .filter(
            "not (doc_id <=> first.doc_id and text_hash = first.text_hash and start < first.end)"
        )
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "start",
            "end",
            "first.doc_id as first_doc_id",
            "first.start as first_start",
        )
    )


def remove_duplicate_spans(
    docs: DataFrame, rules: UnitRules = UnitRules(), rank: Column | None = None
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_removed_chars` and the `removed` spans for every row.

    `removed` lists the `(start, end, first_doc_id, first_start)` spans from `find_duplicate_spans` in text order; they
    may overlap. Text with no duplicate spans is unchanged, and null or fully removed text becomes an empty string.
    Duplicate rows are treated as one document: they get the same result and are not deduplicated against each other.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    span = struct("start", "end", "first_doc_id", "first_start")
    spans_by_doc = find_duplicate_spans(docs, rules, rank).groupBy(document_key())
    duplicate_spans = store_for_join(
        spans_by_doc.agg(sort_array(collect_set(span)).alias("removed"))
    )
    joined = (
        select_keyed_documents(docs)
        .select(document_key(), "text")
        .join(duplicate_spans, "document", "left")
    )

    has_duplicates = isnotnull("removed")
    removed = coalesce("removed", array())
    deduped_text = apply_in_slices(
        _remove_spans,
        "string",
        sanitize_utf8(when(has_duplicates, col("text"))),
        removed["start"],
        removed["end"],
    )
    return joined.withColumn(
        "rest", when(has_duplicates, deduped_text).otherwise(col("text"))
    ).select(
        "document.doc_id",
        col("rest").alias("text"),
        (length(joined["text"]) - length("rest")).cast("long").alias("n_removed_chars"),
        removed.alias("removed"),
    )


def _with_first_occurrence(occurrences: DataFrame, sort_key: Column) -> DataFrame:
    """Add a `first` column holding the minimum `sort_key` among occurrences with the same digest."""
    occurrences, n_rows = materialize_with_count(occurrences)
    is_common = col("n_rows") > max(COMMON_ROWS, n_rows / MAX_COMMON_UNITS)
    # The high half of the digest is enough to rule out rare units, so this count shuffles only that half.
    common_prefixes = broadcast(
        materialize(count_rows_per_key(occurrences, ["high"]).filter(is_common))
    )
    candidates = occurrences.join(common_prefixes, "high", "left_semi").groupBy(
        DIGEST_COLUMNS
    )
    common_units = candidates.agg(
        F.min(sort_key).alias("first"), count("*").alias("n_rows")
    ).filter(is_common)
    common_units = broadcast(materialize(common_units.drop("n_rows")))
    rare_occurrences = occurrences.join(common_units, DIGEST_COLUMNS, "left_anti")
    rare_occurrences = rare_occurrences.withColumn(
        "first", F.min(sort_key).over(Window.partitionBy(DIGEST_COLUMNS))
    )
    return rare_occurrences.unionByName(occurrences.join(common_units, DIGEST_COLUMNS))


def _remove_spans(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.Array:
    spans = zip(
        starts.flatten().to_numpy().tolist(), ends.flatten().to_numpy().tolist()
    )
    deduped_texts = []
    for text, n_spans in zip(
        to_python_strings(texts), starts.value_lengths().to_numpy()
    ):
        fragments, offset = [], 0
        for start, end in islice(spans, n_spans):
            fragments.append(text[offset:start])
            offset = max(offset, end)
        deduped_texts.append("".join(fragments) + text[offset:])
    return pa.array(deduped_texts, pa.large_string())
