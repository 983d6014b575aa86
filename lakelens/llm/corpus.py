"""Document keys and helpers for applying keep/drop decisions to the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    xxhash64,
)

from lakelens.operators.joins import store_for_join

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def _document_key_columns(docs: DataFrame) -> list[Column]:
    return [
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(or_empty(docs["text"])).alias("text_hash"),
    ]


def select_keyed_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text_hash` and a non-null `text`, followed by `extra_columns`."""
    return docs.select(
        *_document_key_columns(docs), or_empty("text").alias("text"), *extra_columns
    )


def document_key() -> Column:
    """Return the document key as a `document` struct, a join key that matches even when the id is null."""
    return struct(*DOCUMENT_KEY_COLUMNS).alias("document")


def doc_id_sort_fields() -> list[Column]:
    """Return the struct fields that sort documents by id, nulls last."""
    return [isnull("doc_id").alias("has_no_id"), col("doc_id"), col("text_hash")]


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return docs.join(
        keys, struct(*_document_key_columns(docs)) == keys["document"], how
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on the document key. No text is shuffled if the keys can be broadcast."""
    return _join_on_document_key(
        docs, store_for_join(excluded.select(document_key()).distinct()), "left_anti"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document flagged as `kept` in `decisions`, which must have one row per row of `docs`."""
    per_document = decisions.groupBy(document_key()).agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    dropped_or_duplicate_keys = store_for_join(
        per_document.filter("not kept or n_rows > 1").drop("n_rows")
    )
    unique_docs = _join_on_document_key(docs, dropped_or_duplicate_keys, "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = _join_on_document_key(docs, duplicate_keys, "left_semi").select(
        *_document_key_columns(docs), struct("*").alias("row")
    )
    return unique_docs.union(
        duplicates.dropDuplicates(list(DOCUMENT_KEY_COLUMNS)).select("row.*")
    )
