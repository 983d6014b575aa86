"""Detect documents that contain benchmark passages, to keep test data from leaking into training.

The benchmark is indexed in size-bounded blocks and each block is broadcast, so document texts are never shuffled.
See `window_search` for the search that runs in each task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakelens.llm.batches import (
    apply_in_slices,
    cache_per_worker,
    sanitize_utf8,
    to_python_strings,
)
from lakelens.llm.corpus import DOCUMENT_KEY_COLUMNS, select_keyed_documents, without
from lakelens.llm.window_search import (
    BenchmarkItem,
    MatchConfig,
    WindowSearch,
    normal_words,
)
from lakelens.operators.joins import lookup, union_all
from lakelens.operators.ordered import with_running_total
from lakelens.sources.storage import materialize, materialize_with_count

MATCHES_SCHEMA = "array<struct<start bigint, end bigint, item_id bigint, distance int, similarity double>>"
# Benchmark block size and the per-item overhead for index entries, both measured in words.
BLOCK_WORDS = 2_000_000
WORDS_PER_ITEM = 100


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, `contaminated` flag and `matches` against the benchmark.

    `benchmark` has `(item_id, text)` rows. A match is the document's most similar window for an item: `start` and
    `end` in code points, `item_id`, fingerprint `distance` and `similarity`. Ties are broken by smaller distance, then
    by earlier window. Case, punctuation and whitespace are ignored. Every window that reaches the threshold is found,
    regardless of fingerprint distance. A shingle that occurs in n of the N items has weight ln(1 + N / n) / ln(1 + N)
    in those items, which down-weights boilerplate shared across the benchmark.

    Items with identical words are deduplicated, keeping the smallest id. In scripts without spaces, each character is
    a word. An item shorter than a shingle matches wherever all its words appear consecutively, however common they are.
    Null texts, and items or documents with no words, never match. Duplicate rows produce a single output row.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_documents(docs)
    block_matches = union_all(
        texts.select(
            *DOCUMENT_KEY_COLUMNS,
            _find_matches(docs.sparkSession, items, config).alias("matches"),
        )
        for items in _blocks(benchmark, config.shingle_words, block_words)
    )
    matches = sort_array(flatten(collect_set("matches")))
    return block_matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        (size(matches) > 0).alias("contaminated"), matches.alias("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`. Duplicate rows are either all kept or all dropped."""
    return without(
        docs, find_contamination(docs, benchmark, config).where("contaminated")
    )


def _find_matches(
    spark: SparkSession, items: list[BenchmarkItem], config: MatchConfig
) -> Column:
    get_searcher = cache_per_worker(spark, lambda: WindowSearch(items, config))
    arrow_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))
    return apply_in_slices(
        lambda texts: pa.array(get_searcher()(texts), arrow_type),
        MATCHES_SCHEMA,
        sanitize_utf8("text"),
    )


def _weight_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct items with `item_id`, `words` and shingle `weights` (null if no shingle is shared)."""

    def tokenise(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(normal_words, to_python_strings(texts)), pa.list_(pa.string())
        )

    words = apply_in_slices(tokenise, "array<string>", sanitize_utf8("text")).alias(
        "words"
    )
    distinct_items = (
        benchmark.select("item_id", words)
        .groupBy("words")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    items, n_items = materialize_with_count(
        distinct_items.where(size("words") > 0).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    item_shingles = array_distinct(
        transform(starts, lambda i: array_join(F.slice("words", i, shingle_words), " "))
    )
    shingles = items.select("item", explode(item_shingles).alias("shingle"))
    weight = log1p(n_items / col("count")) / log1p(lit(n_items))
    shared_shingles = lookup(
        shingles, shingles.groupBy("shingle").count().where("count > 1"), ["shingle"]
    )
    weights = shared_shingles.groupBy("item").agg(
        collect_list(struct("shingle", weight.alias("weight"))).alias("weights")
    )
    return items.join(weights, "item", "left")


def _blocks(
    benchmark: DataFrame, shingle_words: int, block_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one block, grouping items by length as search cost grows with the number of distinct lengths."""
    items = _weight_benchmark_items(benchmark, shingle_words).withColumn(
        "size", size("words") + WORDS_PER_ITEM
    )
    assignments = with_running_total(
        items, [], ["size", "item"], col("size"), "through", block=col("size")
    )
    assignments = materialize(
        assignments.withColumn(
            "block", floor((col("through") - col("size")) / block_words)
        )
    )
    for block_id in sorted(
        row.block for row in assignments.select("block").distinct().collect()
    ) or [0]:
        rows = assignments.where(col("block") == block_id).collect()
        yield [
            BenchmarkItem(row.item_id, row.words, dict(row.weights or ()))
            for row in rows
        ]
