"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

If two fingerprints differ in at most `max_distance` bits, at least one of their `n_segments` segments differs in at
most `max_distance // n_segments` bits. Each segment therefore has its own hash table. Every bucket probes for buckets
within that Hamming radius, and the resulting candidate pairs are verified on the full fingerprint.

Fingerprints are deduplicated before the search. Skewed buckets are split into pages that are compared in separate
tasks. Each task emits only enough edges to preserve connectivity, so a large cluster is never output as all pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from lakelens.llm.batches import (
    Ragged,
    apply_in_slices,
    sanitize_utf8,
    to_python_strings,
)
from lakelens.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    doc_id_sort_fields,
    select_keyed_documents,
    filter_kept_documents,
)
from lakelens.operators.components import find_component_roots, connected_components
from lakelens.operators.joins import (
    broadcast_if_small,
    count_rows_per_key,
    lookup,
    salted_lookup,
)
from lakelens.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Two segments give 2 ** 32 buckets each, so unrelated documents rarely collide even in a very large corpus.
N_SEGMENTS = 2
HASH_SEED = 42
PAGE_SIZE = 512
PAIR_BATCH_SIZE = 1_000_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a signed long. A bit is 1 if set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts. A text
    with too few words is treated as one shingle, and a text that is null or has no words gets fingerprint 0.
    """
    return apply_in_slices(
        lambda texts: _bitwise_majority(_shingle_hashes(texts, shingle_words)),
        "bigint",
        sanitize_utf8(text),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = N_SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id`, `group_size` and `kept` for every row.

    Groups are the connected components formed by linking fingerprints within Hamming distance `max_distance`.
    `component_id` is the smallest id in the group (null only if all its ids are null), and that document is marked
    `kept`. Texts with no words are grouped like any others. Duplicate rows get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = select_keyed_documents(docs).select(
        *DOCUMENT_KEY_COLUMNS, fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*doc_id_sort_fields())).alias("first"),
            count("*").alias("n_rows"),
        )
    )
    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, n_segments
    )
    components = connected_components(edges.withColumn("scope", lit(0)), "scope")
    labelled = materialize(
        distinct_fingerprints.join(
            components.selectExpr("node as fingerprint", "component"),
            "fingerprint",
            "left",
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("group_size")
    )
    fingerprint_groups = salted_lookup(
        labelled.select("fingerprint", "component"),
        groups,
        ["component"],
        "fingerprint",
    )
    return salted_lookup(
        fingerprints,
        fingerprint_groups,
        ["fingerprint"],
        "doc_id",
        sizes=distinct_fingerprints,
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (struct(*doc_id_sort_fields()) == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` group. Duplicate rows are reduced to one."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges `(a, b)` that give distinct fingerprints the same components as all pairs within `max_distance`."""
    if n_segments not in (2, 4, 8):
        raise ValueError(
            f"A fingerprint is cut into 2, 4 or 8 segments, not {n_segments}"
        )
    segment_bits = 64 // n_segments
    entries = fingerprints.select(
        "fingerprint",
        explode(_bucket_keys(col("fingerprint"), segment_bits)).alias("bucket"),
    )
    bucket_sizes = count_rows_per_key(entries, ["bucket"])
    buckets = materialize(
        bucket_sizes.withColumn("n_pages", ceil(col("n_rows") / page_size).cast("int"))
    )

    skewed_buckets = broadcast_if_small(
        buckets.filter("n_pages > 1").select("bucket", "n_pages")
    )
    page = pmod(F.hash("fingerprint"), coalesce("n_pages", lit(1))).alias("page")
    pages = (
        lookup(entries, skewed_buckets, ["bucket"], "left")
        .groupBy("bucket", page)
        .agg(collect_list("fingerprint"))
    )

    pairs = _find_nearby_bucket_pairs(buckets, segment_bits, max_distance // n_segments)
    for side in "ab":
        join_keys = [f"bucket_{side}", f"page_{side}"]
        exploded_pairs = pairs.withColumn(
            join_keys[1], explode(sequence(lit(0), col(f"n_pages_{side}") - 1))
        )
        if side == "b":
            exploded_pairs = exploded_pairs.filter(
                "bucket_a != bucket_b or page_a <= page_b"
            )
        pairs = lookup(
            exploded_pairs, pages.toDF(*join_keys, side).hint("merge"), join_keys
        )
    return pairs.select("a", "b").mapInArrow(
        lambda batches: _verify(batches, max_distance), "a bigint, b bigint"
    )


def _bucket_keys(fingerprint_col: Column, segment_bits: int) -> Column:
    """Return a fingerprint's bucket key in each hash table: the segment index followed by the segment's bits."""
    segments = (
        shiftrightunsigned(fingerprint_col, shift).bitwiseAND(2**segment_bits - 1)
        for shift in range(0, 64, segment_bits)
    )
    return array(*(segment + (i << segment_bits) for i, segment in enumerate(segments)))


def _find_nearby_bucket_pairs(
    buckets: DataFrame, segment_bits: int, radius: int
) -> DataFrame:
    """Return unique bucket pairs within Hamming distance `radius`, including self-pairs for multi-member buckets."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(1, radius + 1)
        for bits in combinations(range(segment_bits), n)
    ]
    left_buckets = buckets.selectExpr(
        "bucket as bucket_a", "n_pages as n_pages_a", "n_rows"
    )
    probes = (
        left_buckets.withColumn("flips", explode(lit(flip_masks).cast("array<bigint>")))
        .selectExpr("bucket_a ^ flips as bucket_b", "flips", "n_pages_a")
        .filter("bucket_b < bucket_b ^ flips")
    )
    matches = probes.join(
        buckets.selectExpr("bucket as bucket_b", "n_pages as n_pages_b"), "bucket_b"
    )
    cross_bucket_pairs = matches.selectExpr(
        "bucket_b ^ flips as bucket_a", "n_pages_a", "bucket_b", "n_pages_b"
    )
    return cross_bucket_pairs.union(
        left_buckets.filter("n_rows > 1").select(
            "bucket_a", "n_pages_a", "bucket_a", "n_pages_a"
        )
    )


def _verify(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in _iter_candidate_pairs(batch):
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            nodes, roots = find_component_roots(a[is_match], b[is_match])
            yield pa.record_batch(
                {"a": roots[nodes != roots], "b": nodes[nodes != roots]}
            )


def _iter_candidate_pairs(
    page_pairs: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each page pair, in batches of about `PAIR_BATCH_SIZE` fingerprint pairs."""
    a, b = (
        Ragged.of_lengths(page.flatten().to_numpy(), page.value_lengths().to_numpy())
        for page in page_pairs.columns
    )
    row_indices = a.owners()
    _, batch_starts = np.unique(
        np.cumsum(b.lengths[row_indices]) // PAIR_BATCH_SIZE, return_index=True
    )
    for start, stop in pairwise([*batch_starts, len(row_indices)]):
        b_indices = Ragged.of_ranges(
            b.offsets[row_indices[start:stop]], b.offsets[row_indices[start:stop] + 1]
        )
        yield np.repeat(a.values[start:stop], b_indices.lengths), b.values[
            b_indices.values
        ]


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Ragged:
    # Avoid `cast`: it causes `ascii_lower` to misread array slices with a nonzero offset.
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(Ragged.of_bytes(texts).to_bytes().view(pa.large_string()))
    )
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = Ragged.of_lengths(
        word_lists.flatten(), word_lists.value_lengths().to_numpy()
    )
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    n_shingles = np.maximum(words.lengths - shingle_words + 1, 1) * has_words
    shingle_starts = Ragged.of_ranges(
        words.offsets[:-1], words.offsets[:-1] + n_shingles
    )
    text_ends = np.repeat(words.offsets[1:], n_shingles)
    positions = (shingle_starts.values + shift for shift in range(shingle_words))
    word_columns = [
        words.values.take(pa.array(indices, mask=indices >= text_ends))
        for indices in positions
    ]
    shingles = pc.binary_join_element_wise(
        *word_columns, pa.scalar(" ", pa.large_string()), null_handling="skip"
    )
    hashes = map(
        xxh64_intdigest,
        to_python_strings(shingles.cast(pa.large_binary())),
        repeat(HASH_SEED),
    )
    return Ragged(
        np.fromiter(hashes, np.uint64, len(shingles)).view(np.int64),
        shingle_starts.offsets,
    )


def _bitwise_majority(hashes: Ragged) -> pa.Array:
    fingerprints = np.zeros(len(hashes.lengths), np.int64)
    n_hashes = hashes.lengths
    for bit in range(64):
        fingerprints |= (2 * hashes.sums((hashes.values >> bit) & 1) > n_hashes).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)
