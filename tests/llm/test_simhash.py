"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lakelens.llm import queries, simhash
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tests.support import table, collect_tuples


def reference_simhash(text: str | None, n_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + n_words]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(hashes: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("n_words", [1, 3])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, n_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a longer word " * 200_000,
        *EDGE_CASE_TEXTS,
        generate_prose(5000, 1),
    ]
    actual = (
        table(spark, DOCS_SCHEMA, enumerate(texts))
        .coalesce(1)
        .select("doc_id", simhash.fingerprint("text", n_words))
    )
    assert [h % 2**64 for _, h in collect_tuples(actual)] == [
        reference_simhash(text, n_words) for text in texts
    ]


@pytest.mark.parametrize("max_distance, n_segments", [(3, 2), (3, 4), (5, 2)])
def test_connected_components_match_brute_force_across_pages(
    spark, max_distance, n_segments
):
    rng, hashes = random.Random(4), set()
    for size in (500, *[4] * 100):
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(size)
        )
        hashes |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    hashes_df = table(spark, "fingerprint bigint", [(h,) for h in hashes])
    edges = collect_tuples(
        simhash.find_near_duplicate_edges(
            hashes_df, max_distance, n_segments, page_size=8
        )
    )
    pairs = find_near_duplicate_pairs({h: h for h in hashes}, max_distance)
    assert reference_components(hashes, edges) == reference_components(hashes, pairs)
    assert len(edges) < len(pairs) / 2


def test_sample_near_duplicate_groups_match_reference(spark, small):
    docs = collect_tuples(
        queries.read_table(spark, small, "documents"), "doc_id", "text"
    )
    hashes = {doc_id: reference_simhash(text) for doc_id, text in docs}
    group_ids = reference_components(hashes, find_near_duplicate_pairs(hashes, 3))
    sizes = np.bincount(list(group_ids.values()))
    expected = [
        (n, f"{hashes[n]:016x}", group_ids[n], sizes[group_ids[n]], n == group_ids[n])
        for n in hashes
    ]
    assert collect_tuples(queries.near_copies(spark, small)) == expected


def test_keeps_one_row_per_group_with_nulls_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (2, " "),
        (None, ""),
        (3, "a b"),
        (3, "a b"),
        (3, "A  B"),
        (3, "c"),
        (None, "d"),
        (None, "D"),
    ]
    deduped = simhash.drop_near_duplicates(table(spark, DOCS_SCHEMA, rows))
    assert sorted(
        ((n, text.lower().split()) for n, text in collect_tuples(deduped)), key=repr
    ) == [
        (2, []),
        (3, ["a", "b"]),
        (3, ["c"]),
        (None, ["d"]),
    ]
