"""Tests for benchmark contamination search, checked against brute-force window fingerprinting and scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lakelens.llm import queries, window_search
from lakelens.llm.batches import shingle_hashes
from lakelens.llm.decontamination import find_contamination
from lakelens.llm.window_search import (
    HammingIndex,
    BenchmarkItem,
    MatchConfig,
    WindowSearch,
    similarity,
    word_hashes,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, generate_prose, words
from tests.support import table, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_simhash(window: list[str]) -> np.ndarray:
    hashes = shingle_hashes(np.array(word_hashes(window), np.uint64), 5)[
        : len(window) - 4
    ]
    votes = (
        2 * ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1).astype(int) - 1
    )
    return np.where(votes.sum(axis=0) == 0, -votes[-1], votes.sum(axis=0)) > 0


@pytest.mark.parametrize("radius", [0, 2, 3, 9, 12])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)] * 2
    probes = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 15))
        for n in range(3000)
    ]
    actual = HammingIndex(np.array(indexed, np.uint64), radius).near(
        np.array(probes, np.uint64)
    )
    distances = {
        (i, j, (a ^ b).bit_count())
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
    }
    assert set(zip(*(column.tolist() for column in actual))) == {
        pair for pair in distances if pair[2] <= radius
    }


def test_window_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(window_search, "WINDOWS_AT_ONCE", 37)
    config = MatchConfig(radius=13, threshold=0.6)
    rng = random.Random(5)
    items = [BenchmarkItem(n, words(n, n), {}) for n in (5, 6, 21, 22, 60)]
    texts, expected = [], []
    for seed in range(40):
        passage = list(rng.choice(items).words)
        for _ in range(seed % 3):
            pos = rng.randrange(len(passage))
            passage[pos : pos + 1] = rng.choice([[], ["other"], ["two", "more"]])
        tokens = [
            *words(seed % 4 * 9, f"a{seed}"),
            *passage,
            *words(seed % 5 * 4, f"b{seed}"),
        ]
        best = {}
        for item in items:
            for start in range(
                max(len(tokens) - len(item.words) + 1, len(tokens) >= 5)
            ):
                window = tokens[start : start + len(item.words)]
                score = similarity(window, item, 5)
                if score >= 0.6:
                    best[item.item_id] = max(score, best.get(item.item_id, 0))
        texts.append(" ".join(tokens))
        expected.append(best)
    actual = WindowSearch(items, config)(pa.array(texts))
    assert [
        {match["item_id"]: match["similarity"] for match in matches}
        for matches in actual
    ] == expected
    assert {score == 1 for best in expected for score in best.values()} == {True, False}


@pytest.mark.parametrize("n_light", [0, 12, 40])
def test_default_config_matches_on_similarity_alone(monkeypatch, n_light):
    monkeypatch.setattr(window_search, "WINDOWS_AT_ONCE", 101)
    rng = random.Random(n_light)
    items = []
    texts = []
    expected = []
    for n, tokens in enumerate(
        [words(15, 1), words(50, 2), words(59, 3), words(16, 4) * 4]
    ):
        downweighted = [
            " ".join(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)
        ][:n_light]
        items.append(
            BenchmarkItem(
                n, tokens, {shingle: rng.uniform(0.1, 0.9) for shingle in downweighted}
            )
        )
    for seed in range(160):
        passage = list(items[seed % 4].words)
        pos = rng.randrange(len(passage))
        passage[pos : pos + 1] = rng.choice([[], ["other"], ["two", "more"]])
        tokens, best = [
            *words(seed % 3 * 7, f"a{seed}"),
            *passage,
            *words(seed % 5 * 3, f"b{seed}"),
        ], {}
        for item in items:
            windows = [
                tokens[start:][: len(item.words)]
                for start in range(max(len(tokens) - len(item.words) + 1, 1))
            ]
            scores = [similarity(window, item, 5) for window in windows]
            if max(scores) >= 0.8:
                hashes = [
                    reference_simhash(window)
                    for window, score in zip(windows, scores)
                    if score == max(scores)
                ]
                best[item.item_id] = (
                    max(scores),
                    min((h != reference_simhash(item.words)).sum() for h in hashes),
                )
        texts.append(" ".join(tokens))
        expected.append(best)
    actual = WindowSearch(items, MatchConfig())(pa.array(texts))
    assert [
        {m["item_id"]: (m["similarity"], m["distance"]) for m in matches}
        for matches in actual
    ] == expected
    assert any(
        distance > MatchConfig().radius
        for best in expected
        for _, distance in best.values()
    )


def test_windows_respect_document_boundaries_and_support_long_items():
    short, long = words(20, 1), words(40_000, 2)
    texts = [" ".join(tokens) for tokens in (short[:10], short[10:], ["first", *long])]
    actual = WindowSearch(
        [BenchmarkItem(1, short, {}), BenchmarkItem(2, long, {})], MatchConfig(radius=0)
    )(pa.array(texts))
    assert [
        [(match["item_id"], match["start"]) for match in matches] for matches in actual
    ] == [[], [], [(2, 6)]]


@pytest.mark.parametrize("block_words", [150, 10**6])
def test_match_offsets_and_weights_are_independent_of_block_size(spark, block_words):
    prefix = "answer the next question briefly"
    first, second = (f"{prefix} {' '.join(words(n, n))}" for n in (70, 30))
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [(4, first), (1, first.upper()), (None, second), (2, "Two words"), (3, None)],
    )
    reformatted = second.title().replace(" ", ",\n")
    texts = [
        f"😀 {reformatted}!",
        f"{generate_prose(80_000, 1)} {first}",
        first.replace("answer", "skip"),
        prefix,
        *EDGE_CASE_TEXTS,
    ]
    actual = find_contamination(
        make_corpus(spark, texts), benchmark, block_words=block_words
    )
    rows = collect_tuples(actual, "doc_id", "contaminated", "matches")
    assert [contaminated for _, contaminated, _ in rows] == [
        n < 3 or text == "Two  words" for n, text in enumerate(texts)
    ]
    # The shingle edited in the third text is in two of three items, so it weighs ln 2.5 / ln 4; the other 70 weigh 1.
    edited_similarity = pytest.approx(70 / (70 + 1 + math.log(2.5) / math.log(4)))
    assert [
        (m["item_id"], m["start"], m["end"], m["similarity"])
        for _, _, matches in rows
        for m in matches
    ] == [
        (None, 2, 2 + len(reformatted), 1.0),
        (1, len(texts[1]) - len(first), len(texts[1]), 1.0),
        (1, 0, len(texts[2]), edited_similarity),
        (2, 0, len("Two  words"), 1.0),
    ]


def test_finds_short_items_and_items_without_spaces(spark):
    # The questions and surrounding texts are synthetic.
    items = [
        "Name the capital",
        "Zyx",
        "水在多少度沸腾，为什么？",
        "ガスはどこですか",
        "น้ำเดือดที่กี่องศา",
        "?!",
    ]
    texts = [
        "so NAME the, capital now",
        "zyx",
        f"请问{items[2]}谢谢",
        "あのｶﾞｽはどこですかね",
        f"ถามว่า{items[4]}ครับ",
    ]
    clean = ["name the", "capital zyxw", "水在哪里？", "?!"]
    actual = find_contamination(
        make_corpus(spark, texts + clean), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    rows = collect_tuples(actual, "doc_id", "matches")
    assert [
        (n, m["item_id"], (texts + clean)[n][m["start"] : m["end"]])
        for n, matches in rows
        for m in matches
    ] == [
        (0, 0, "NAME the, capital"),
        (1, 1, "zyx"),
        (2, 2, items[2][:-1]),
        (3, 3, "ｶﾞｽはどこですか"),
        (4, 4, items[4]),
    ]


def test_flags_only_sample_documents_containing_a_benchmark_item(spark, small):
    items = [
        text
        for (text,) in collect_tuples(
            queries.read_table(spark, small, "benchmark"), "text"
        )
    ]
    docs = collect_tuples(
        queries.read_table(spark, small, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        collect_tuples(queries.benchmark_leaks(spark, small), "doc_id", "contaminated")
        == expected
    )
