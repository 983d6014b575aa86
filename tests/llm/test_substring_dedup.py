"""Tests for line, paragraph and passage deduplication, checked against a sequential scan of the corpus."""

import random
import re
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lakelens.llm import substring_dedup
from lakelens.llm.substring_dedup import remove_duplicate_spans
from lakelens.llm.text_units import UnitSplitter, UnitRules
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    words,
)
from tests.support import collect_dicts, table, collect_tuples

LINE_RULES = UnitRules(min_words=2, passage_words=None)


@pytest.mark.parametrize("rules, min_words", [(LINE_RULES, 2), (UnitRules(), 1)])
@pytest.mark.parametrize("common_rows", [0, 5, substring_dedup.COMMON_ROWS])
def test_line_deduplication_matches_sequential_scan(
    spark, monkeypatch, common_rows, rules, min_words
):
    monkeypatch.setattr(substring_dedup, "COMMON_ROWS", common_rows)
    rng = random.Random(1)
    lines = [" ".join(words(rng.randint(1, 5), n)) for n in range(40)] + [
        "ﬁn  ÉTÉ",
        "fin e\u0301te\u0301",
        "😀 😀",
    ]
    formatters = [str.upper, "  {}".format, str]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=6))
        for _ in lines
    ]
    first_seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        deduped_text, removed = "", []
        for line in re.finditer(".+\n?", text):
            key = tuple(unicodedata.normalize("NFKC", line[0]).casefold().split())
            first = first_seen.setdefault(key, (doc_id, line.start()))
            if len(key) < min_words or first == (doc_id, line.start()):
                deduped_text += line[0]
            else:
                removed.append(
                    dict(
                        start=line.start(),
                        end=line.end(),
                        first_doc_id=first[0],
                        first_start=first[1],
                    )
                )
        expected.append((doc_id, deduped_text, len(text) - len(deduped_text), removed))
    assert (
        collect_tuples(remove_duplicate_spans(make_corpus(spark, texts), rules))
        == expected
    )


def test_deduplicates_short_and_unspaced_lines_by_default(spark):
    # The copyright notice and the Japanese line are synthetic.
    page = "All rights reserved.\nHome\n無断転載を禁じます。"
    deduped = remove_duplicate_spans(
        make_corpus(spark, [page, page, "own\nall rights reserved.\nown\nend"])
    )
    assert collect_tuples(deduped, "doc_id", "text") == [
        (0, page),
        (1, ""),
        (2, "own\nend"),
    ]


def test_keeps_duplicate_paragraph_in_best_ranked_document(spark):
    rows = [
        (1, "a b\nc\n\nown", None),
        (2, "mine\n \nA b c", 5),
        (3, "a b c\n\na b", 2),
        (4, "a b\nd", 1),
    ]
    docs = table(spark, f"{DOCS_SCHEMA}, rank int", rows)
    deduped = remove_duplicate_spans(
        docs, UnitRules("paragraph", 2, None), rank=col("rank")
    )
    assert collect_tuples(deduped, "doc_id", "text") == [
        (1, "own"),
        (2, "mine\n \n"),
        (3, "a b c\n\na b"),
        (4, "a b\nd"),
    ]


def test_fifty_word_overlap_always_produces_a_shared_unit():
    splitter = UnitSplitter(UnitRules())
    for seed in range(200):
        texts = [
            " ".join(
                [*words(seed % 37 * n, n), *words(50, f"p{seed}"), *words(9, -n - 5)]
            )
            for n in (0, 1)
        ]
        first, second = (
            {(u["high"], u["low"]) for u in units}
            for units in splitter(pa.array(texts)).to_pylist()
        )
        assert first & second


def test_units_are_independent_of_other_texts_in_batch():
    splitter = UnitSplitter(UnitRules(min_words=1))
    texts = [
        "é skipped",
        generate_prose(70, 1) + "\n",
        *EDGE_CASE_TEXTS[1:],
        "\n " + generate_prose(90, 2),
        generate_prose(49, 3),
    ]
    assert splitter(pa.array(texts)[1:]).to_pylist() == [
        splitter(pa.array([text]))[0].as_py() for text in texts[1:]
    ]


def test_removes_duplicate_passage_within_line_and_preserves_other_texts(spark):
    passage, prefix, suffix = (" ".join(words(n, n)) for n in (120, 30, 31))
    distinct_lines = "\n".join(dict.fromkeys(generate_prose(60_000, 3).split("\n")))
    texts = [
        f"{generate_prose(40, 1)} {passage} end",
        f"{prefix} {passage} {suffix}",
        distinct_lines,
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        collect_dicts(remove_duplicate_spans(make_corpus(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    deduped_row = rows.pop(1)
    assert deduped_row["text"].startswith(prefix) and deduped_row["text"].endswith(
        suffix
    )
    assert len(passage) / 2 < deduped_row["n_removed_chars"] <= len(passage) + 1
    for unit in deduped_row["removed"]:
        assert texts[0].startswith(
            texts[1][unit["start"] : unit["end"]], unit["first_start"]
        )
    assert [(row["text"], row["removed"]) for row in rows] == [
        (text or "", []) for text in texts[:1] + texts[2:]
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = table(
        spark, DOCS_SCHEMA, [(None, "a b\nc d"), (7, "a b"), (7, "a b"), (7, "e f")]
    )
    assert collect_tuples(
        remove_duplicate_spans(docs, LINE_RULES), "doc_id", "text"
    ) == [(None, "c d"), (7, "a b"), (7, "a b"), (7, "e f")]


def test_line_shared_by_all_documents_is_kept_once(spark):
    docs = spark.range(12_000).selectExpr(
        "id as doc_id", "concat('same old line\\nown ', id) as text"
    )
    assert collect_tuples(
        remove_duplicate_spans(docs, LINE_RULES).filter(
            "text != concat('own ', doc_id)"
        ),
        "doc_id",
    ) == [(0,)]


def test_rejects_unknown_unit_type():
    with pytest.raises(ValueError, match="paragraph"):
        UnitRules("page")
