"""Tests for token counts and the packed token store, compared with the tokenizers library on full texts."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lakelens.llm import queries, token_counts, token_store
from lakelens.llm.tokenizer import TextTokenizer
from lakelens.llm.vocabulary import read_vocabulary, vocabulary_path
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import collect_dicts, table, collect_tuples
from tests.support import settings as session_settings

TOKENIZER_PATH = vocabulary_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
TOKENIZER = TextTokenizer(read_vocabulary(TOKENIZER_PATH))
FRAGMENTS = [
    *" \n\r\t\xa0\u3000.,'<|>1é한😀",
    "  ",
    "the",
    "s",
    "ll",
    "'s",
    "<|endoftext|>",
    "endoftext",
]


def encoded(text: str | None):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False)


def assert_matches_reference(
    tokenizer: TextTokenizer, reference: Tokenizer, texts: list[str]
) -> None:
    expected = [reference.encode(text, add_special_tokens=False) for text in texts]
    assert tokenizer.ids(pa.array(texts)).to_lists().to_pylist() == [
        encoding.ids for encoding in expected
    ]
    starts, ends = (
        offsets.to_lists().to_pylist() for offsets in tokenizer.spans(pa.array(texts))
    )
    assert [list(zip(*bounds)) for bounds in zip(starts, ends)] == [
        encoding.offsets for encoding in expected
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert_matches_reference(TOKENIZER, REFERENCE_TOKENIZER, texts)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_and_offsets_match_reference(name):
    path = vocabulary_path(name)
    assert_matches_reference(
        TextTokenizer(read_vocabulary(path)),
        Tokenizer.from_file(str(path)),
        EDGE_CASE_TEXTS[1:],
    )


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_token_allocation_matches_brute_force(spark, rule):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(300, 1)]):
        boundaries = np.sort(rng.integers(0, len(text or "") + 1, 24)).tolist()
        spans = [
            (start, end)
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
            if n % 5
        ]
        counts = [0] * len(spans)
        crossing_counts = [0] * len(spans)
        for start, end in encoded(text).offsets:
            overlaps = {
                n: size
                for n, (a, b) in enumerate(spans)
                if (size := min(b, end) - max(a, start)) > 0
            }
            if overlaps:
                section_by_rule = dict(
                    first=min(overlaps),
                    last=max(overlaps),
                    largest_overlap=max(overlaps, key=overlaps.get),
                )
                section_index = section_by_rule[rule]
                counts[section_index] += 1
                crossing_counts[section_index] += overlaps[section_index] < end - start
        rows.append((doc_id, text, [("part", *span) for span in spans]))
        expected.append(
            (
                doc_id,
                len(encoded(text)),
                len(encoded(text)) - sum(counts),
                counts,
                crossing_counts,
            )
        )
    docs_df = table(
        spark, f"{DOCS_SCHEMA}, counts {token_counts.SECTIONS_SCHEMA}", rows
    )
    result_df = token_counts.count_tokens(docs_df, TOKENIZER_PATH, col("counts"), rule)
    result_df = result_df.selectExpr(
        "doc_id",
        "n_tokens",
        "n_unassigned",
        "sections.n_tokens as each",
        "sections.n_crossing",
    )
    assert collect_tuples(result_df) == expected


def test_sections_are_sorted_clamped_and_non_overlapping(spark):
    spans = [
        ("tail", 7, None),
        None,
        ("head", -5, 9),
        ("inside", 1, 2),
        ("beyond", 50, 40),
    ]
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, spans {token_counts.SECTIONS_SCHEMA}",
        [(1, "one two three", spans), (2, "one", None)],
    )
    first, second = collect_tuples(
        token_counts.count_tokens(docs_df, TOKENIZER_PATH, col("spans"))
    )
    expected = [
        ("head", 0, 9, 2, 0),
        ("inside", 9, 9, 0, 0),
        ("tail", 9, 13, 1, 1),
        ("beyond", 13, 13, 0, 0),
    ]
    assert [tuple(section.values()) for section in first[3]] == expected
    assert second == (2, 1, 1, [])


def test_counts_tokens_per_field_and_per_line(spark):
    docs_df = table(
        spark,
        "doc_id bigint, title string, note string, body string",
        [(1, "Big news", None, "a\nb c")],
    )
    text, field_sections = token_counts.concat_fields_with_sections(
        ["title", "note", "body"], "\n"
    )

    def get_section_counts(sections) -> list:
        (row,) = collect_dicts(
            token_counts.count_tokens(docs_df, TOKENIZER_PATH, sections, text=text)
        )
        return [
            row["n_unassigned"],
            *((section["name"], section["n_tokens"]) for section in row["sections"]),
        ]

    assert get_section_counts(field_sections) == [
        2,
        ("title", 2),
        ("note", 0),
        ("body", 4),
    ]
    assert get_section_counts(token_counts.extract_regex_sections(text)) == [
        0,
        ("line", 4),
        ("line", 2),
        ("line", 2),
    ]


def test_tokens_per_line_assigns_tokens_by_start_offset(spark, small):
    texts = dict(
        collect_tuples(queries.read_table(spark, small, "documents"), "doc_id", "text")
    )
    for doc_id, n_tokens, n_unassigned, lines in collect_tuples(
        queries.tokens_per_line(spark, small)
    ):
        text = texts.pop(doc_id)
        starts = [start for start, _ in encoded(text).offsets]
        assert [text[line["start"] : line["end"]] for line in lines] == text.splitlines(
            keepends=True
        )
        line_token_counts = np.diff(
            np.searchsorted(starts, [0, *(line["end"] for line in lines)])
        ).tolist()
        assert (n_tokens, n_unassigned, [line["n_tokens"] for line in lines]) == (
            len(starts),
            0,
            line_token_counts,
        )
    assert not texts


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_slices_round_trip(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(2**bits, size=60), [0, 2**bits - 1]
    )
    packed = token_store.pack(ids, bits)
    assert packed == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    ).to_bytes(-(-62 * bits // 8), "little")
    for start, stop in ((0, 62), (13, 14), (61, 62), (5, 5)):
        assert (
            token_store.unpack(packed, bits, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_bit_width_is_minimal_and_overflow_raises():
    assert [
        token_store.bits_needed(size) for size in (1, 2, 3, 32_768, 32_769, 50_257)
    ] == [1, 1, 2, 15, 16, 16]
    with pytest.raises(ValueError, match="does not fit"):
        token_store.pack(np.array([8]), 3)


def test_store_round_trips_by_document_and_by_token_range(spark, tmp_path):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(30_000, 0),
                *(generate_prose(n, n) for n in range(1, 40)),
            ],
            -3,
        )
    ]
    rows += [rows[-1], (None, "no id")]
    path = str(tmp_path / "store")
    token_store.write_store(
        table(spark, DOCS_SCHEMA, rows[::-1]).repartition(3),
        path,
        TOKENIZER_PATH,
        end_id=7,
        block_ids=100,
    )
    ids = [[*encoded(text).ids, 7] for _, text in rows]
    starts = [0, *accumulate(map(len, ids))]
    stream = sum(ids, [])
    expected = [
        (doc_id, start, len(doc_tokens), doc_tokens)
        for (doc_id, _), start, doc_tokens in zip(rows, starts, ids)
    ]

    assert collect_tuples(token_store.read_documents(spark, path)) == [
        expected[-1],
        *expected[:-1],
    ]
    assert (
        collect_tuples(token_store.read_documents(spark, path, between=(20, 22)))
        == expected[23:26]
    )
    for start, stop in (
        (3, 900),
        (len(stream) - 250, len(stream) + 9),
        (5, 5),
        (10**9, 10**9 + 1),
    ):
        parts = collect_tuples(token_store.read_range(spark, path, start, stop))
        assert [token for _, part in parts for token in part] == stream[start:stop]
    stored_bytes = b"".join(
        pq.read_table(tmp_path / "store/blocks")["packed"].to_pylist()
    )
    assert np.frombuffer(stored_bytes, "<u2").tolist() == stream
    with pytest.raises(Exception, match="already exists"):
        token_store.write_store(
            make_corpus(spark, ["again"]), path, TOKENIZER_PATH, end_id=7
        )


def test_store_is_ordered_by_doc_id_across_shards(spark, small):
    expected, start = [], 0
    for doc_id, text in collect_tuples(
        queries.read_table(spark, small, "documents"), "doc_id", "text"
    ):
        ids = np.array([*encoded(text).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert collect_tuples(queries.stored_token_ids(spark, small)) == expected
