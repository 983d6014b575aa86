"""Tests for document normalization, chunking and embedding."""

import time
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelens.documents import queries
from lakelens.documents.chunking import chunk_texts
from lakelens.documents.embedding import HASHING_ENCODER, Encoder
from tests import plain_text
from tests.support import evaluate, table, collect_tuples

# Synthetic fragments for generating deliberately malformed Markdown.
MARKDOWN_FRAGMENTS = [
    *(
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "  ",
        "\t",
        "\u00a0",
        "\u2028",
        "\x85",
        "\x00",
    ),
    *(
        "```",
        "\n```",
        "\n```py ",
        "> ",
        "# ",
        "- ",
        "* ",
        "12. ",
        "---",
        "=_*",
        "[a](b)",
        "[",
        "](",
        ")",
    ),
    *(
        "<b>",
        "</p\n>",
        "<",
        ">",
        "<ScRipt x>",
        "</script>",
        "<style>",
        "</STYLE >",
        "＜i＞",
        "＃ ",
    ),
    *(
        "word",
        "가나",
        "\u1112\u1161\u11ab",
        "ﬁ",
        "😀",
        "❤\ufe0f",
        "\U00020000",
        "x" * 37,
        "@eng-01",
        "#12",
    ),
]
markdown_strategy = st.lists(
    st.sampled_from(MARKDOWN_FRAGMENTS), min_size=4, max_size=25
).map("".join)
large_batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def test_text_without_boundaries_splits_at_max_chunk_size(spark):
    texts_df = table(
        spark, "n int, text string", enumerate(["😀" * 7000, "x" * 3600, "", None])
    )
    spans = collect_tuples(
        chunk_texts(texts_df), "n", "chunk_index", "start_offset", "end_offset"
    )
    assert spans == [
        (0, 0, 0, 3600),
        (0, 1, 3060, 6660),
        (0, 2, 6120, 7000),
        (1, 0, 0, 3600),
    ]


@large_batch_settings
@given(
    st.lists(st.text("aaa가😀.!  \n", min_size=20, max_size=80), min_size=20),
    st.integers(0, 11),
)
def test_chunks_match_reference_implementation(spark, texts, overlap):
    expected = [
        (n, index, start, end, text[start:end])
        for n, text in enumerate(texts)
        for index, (start, end) in enumerate(plain_text.chunk_spans(text, 12, overlap))
    ]
    assert (
        collect_tuples(
            chunk_texts(
                table(spark, "n int, text string", enumerate(texts)), 12, overlap
            )
        )
        == expected
    )


def make_flaky_encoder(n_failures: int) -> Encoder:
    """Build an encoder that fails `n_failures` times before each success and emits [batch size, seconds since load]."""

    def load():
        calls, loaded_at = [], time.monotonic()

        def encode(texts):
            calls.append(texts)
            if len(calls) % (n_failures + 1):
                raise ConnectionError("busy")
            return [[len(texts), time.monotonic() - loaded_at]] * len(texts)

        return encode

    return Encoder("flaky", load, dim=2, wait_seconds=0.1)


def embed_in_one_task(spark, encoder: Encoder) -> list:
    texts_df = spark.range(0, 150, 1, 1).selectExpr("string(id) as text")
    return [row[0] for row in texts_df.select(encoder.dense_vector("text")).collect()]


def test_encoder_batches_inputs_and_retries_twice_with_backoff(spark):
    vectors = embed_in_one_task(spark, make_flaky_encoder(2))
    assert [batch_size for batch_size, _ in vectors] == [64] * 128 + [22] * 22
    assert vectors[0][1] >= 0.1 + 0.2


def test_encoder_raises_on_exhausted_retries_or_dimension_mismatch(spark):
    with pytest.raises(Exception, match="failed 3 times"):
        embed_in_one_task(spark, make_flaky_encoder(3))
    with pytest.raises(Exception, match="must give 5 values"):
        embed_in_one_task(spark, replace(make_flaky_encoder(0), dim=5))


def test_hashed_embeddings_do_not_depend_on_batching(spark):
    assert embed_in_one_task(spark, HASHING_ENCODER) == embed_in_one_task(
        spark, replace(HASHING_ENCODER, batch_size=7)
    )
    assert (
        evaluate(spark, HASHING_ENCODER.dense_vector, "string", ["", None])
        == [[0.0] * 1024] * 2
    )
