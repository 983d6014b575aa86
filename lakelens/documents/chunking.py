"""Split long texts into overlapping chunks at sentence boundaries."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

MAX_CHARS = 3600
OVERLAP_CHARS = 540
SENTENCE_END = re.compile(r"\n|[.!?] ")

_CHUNKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("start_offset", pa.int32()),
            ("end_offset", pa.int32()),
            ("chunk_text", pa.string()),
        ]
    )
)


def _chunks(text: str, max_chars: int, overlap: int) -> Iterator[tuple[int, int, str]]:
    boundaries = [0, *(match.end() for match in SENTENCE_END.finditer(text)), len(text)]
    start = 0
    while len(text) - start > max_chars:
        end = boundaries[bisect_right(boundaries, start + max_chars) - 1]
        if end <= start + overlap:
            end = start + max_chars
        yield start, end, text[start:end]
        start = boundaries[bisect_left(boundaries, end - overlap)]
        if start >= end:
            start = end - overlap
    yield start, len(text), text[start:]


def chunk_texts(
    df: DataFrame, max_chars: int = MAX_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """Explode `text` into one row per chunk, with `chunk_index`, `start_offset`, `end_offset` and `chunk_text`.

    A chunk ends at the last sentence boundary within `max_chars`, and the next starts at the first boundary in the
    overlap; text without boundaries is split at the character limits. Empty text produces no chunks. Each split
    depends on the previous one, so texts longer than `max_chars` go through a Python UDF. No shuffle is required.
    """
    if not 0 <= overlap < max_chars:
        raise ValueError(
            f"The overlap must be from 0 to below {max_chars}, not {overlap}"
        )

    @arrow_udf("array<struct<start_offset int, end_offset int, chunk_text string>>")
    def split_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            list(_chunks(text, max_chars, overlap)) if text else None
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, _CHUNKS_ARROW_TYPE)

    text, length = col("text"), F.length("text")
    single_chunk = struct(
        lit(0).alias("start_offset"),
        length.alias("end_offset"),
        text.alias("chunk_text"),
    )
    chunks = coalesce(
        split_texts(when(length > max_chars, text)),
        when(text != "", array(single_chunk)),
    )
    passthrough_cols = df.drop("text").columns
    return df.select(
        *passthrough_cols, posexplode(chunks).alias("chunk_index", "chunk")
    ).select(*passthrough_cols, col("chunk_index").cast("long"), "chunk.*")


def chunk_documents(documents: DataFrame) -> DataFrame:
    """Split documents into chunks keyed by `doc_uid#index`, with a text hash for change detection."""
    return chunk_texts(documents.select("doc_uid", "doc_type", "repo", "text")).select(
        concat_ws("#", "doc_uid", "chunk_index").alias("chunk_uid"),
        "doc_uid",
        "doc_type",
        "repo",
        "chunk_index",
        "chunk_text",
        unhex(sha2("chunk_text", 256)).alias("text_hash"),
    )
