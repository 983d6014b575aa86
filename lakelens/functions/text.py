"""Search tokenisation, term hashing and basic text metrics."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    translate,
    when,
)

from lakelens.functions.numbers import integer_divide

# A token is a run of these characters in lowercased text; its index is its MD5 hash modulo N_TERM_BUCKETS.
TOKEN_CHAR_PATTERN = "[0-9a-z가-힣_#@]"
N_TERM_BUCKETS = 1_000_000
HANGUL_PATTERN = "[가-힣]"
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def tokens(*texts: Column | str) -> Column:
    """Tokenise the texts, preserving order and duplicates. Null text produces no tokens."""
    return regexp_extract_all(
        lower(concat_ws("\n", *texts)), lit(f"{TOKEN_CHAR_PATTERN}+"), 0
    )


def token_set(*texts: Column | str) -> Column:
    """Return the distinct tokens in the texts."""
    return array_distinct(tokens(*texts))


def term_index(token: bytes) -> int:
    """Return the hash bucket index of a UTF-8 encoded token."""
    return (
        int.from_bytes(hashlib.md5(token, usedforsecurity=False).digest())
        % N_TERM_BUCKETS
    )


def _hashed_counts(token_lists: pa.Array) -> pa.Array:
    encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    term_indices = np.array(
        [term_index(token) for token in encoded.dictionary.to_pylist()], dtype=np.int64
    )
    row_starts = np.arange(len(token_lists) + 1) * N_TERM_BUCKETS
    flat_indices = (
        np.repeat(row_starts[:-1], token_lists.value_lengths())
        + term_indices[encoded.indices.to_numpy()]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    offsets = np.searchsorted(flat_indices, row_starts).astype(np.int32)
    columns = (flat_indices % N_TERM_BUCKETS).astype(np.int32), counts.astype(
        np.float64
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in columns]
    return pa.StructArray.from_arrays(list_arrays, ["indices", "weights"])


def sparse_vector(text: Column | str) -> Column:
    """Compute hashed term frequencies as `struct<indices, weights>`, sorted by index; hash collisions are summed.

    Spark has no 128-bit modulo. Hashing each distinct token once per Arrow batch takes a third of the
    time needed to emulate that modulo for every occurrence.
    """
    return arrow_udf(
        _hashed_counts, "struct<indices array<int>, weights array<double>>"
    )(tokens(text))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE_PATTERN}]")


def preview(text: Column, length: int = 200) -> Column:
    """Return a single-line preview of the first `length` characters, appending `...` if truncated."""
    text = coalesce(text, lit(""))
    one_line = translate(substring(text, 1, length), "\n", " ")
    stripped = regexp_replace(
        one_line, rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z", ""
    )
    return concat(stripped, when(F.length(text) > length, "...").otherwise(""))


def estimated_model_tokens(text: Column) -> Column:
    """Estimate the LLM token count, assuming two Hangul syllables or four other characters per token."""
    n_hangul = F.length(text) - F.length(regexp_replace(text, f"{HANGUL_PATTERN}+", ""))
    estimate = (
        integer_divide(n_hangul, 2)
        + integer_divide(F.length(text) - n_hangul, 4)
        + (text != "").cast("long")
    )
    return coalesce(estimate, lit(0))
