"""The helpers that the operators run inside a task."""

import numpy as np
import pyarrow as pa
import pytest

from lakelens.llm.batches import (
    SLICE_BYTES,
    ChunkEncoder,
    Ragged,
    after_whitespace_mask,
    iter_slices,
    to_struct_array,
)
from lakelens.llm.vocabulary import vocabulary_path
from tests.llm.samples import generate_prose


def test_slices_hold_every_row_once_and_little_besides_a_long_one():
    texts = [
        "x" * size
        for size in (0, SLICE_BYTES // 2, 3 * SLICE_BYTES, 5, SLICE_BYTES // 2, 0)
    ]
    parts = [
        rows.flatten()[0].to_pylist()
        for rows in iter_slices(to_struct_array(text=pa.array(texts)))
    ]
    assert sum(parts, []) == texts and len(parts) < len(texts)
    assert all(len("".join(part[:-1])) <= SLICE_BYTES for part in parts)


def test_sums_of_empty_rows_are_zero():
    rows = Ragged.of_lengths(np.array([1, 2, 3]), [0, 2, 0, 1, 0])
    assert rows.sums(rows.values).tolist() == [0, 3, 0, 3, 0]


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_the_cache_of_chunks_changes_no_result(max_bytes):
    asked = []

    def code_points(chunks):
        asked.extend(chunks)
        return [list(map(ord, chunk)) for chunk in chunks]

    encoder = ChunkEncoder(code_points, np.uint32, max_bytes)
    for texts in (
        ["", ""],
        *([generate_prose(200, seed), "", "  a b"] for seed in (1, 2, 1, 3)),
    ):
        text = Ragged.of_bytes(pa.array(texts))
        codes = encoder(text, after_whitespace_mask(text.values)).codes
        assert codes.to_lists().to_pylist() == [list(map(ord, each)) for each in texts]
    assert (len(asked) == len(set(asked))) == bool(max_bytes)


def test_a_tokenizer_needs_a_folder(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("pieces.model")
