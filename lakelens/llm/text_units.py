"""Split texts into normalised, hashed units with their source offsets."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lakelens.llm.batches import (
    ChunkEncoder,
    Ragged,
    after_whitespace_mask,
    shingle_hashes,
    char_start_mask,
    to_struct_array,
)

UNITS_SCHEMA = "array<struct<high bigint, low bigint, start int, end int>>"
# Minimum number of line feeds between two words to start a new unit, by unit kind.
MIN_LINE_BREAKS = {"line": 1, "paragraph": 2}


@dataclass(frozen=True)
class UnitRules:
    """Configuration for splitting a text into units.

    Every non-blank line or paragraph, depending on `kind`, is a unit: boilerplate is often short, and a line in a
    script without spaces counts as one word. Raise `min_words` to skip short units such as closing braces in code.

    A passage copied into the middle of a line changes that line's digest. To detect such copies, word n-grams of about
    half of `passage_words` are also units, unless `passage_words` is None. Their start positions are content-defined
    (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003), so every passage of `passage_words` words fully contains
    a selected n-gram, and the same one is selected wherever the passage appears.
    """

    kind: str = "line"
    min_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self):
        if self.kind not in MIN_LINE_BREAKS:
            raise ValueError(
                f"The kind of unit must be one of {sorted(MIN_LINE_BREAKS)}, not {self.kind!r}"
            )


class UnitSplitter:
    """Splits texts into `UNITS_SCHEMA` units: the two halves of a 128-bit digest, plus code point offsets.

    The digest covers the unit's words after NFKC normalisation and case folding, so whitespace between them is ignored.
    A unit's span includes its trailing whitespace, but not the indentation of the next line.
    """

    def __init__(self, rules: UnitRules):
        self._rules = rules
        self._words = ChunkEncoder(lambda chunks: map(_word_hash, chunks), np.uint64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        text_bytes = Ragged.of_bytes(texts)
        words, chunk_starts, chunk_sizes = self._words(
            text_bytes, after_whitespace_mask(text_bytes.values)
        )
        word_starts = np.append(
            np.repeat(chunk_starts, chunk_sizes), len(text_bytes.values)
        )
        line_feeds = np.flatnonzero(text_bytes.values == 0x0A)
        next_word = np.searchsorted(word_starts, line_feeds)
        start_idx, end_idx = self._word_ranges(
            words, np.bincount(next_word, minlength=len(word_starts))
        )

        text_indices = np.searchsorted(words.offsets, start_idx, "right") - 1
        word_starts[next_word] = line_feeds + 1
        starts = np.where(
            start_idx == words.offsets[text_indices],
            text_bytes.offsets[text_indices],
            word_starts[start_idx],
        )
        ends = np.where(
            end_idx == words.offsets[text_indices + 1],
            text_bytes.offsets[text_indices + 1],
            word_starts[end_idx],
        )
        continuations = np.flatnonzero(~char_start_mask(text_bytes.values))
        starts, ends, text_starts = (
            pos - np.searchsorted(continuations, pos)
            for pos in (starts, ends, text_bytes.offsets[text_indices])
        )

        word_hashes = memoryview(words.values)
        ranges = zip(start_idx.tolist(), end_idx.tolist())
        digests = b"".join(
            [xxh3_128_digest(word_hashes[start:end]) for start, end in ranges]
        )
        high, low = np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2).T
        units = to_struct_array(
            high=high, low=low, start=starts - text_starts, end=ends - text_starts
        )
        return Ragged.of_lengths(
            units, np.bincount(text_indices, minlength=len(texts))
        ).to_lists()

    def _word_ranges(
        self, words: Ragged, line_breaks_before: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word index of each unit, in text order."""
        is_boundary = line_breaks_before >= MIN_LINE_BREAKS[self._rules.kind]
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        has_min_words = np.diff(boundaries) >= self._rules.min_words
        starts = boundaries[:-1][has_min_words]
        ends = boundaries[1:][has_min_words]
        if passage_words := self._rules.passage_words:
            ngram_size = passage_words // 2 + 1
            minimizers = _find_minimizers(words, passage_words, ngram_size)
            starts = np.append(starts, minimizers)
            ends = np.append(ends, minimizers + ngram_size)
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]


def _find_minimizers(words: Ragged, passage_words: int, ngram_size: int) -> np.ndarray:
    """Return the start indices of the n-grams whose leading shingle has the minimum hash in a passage-sized window."""
    window_starts = Ragged.of_ranges(
        words.offsets[:-1], words.offsets[1:] - passage_words + 1
    ).values
    hashes = shingle_hashes(words.values, min(3, ngram_size))
    # Pack the position into the low 32 bits so that the minimum carries its index and ties resolve to the leftmost.
    min_keys = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    n_ngrams = passage_words - ngram_size + 1
    while window_size < n_ngrams:
        step = min(window_size, n_ngrams - window_size)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        window_size = window_size + step
    is_minimizer = np.zeros(len(hashes), bool)
    is_minimizer[min_keys[window_starts].astype(np.uint32)] = True
    return np.flatnonzero(is_minimizer)


def _word_hash(chunk: str) -> list[int]:
    word = "".join(unicodedata.normalize("NFKC", chunk).casefold().split())
    return [xxh3_64_intdigest(word)] if word else []
