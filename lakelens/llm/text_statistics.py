"""Document-level statistics that separate prose from low-quality text in any whitespace-delimited language."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from lakelens.llm.batches import (
    ChunkEncoder,
    Ragged,
    after_whitespace_mask,
    shingle_hashes,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "sentences_per_word",
    "lines_per_word",
    "repeated_word_share",
    "repeated_triple_share",
    "stutter_share",
)
SENTENCE_ENDS = ".!?。！？"
PUNCTUATION = SENTENCE_ENDS + ",;:'\"()-–—‘’“”«»¿¡、，"
SHORT_WORD_LETTERS = 3
# Added to the denominator of each ratio (times five for character ratios) so that very short texts are not outliers.
SMOOTHING_WORDS = 4
SHAPE_CACHE_SIZE = 2**14

_COUNT_FIELDS = ("characters", "capitals", "digits", "punctuation", "symbols")
_FLAG_FIELDS = ("is_short", "is_letterless", "ends_sentence", "ends_line")
_WORD_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        *((name, "u4") for name in _COUNT_FIELDS),
        *((name, "?") for name in _FLAG_FIELDS),
    ]
)
# A slice has far fewer than 2 ** 20 texts, so the text index and 44 hash bits fit in one 64-bit key.
_TEXT_BITS = 20


class TextStatistics:
    """Computes the features in `STATISTICS`. All are 0 for a text with no words."""

    def __init__(self):
        self._words = ChunkEncoder(
            lambda chunks: map(self._describe, chunks), _WORD_DTYPE
        )
        self._stand_ins = _WordShapeTable()
        self._measure = lru_cache(SHAPE_CACHE_SIZE)(_measure)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text."""
        text_bytes = Ragged.of_bytes(texts)
        words = self._words(text_bytes, after_whitespace_mask(text_bytes.values)).codes
        n_words = words.lengths
        n_characters = words.sums(words.values["characters"])
        hashes = np.ascontiguousarray(words.values["hash"])
        text_indices = words.owners()
        is_trigram_start = (
            np.arange(len(text_indices)) + 3 <= words.offsets[1:][text_indices]
        )
        is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        word_level_counts = [
            *(words.sums(words.values[flag]) for flag in _FLAG_FIELDS),
            _count_duplicate_hashes(hashes, text_indices, len(texts)),
            _count_duplicate_hashes(
                shingle_hashes(hashes, 3)[is_trigram_start],
                text_indices[is_trigram_start],
                len(texts),
            ),
            np.bincount(text_indices[1:][is_adjacent_repeat], minlength=len(texts)),
        ]
        return np.column_stack(
            [
                np.log1p(n_words),
                np.log1p(n_characters / np.maximum(n_words, 1)),
                *(
                    words.sums(words.values[name])
                    / (n_characters + 5 * SMOOTHING_WORDS)
                    for name in _COUNT_FIELDS[1:]
                ),
                *(count / (n_words + SMOOTHING_WORDS) for count in word_level_counts),
            ]
        )

    def _describe(self, chunk: str) -> list[tuple]:
        """Return one `_WORD_DTYPE` record for a word and its trailing whitespace, or no records for a blank chunk."""
        if not (word := chunk.strip()):
            return []
        shape_features = self._measure(word.translate(self._stand_ins))
        return [
            (
                xxh3_64_intdigest(word.strip(PUNCTUATION).casefold()),
                *shape_features,
                "\n" in chunk,
            )
        ]


class _WordShapeTable(dict):
    """A `str.translate` table that maps each character to its class symbol. Most words reduce to a few shapes."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        classes = {
            "A": character.isalpha() and character.isupper(),
            "a": character.isalpha(),
            "0": character.isdigit(),
            ".": character in SENTENCE_ENDS,
            ",": character in PUNCTUATION,
        }
        return self.setdefault(code, next(filter(classes.get, classes), "#"))


def _measure(shape: str) -> tuple:
    n_upper, n_lower, n_digits, n_terminators, n_other_punctuation, n_symbols = map(
        shape.count, "Aa0.,#"
    )
    n_letters = n_upper + n_lower
    flags = 0 < n_letters <= SHORT_WORD_LETTERS, not n_letters, shape.endswith(".")
    return (
        len(shape),
        n_upper,
        n_digits,
        n_terminators + n_other_punctuation,
        n_symbols,
        *flags,
    )


def _count_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(
        (text_indices.astype(np.uint64) << (64 - _TEXT_BITS)) | (hashes >> _TEXT_BITS)
    )
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicate_keys >> (64 - _TEXT_BITS)).astype(np.int64), minlength=n_texts
    )
