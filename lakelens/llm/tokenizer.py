"""Compute token ids and character spans for full texts using a Hugging Face `tokenizers` file."""

import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakelens.llm.batches import (
    ChunkEncoder,
    Ragged,
    byte_pairs,
    cache_per_worker,
    char_start_mask,
    to_python_strings,
)
from lakelens.llm.vocabulary import read_vocabulary

# The UTF-8 lead byte of every whitespace character. The highest whitespace code point is U+3000.
WHITESPACE_LEAD_BYTES = sorted(
    {chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()}
)
LETTER_BYTES = list(string.ascii_letters.encode())
PUNCTUATION_AND_NEWLINE_BYTES = list(f"{string.punctuation}\r\n".encode())
CHUNKS_PER_CALL = 512


class TextTokenizer:
    """Produces the same ids and offsets as encoding each full text with `tokenizers`, without adding special tokens.

    Regardless of context, a plain byte-level BPE starts a new token at a space before a non-whitespace character, and
    where a letter is followed by punctuation or a line break. For these tokenizers each distinct word is encoded only
    once, which is several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(config)
        self._chunks = ChunkEncoder(self._encode, np.uint32)
        vocabulary = self._library.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.ones(256, bool)
        self._opens_word[WHITESPACE_LEAD_BYTES] = False
        self._closes_word = np.zeros((256, 256), bool)
        self._closes_word[np.ix_(LETTER_BYTES, PUNCTUATION_AND_NEWLINE_BYTES)] = True
        for added_token in config["added_tokens"]:
            content = added_token["content"].encode()
            self._token_bytes[added_token["id"]] = len(content)
            self._opens_word[content[0]] = False
            self._closes_word[list(content[:-1]), list(content[1:])] = False

    def ids(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        text_bytes = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values), bool)
        if self._by_word:
            is_boundary[1:] = self._closes_word.take(byte_pairs(text_bytes.values))
            spaces = np.flatnonzero(text_bytes.values[:-1] == 0x20)
            is_boundary[spaces] = self._opens_word[text_bytes.values[spaces + 1]]
        return self._chunks(text_bytes, is_boundary).codes

    def spans(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's token start and end offsets in code points, widening partial characters to whole ones."""
        if not self._by_word:
            offsets = [
                encoding.offsets
                for encoding in self._library.encode_batch(
                    to_python_strings(texts), add_special_tokens=False
                )
            ]
            starts, ends = (
                np.array([span for spans in offsets for span in spans], np.int64)
                .reshape(-1, 2)
                .T
            )
            lengths = [len(spans) for spans in offsets]
            return Ragged.of_lengths(starts, lengths), Ragged.of_lengths(ends, lengths)
        ids = self.ids(texts)
        text_bytes = Ragged.of_bytes(texts)
        cumulative_chars = np.zeros(len(text_bytes.values) + 1, np.int32)
        np.cumsum(
            char_start_mask(text_bytes.values), dtype=np.int32, out=cumulative_chars[1:]
        )
        n_bytes = self._token_bytes[ids.values]
        byte_ends = np.cumsum(n_bytes)
        text_starts = np.repeat(cumulative_chars[text_bytes.offsets[:-1]], ids.lengths)
        starts = cumulative_chars[byte_ends - n_bytes + 1] - 1 - text_starts
        ends = cumulative_chars[byte_ends] - text_starts
        return Ragged(starts, ids.offsets), Ragged(ends, ids.offsets)

    def _encode(self, chunks: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            encodings = self._library.encode_batch_fast(
                chunks[start : start + CHUNKS_PER_CALL], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["post_processor"]
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def broadcast_tokenizer(
    spark: SparkSession, path: Path | str
) -> Callable[[], TextTokenizer]:
    """Broadcast a local tokenizer file and return a function that tasks call to get the worker's cached tokenizer."""
    tokenizer_json = read_vocabulary(path)
    return cache_per_worker(spark, lambda: TextTokenizer(tokenizer_json))
