"""Dense text embeddings from a caller-supplied model."""

import hashlib
import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from lakelens.functions.text import TOKEN_CHAR_PATTERN
from lakelens.functions.vectors import (
    DENSE_DIM,
    l2_normalize,
    from_matrix,
    is_usable_vector,
    packed_rows,
)

EncodeFn = Callable[[list[str]], Sequence[Sequence[float]]]

MAX_WORD_MODEL_BYTES = 256 * 1024 * 1024
# Approximate rows per output batch. Input batches are split because a vector is much larger than a short text.
VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class Encoder:
    """An embedding model with its batching and retry settings.

    `load` runs once per task and returns a function that encodes texts as vectors; use it to load the model or
    create a client with a timeout. `name` is stored with the vectors; changing it re-embeds everything.
    """

    name: str
    load: Callable[[], EncodeFn]
    dim: int = DENSE_DIM
    batch_size: int = 64
    attempts: int = 3
    wait_seconds: float = 0.5

    def dense_vector(self, text: Column | str, packed: bool = False) -> Column:
        """Embed the text as a float array, or as binary if `packed` is set. Null text is treated as empty."""
        slice_size = max(VECTOR_BATCH_SIZE // self.batch_size, 1) * self.batch_size
        to_arrow = packed_rows if packed else from_matrix

        @arrow_udf("binary" if packed else "array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.load()
            for batch in batches:
                for offset in range(0, len(batch), slice_size):
                    texts = batch.slice(offset, slice_size).to_pylist()
                    starts = range(0, len(texts), self.batch_size)
                    embeddings = [
                        self._call(encode, texts[start : start + self.batch_size])
                        for start in starts
                    ]
                    yield to_arrow(np.concatenate(embeddings))

        # Mark the UDF nondeterministic so the optimizer does not call the model again for a filter on its result.
        return embed.asNondeterministic()(coalesce(text, lit("")))

    def _call(self, encode: EncodeFn, texts: list[str]) -> np.ndarray:
        for attempt in range(1, self.attempts + 1):
            try:
                vectors = encode(texts)
                break
            except Exception as error:
                if attempt == self.attempts:
                    raise RuntimeError(
                        f"Encoder {self.name} failed {attempt} times"
                    ) from error
                time.sleep(self.wait_seconds * attempt)
        if len(vectors) != len(texts) or any(
            len(vector) != self.dim for vector in vectors
        ):
            raise ValueError(
                f"Encoder {self.name} must give {self.dim} values for each text"
            )
        matrix = np.asarray(vectors, dtype=np.float32)
        if not np.isfinite(matrix).all():
            raise ValueError(f"Encoder {self.name} gave a value that is not finite")
        return matrix


def build_word_vector_encoder(word_vectors: DataFrame, dim: int = DENSE_DIM) -> Encoder:
    """Build an encoder that embeds a text as the L2-normalised sum of its in-vocabulary word vectors.

    The `(token, dense_vector)` table is broadcast, so its size is capped. The encoder name includes a content hash,
    so changing the table triggers re-embedding.
    """
    max_words = MAX_WORD_MODEL_BYTES // (4 * dim)
    vocab = (
        word_vectors.where(is_usable_vector("dense_vector", dim))
        .limit(max_words + 1)
        .toArrow()
        .sort_by("token")
    )
    if vocab.num_rows > max_words:
        raise ValueError(f"A word model may have at most {max_words} words")
    token_index = {token: i for i, token in enumerate(vocab["token"].to_pylist())}
    matrix = (
        vocab["dense_vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    )
    broadcast_model = word_vectors.sparkSession.sparkContext.broadcast(
        (token_index, matrix)
    )

    def encode(texts: list[str]) -> np.ndarray:
        index, vectors = broadcast_model.value
        docs = (re.findall(f"{TOKEN_CHAR_PATTERN}+", text.lower()) for text in texts)
        return l2_normalize(
            np.array(
                [
                    vectors[[index[w] for w in doc if w in index]].sum(axis=0)
                    for doc in docs
                ]
            )
        )

    content_hash = hashlib.sha256(
        repr(list(token_index)).encode() + matrix.tobytes()
    ).hexdigest()
    return Encoder(f"word-vectors-{content_hash[:12]}", lambda: encode, dim)


def hashed_words(texts: list[str], dim: int = DENSE_DIM) -> np.ndarray:
    """Encode texts as unit vectors by signed feature hashing: each word or symbol adds +1 or -1 to two buckets."""
    token_lists = [re.findall(r"\w+|\S", text.lower()) for text in texts]
    hashes = pd.util.hash_array(
        np.array(list(chain.from_iterable(token_lists)), dtype=object), categorize=False
    )
    hashes32 = hashes.view(np.uint32).astype(np.int64)
    row_indices = np.repeat(
        np.arange(len(texts)), [2 * len(tokens) for tokens in token_lists]
    )
    bucket_sums = np.bincount(
        row_indices * dim + (hashes32 >> 1) % dim,
        (hashes32 & 1) * 2.0 - 1,
        len(texts) * dim,
    )
    return l2_normalize(bucket_sums.reshape(len(texts), dim))


# Fallback for running without a model; captures lexical overlap, not semantic similarity.
HASHING_ENCODER = Encoder("hashed-words-1024", lambda: hashed_words)
