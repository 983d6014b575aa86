"""Utilities for processing a Spark task's texts with NumPy in size-bounded slices."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakelens.llm.corpus import or_empty

T = TypeVar("T")

SLICE_BYTES = 2 * 1024 * 1024
# Per-row overhead added to the content size, so that slices of empty texts are also bounded.
ROW_BYTES = 64
CACHE_BYTES = 48 * 1024 * 1024


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Build a ragged array from the raw bytes of an Arrow string or binary array without nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_ranges(cls, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Build a ragged array whose row i is `range(starts[i], stops[i])`."""
        lengths = np.maximum(stops - starts, 0)
        shifts = starts - (np.cumsum(lengths) - lengths)
        return cls.of_lengths(
            np.arange(lengths.sum()) + np.repeat(shifts, lengths), lengths
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `amounts`, an integer array aligned with `values`."""
        totals = np.zeros(len(self.offsets) - 1, np.int64)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            amounts, self.offsets[:-1][is_nonempty], dtype=np.int64
        )
        return totals

    def to_bytes(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class EncodedBatch(NamedTuple):
    """The codes of each text, plus each chunk's starting byte offset and code count."""

    codes: Ragged
    chunk_starts: np.ndarray
    chunk_sizes: np.ndarray


class ChunkEncoder:
    """Encode texts by concatenating the codes of their chunks, caching the result for each distinct chunk.

    Most words in a corpus are repeats, so little work runs in Python. When the cache exceeds `max_bytes`, the newer
    half is evicted, since common chunks appear early. Eviction costs time but does not affect results.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list]],
        dtype: np.dtype,
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._known = pa.table(
            {
                "chunk": pa.array([], pa.large_string()),
                "code": pa.array([], pa.large_binary()),
            }
        )

    def __call__(self, text: Ragged, split_mask: np.ndarray) -> EncodedBatch:
        """Encode UTF-8 texts, splitting them into chunks before each byte marked in `split_mask`."""
        is_boundary = np.append(split_mask, True)
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = (
            Ragged(text.values, boundaries)
            .to_bytes()
            .view(pa.large_string())
            .dictionary_encode()
        )
        chunk_codes = Ragged.of_bytes(
            self._codes_of(chunks.dictionary).take(chunks.indices), self._dtype
        )
        text_codes = Ragged(
            chunk_codes.values,
            chunk_codes.offsets[np.searchsorted(boundaries, text.offsets)],
        )
        return EncodedBatch(text_codes, boundaries[:-1], chunk_codes.lengths)

    def _codes_of(self, chunks: pa.Array) -> pa.Array:
        if self._known.nbytes > self._max_bytes:
            self._known = self._known.slice(0, self._known.num_rows // 2)
        chunk_indices = pc.index_in(self._known["chunk"], chunks)
        hit_indices = chunk_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(chunks)), hit_indices, assume_unique=True
        )
        codes = list(self._encode(to_python_strings(chunks.take(miss_indices))))
        codes = Ragged.of_lengths(
            np.fromiter(chain.from_iterable(codes), self._dtype), list(map(len, codes))
        )
        all_codes = pa.concat_arrays(
            [
                *self._known["code"].filter(chunk_indices.is_valid()).chunks,
                codes.to_bytes(),
            ]
        )
        if len(miss_indices):
            new_entries = pa.table(
                {"chunk": chunks.take(miss_indices), "code": codes.to_bytes()}
            )
            self._known = pa.concat_tables([self._known, new_entries])
        return all_codes.take(np.argsort(np.append(hit_indices, miss_indices)))


def to_python_strings(texts: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def char_start_mask(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each UTF-8 character."""
    return (utf8 & 0xC0) != 0x80


def byte_pairs(utf8: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer, high byte first."""
    return (utf8[:-1].astype(np.uint16) << 8) | utf8[1:]


def after_whitespace_mask(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte after each run of ASCII whitespace."""
    is_space = (utf8 == 0x20) | ((utf8 >= 0x09) & (utf8 <= 0x0D))
    mask = np.zeros(len(utf8), bool)
    mask[1:] = is_space[:-1] & ~is_space[1:]
    return mask


def splitmix64_mix(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def shingle_hashes(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash the shingle of `n_words` words starting at each position, zero-padding past the end."""
    padded = np.append(word_hashes, np.zeros(n_words, np.uint64))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(n_words):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + padded[shift : shift + len(hashes)]
        )
    return splitmix64_mix(hashes)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length NumPy or Arrow arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def iter_slices(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    """Yield consecutive slices with at most `SLICE_BYTES` of content in the first field, excluding their last row."""
    first_field = batch.flatten()[0]
    length_func = (
        pc.list_value_length if pa.types.is_list(first_field.type) else pc.binary_length
    )
    sizes = length_func(first_field).fill_null(0).to_numpy() + ROW_BYTES
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def apply_in_slices(
    func: Callable[..., pa.Array], result_ddl: str, *columns: Column
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF of type `result_ddl`, one slice at a time (see `iter_slices`)."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield func(*batch_slice.flatten()).cast(arrow_type)
            # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    return process_batches(
        struct(*(column.alias(f"argument_{n}") for n, column in enumerate(columns)))
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls `factory` once per Python worker and caches the result across tasks.

    Everything `factory` references is broadcast, so it must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "made" not in cache:
            # Caches from earlier jobs are unreachable by now, but Python rarely collects the oldest GC generation.
            gc.collect()
            cache["made"] = pickle.loads(cache["make"])()
        return cache["made"]

    return get_or_create
