"""Dense vector validation and conversion between Arrow and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    size,
)

from lakelens.functions.batches import iter_slices

DENSE_DIM = 1024
# Maximum number of vectors that NumPy compares at once, which bounds memory usage per task.
BLOCK_ROWS = 2048
PACKED_FLOAT_DTYPE = "<f4"


def is_usable_vector(vector: Column | str, dim: int = DENSE_DIM) -> Column:
    """Check whether the vector has exactly `dim` elements, all finite and non-null."""
    # `array_contains` returns null rather than false if the array contains a null, so this also rejects nulls.
    no_nan_or_null = ~array_contains(vector, lit(float("nan")).cast("float"))
    is_finite = (array_min(vector) > float("-inf")) & (array_max(vector) < float("inf"))
    return coalesce((size(vector) == dim) & no_nan_or_null & is_finite, lit(False))


def packed(vector: Column | str, unit_length: bool = False) -> Column:
    """Pack a valid vector into float32 bytes, which Spark stores and transfers as one value instead of per element."""

    @arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in map(to_matrix, iter_slices(batches)):
            yield packed_rows(l2_normalize(matrix) if unit_length else matrix)

    return pack(vector)


def unpack_vector(vector: Column | str) -> Column:
    """Unpack a binary vector into a float array."""

    @arrow_udf("array<float>")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches):
            rows = [
                None if raw is None else np.frombuffer(raw, PACKED_FLOAT_DTYPE)
                for raw in batch.to_pylist()
            ]
            yield pa.array(rows, pa.list_(pa.float32()))

    return unpack(vector)


def packed_size(vector: Column | str) -> Column:
    """Return the number of elements in a packed vector."""
    return (octet_length(vector) / np.dtype(PACKED_FLOAT_DTYPE).itemsize).cast("int")


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors (lists or packed) to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.type in (pa.binary(), pa.large_binary()):
        values = np.frombuffer(b"".join(vectors.to_pylist()), PACKED_FLOAT_DTYPE)
    else:
        values = vectors.flatten().to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array with the same element type."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def packed_rows(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow array of packed vectors."""
    return pa.array(
        [row.tobytes() for row in matrix.astype(PACKED_FLOAT_DTYPE, copy=False)],
        pa.binary(),
    )
