"""Arrow batch sizing that keeps Python worker memory bounded regardless of row count."""

import math
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 2 * 1024 * 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about `BATCH_BYTES`, unless a limit is already configured.

    Spark's default batch of 10,000 rows is 41 MB of embeddings, and a worker holds several batches at once. The
    setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_slices(batches: Iterable[Rows], max_rows: float = math.inf) -> Iterator[Rows]:
    """Yield slices of at most `max_rows` and `SLICE_BYTES`, in order. An oversized row gets its own slice."""
    for batch in batches:
        yield from _split_batch(batch, max_rows)
    # Arrow's pool would otherwise retain freed memory, even while the worker is idle between tasks.
    pa.default_memory_pool().release_unused()


def _split_batch(batch: Rows, max_rows: float) -> Iterator[Rows]:
    if len(batch) == 0:
        return
    n_slices = math.ceil(max(len(batch) / max_rows, batch.nbytes / SLICE_BYTES))
    if n_slices <= 1 or len(batch) == 1:
        yield batch
        return
    slice_size = math.ceil(len(batch) / n_slices)
    for start in range(0, len(batch), slice_size):
        yield from _split_batch(batch.slice(start, slice_size), max_rows)
