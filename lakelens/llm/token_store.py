"""Store a corpus as one stream of token ids, bit-packed to the minimum width for the vocabulary.

A store is a directory with two tables. Spark writes both, so any file system works and failed tasks leave no output.

`blocks/` has one file per shard, sorted by `doc_id`, and one row per block of whole documents. `packed` holds the
block's `n_ids` ids: id i occupies `bits` bits starting at bit `i * bits`, least significant bit first, and the last
byte is zero-padded. `offset` is the block's token offset within its shard; `doc_ids` and `lengths` list its documents.

`shards/` holds each shard's `start` offset in the stream. It is written last, so it marks the store as complete.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelens.llm.batches import Ragged, sanitize_utf8, iter_slices
from lakelens.llm.corpus import select_keyed_documents
from lakelens.llm.tokenizer import broadcast_tokenizer
from lakelens.operators.joins import broadcast_if_small
from lakelens.operators.ordered import counter_block, with_running_total

BLOCKS_SCHEMA = "shard int, offset bigint, n_ids bigint, bits int, packed binary, doc_ids array<bigint>, lengths array<bigint>"
SHARDS_SCHEMA = "shard int, start bigint, n_ids bigint"
IDS_PER_BLOCK = 8192
# Bit-packed ids do not compress. Small row groups and pages enable data skipping by block offset or document id.
WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 16,
}


def bits_needed(vocab_size: int) -> int:
    """Return the minimum bit width that can represent every id in a vocabulary of this size."""
    return max((vocab_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack the ids using `bits` bits each."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit in {bits} bits")
    all_bits = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(all_bits[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Decode only the packed ids at positions `[start, stop)`."""
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    int64_windows = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=(1,))
    return (
        (int64_windows[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bits) - 1)
    ).astype("<u4")


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: Path | str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenise each text, append `end_id`, and write the ids in `doc_id` order to the new directory `path`.

    A null or empty text is stored as just `end_id`. A long text can make its block exceed `block_ids`. Duplicate rows
    are all stored, different texts with the same id are ordered by hash, and null ids sort last. Empty input produces
    a store with no blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    arrow_schema = to_arrow_schema(StructType.fromDDL(BLOCKS_SCHEMA))

    def pack_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in iter_slices(batch.to_struct_array()):
                texts, doc_ids = rows.flatten()
                ids = get_tokenizer().ids(texts)
                ids = Ragged.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )
                blocks = _blocks(
                    ids,
                    doc_ids,
                    bits_needed(get_tokenizer().n_ids),
                    block_ids,
                    shard,
                    offset,
                )
                yield pa.record_batch(blocks, schema=arrow_schema)
                offset += len(ids.values)

    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    sorted_docs = (
        select_keyed_documents(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = sorted_docs.select(
        sanitize_utf8("text").alias("text"), "doc_id"
    ).mapInArrow(pack_shard, BLOCKS_SCHEMA)
    blocks = blocks.withColumns(
        {"first_doc_id": array_min("doc_ids"), "last_doc_id": array_max("doc_ids")}
    )
    blocks.write.options(**WRITE_OPTIONS).parquet(f"{path}/blocks")

    shard_sizes = (
        _read_blocks(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shards = with_running_total(
        shard_sizes, [], ["shard"], col("n_ids"), "stop", counter_block("shard")
    )
    shards.selectExpr("shard", "stop - n_ids as start", "n_ids").write.parquet(
        f"{path}/shards"
    )


def read_documents(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `between` filters to an inclusive `doc_id` range. The ids are returned as an array or, with `as_bytes`, as
    binary little-endian unsigned 32-bit integers.
    """
    blocks = _read_blocks(spark, path)
    if between:
        blocks = blocks.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    schema_ddl = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def unpack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            ids = Ragged.of_lengths(
                unpack(block["packed"], block["bits"], 0, block["n_ids"]),
                block["lengths"],
            )
            rows = (
                [ids.values[a:b].tobytes() for a, b in pairwise(ids.offsets)]
                if as_bytes
                else ids.to_lists()
            )
            yield pa.record_batch(
                [
                    block["doc_ids"],
                    block["start"] + ids.offsets[:-1],
                    ids.lengths,
                    rows,
                ],
                arrow_schema,
            )

    documents = _with_global_offsets(blocks, _read_shards(spark, path)).mapInArrow(
        unpack_documents, schema_ddl
    )
    return documents.where(col("doc_id").between(*between)) if between else documents


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read stream positions `[start, stop)`, returning one `(start, ids)` row per overlapping block."""
    shards = _read_shards(spark, path).where(
        (col("start") < stop) & (col("start") + col("n_ids") > start)
    )
    first_shard, last_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    blocks = _with_global_offsets(
        _read_blocks(spark, path).where(col("shard").between(first_shard, last_shard)),
        shards,
    )

    def unpack_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            local_start = max(start - block["start"], 0)
            local_stop = min(stop - block["start"], block["n_ids"])
            ids = unpack(
                block["packed"], block["bits"], local_start, local_stop
            ).astype(np.int32)
            yield pa.record_batch(
                {"start": [block["start"] + local_start], "ids": [ids]}
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_ids"), lit(stop)
    )
    return blocks.where(overlaps_range).mapInArrow(
        unpack_range, "start bigint, ids array<int>"
    )


def _blocks(
    ids: Ragged, doc_ids: pa.Array, bits: int, block_ids: int, shard: int, offset: int
) -> dict:
    _, first_doc_indices = np.unique(ids.offsets[:-1] // block_ids, return_index=True)
    doc_bounds = np.append(first_doc_indices, len(doc_ids))
    id_bounds = ids.offsets[doc_bounds]
    return {
        "shard": [shard] * len(first_doc_indices),
        "offset": offset + id_bounds[:-1],
        "n_ids": np.diff(id_bounds),
        "bits": [bits] * len(first_doc_indices),
        "packed": [
            pack(ids.values[start:stop], bits) for start, stop in pairwise(id_bounds)
        ],
        "doc_ids": Ragged(doc_ids, doc_bounds).to_lists(),
        "lengths": Ragged(ids.lengths, doc_bounds).to_lists(),
    }


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{BLOCKS_SCHEMA}, first_doc_id bigint, last_doc_id bigint"
    ).parquet(f"{path}/blocks")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """Join blocks to their shards to compute each block's global `start` offset in the stream."""
    joined = blocks.join(broadcast_if_small(shards.select("shard", "start")), "shard")
    return joined.selectExpr(
        "start + offset as start", "n_ids", "bits", "packed", "doc_ids", "lengths"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield row.as_py()
