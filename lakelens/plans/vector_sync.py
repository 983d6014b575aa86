"""Incrementally sync the vector collection with the gold chunks, embedding only new or changed chunks."""

import logging
import math
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    trim,
    when,
    xxhash64,
)

from lakelens.documents.embedding import Encoder
from lakelens.functions.text import sparse_vector
from lakelens.functions.vectors import packed, packed_size, unpack_vector
from lakelens.operators.joins import build_key_filter
from lakelens.plans.tracker_gold import TrackerGold
from lakelens.search.dense import DenseIndex
from lakelens.search.hybrid import (
    DEFAULT_WEIGHTS,
    Collection,
    SearchResult,
    Weights,
    hybrid_search,
)
from lakelens.search.keyword import KeywordIndex
from lakelens.sources.keyed import KeyedTable, Transform
from lakelens.sources.storage import (
    make_folder,
    materialize,
    materialize_with_count,
    empty_dataframe,
    partition_values,
    require_path,
    scratch_scope,
)

log = logging.getLogger(__name__)

SYNC_STATE_SCHEMA = "chunk_uid string, doc_uid string, text_hash binary, embed_model string, synced_on date"
# Parquet writes arrays element by element, which is slower than computing the vector, so syncs write `packed_vector`.
# Existing rows that use `dense_vector` instead remain valid.
COLLECTION_SCHEMA = (
    f"{SYNC_STATE_SCHEMA}, repo string, doc_type string, chunk_index bigint, "
    "dense_vector array<float>, sparse_vector struct<indices array<int>, weights array<double>>, packed_vector binary"
)
PROGRESS_SCHEMA = "embed_model string, chunks_version int, collection_version int"
ACTIONS = ("new", "changed", "deleted")
# A vector is many times larger than a short text, so tasks are sized by row count rather than by input bytes.
CHUNKS_PER_TASK = 50_000
# Caps the embedding work lost when a sync is interrupted.
CHUNKS_PER_WRITE = 200_000_000


class VectorStore:
    """The vector collection and its sync state, which tracks each vector's text hash and embedding model.

    `n_synced` holds the chunk count per action across the syncs completed by this instance.
    """

    def __init__(self, spark: SparkSession, location: str, dataset: str):
        self.spark = spark
        self.n_synced: Counter[str] = Counter()
        folder = f"{location}/{dataset}"
        self.collection = KeyedTable(
            spark,
            f"{folder}/vector_collection",
            COLLECTION_SCHEMA,
            ["chunk_uid"],
            compression="zstd",
        )
        self.state = KeyedTable(
            spark, f"{folder}/vector_sync_state", SYNC_STATE_SCHEMA, ["chunk_uid"]
        )
        self._progress = KeyedTable(
            spark, f"{folder}/vector_sync_progress", PROGRESS_SCHEMA, ["embed_model"]
        )

    def vectors(self) -> DataFrame:
        """Return the collection with every `dense_vector` as an array of floats."""
        return _unify_vector_format(
            self.collection.read(), col("dense_vector"), unpack_vector("packed_vector")
        )

    def pending(
        self, chunks: DataFrame, model_name: str, in_scope: Transform = lambda df: df
    ) -> DataFrame:
        """Return each out-of-sync `chunk_uid` with its `action`: new, changed or deleted. Does not read chunk text."""
        synced = self.state.read(only=in_scope).selectExpr(
            "chunk_uid", "text_hash as synced_hash", "embed_model"
        )
        is_outdated = (col("text_hash") != col("synced_hash")) | (
            col("embed_model") != model_name
        )
        action = (
            when(col("synced_hash").isNull(), "new")
            .when(col("text_hash").isNull(), "deleted")
            .when(is_outdated, "changed")
        )
        joined = chunks.select("chunk_uid", "text_hash").join(
            synced, "chunk_uid", "full"
        )
        return joined.select("chunk_uid", action.alias("action")).dropna()

    def follow(self, chunks: KeyedTable, encoder: Encoder, run_date: date) -> DataFrame:
        """Run `sync` incrementally from a chunks table, comparing only documents written since the last call.

        Falls back to a full comparison if the model or the collection has changed, e.g. after an interrupted sync.
        """
        version = chunks.version()
        checkpoint = self._progress.written_since(self._progress.version() - 1).first()
        if not checkpoint or (
            checkpoint.embed_model,
            checkpoint.collection_version,
        ) != (encoder.name, self.collection.version()):
            changes = self.sync(chunks.read(), encoder, run_date)
        elif checkpoint.chunks_version == version:
            return empty_dataframe(self.spark, "chunk_uid string, action string")
        else:
            in_scope = build_key_filter(
                materialize(chunks.keys_changed_since(checkpoint.chunks_version))
            )
            updated_chunks = chunks.current_since(checkpoint.chunks_version).dropna(
                subset=list(chunks.keys)
            )
            changes = self.sync(updated_chunks, encoder, run_date, in_scope=in_scope)
        checkpoint_cols = map(lit, (encoder.name, version, self.collection.version()))
        self._progress.upsert(
            self.spark.range(1)
            .select(*checkpoint_cols)
            .toDF(*self._progress.read().columns)
        )
        return changes

    def sync(
        self,
        chunks: DataFrame,
        encoder: Encoder,
        run_date: date,
        chunks_per_write: int = CHUNKS_PER_WRITE,
        in_scope: Transform = lambda df: df,
    ) -> DataFrame:
        """Sync the collection, or the subset selected by `in_scope`, with `chunks` and return the applied changes.

        A large backlog is written in batches, and the sync state is updated from the stored vectors after each one.
        After an interruption, the next sync updates the state first, so stored vectors are not recomputed.
        """
        make_folder(self.spark, self.collection.path)
        self._record_state()
        is_first_sync = self.state.version() == 0
        observation = Observation()
        counts = [count_if(col("action") == action).alias(action) for action in ACTIONS]
        pending, n_pending = materialize_with_count(
            self.pending(chunks, encoder.name, in_scope).observe(observation, *counts)
        )
        log.info("Chunks to sync with %s: %d", encoder.name, n_pending)
        n_batches = math.ceil(n_pending / chunks_per_write)
        for batch_id in range(n_batches):
            in_batch = (
                pmod(xxhash64("chunk_uid"), n_batches) == batch_id
                if n_batches > 1
                else lit(True)
            )
            batch_changes = pending.filter(in_batch)
            if is_first_sync:
                # Every chunk with a non-null ID is pending, so a join would shuffle all the text and filter nothing.
                batch_chunks = chunks.filter(in_batch & isnotnull("chunk_uid"))
            else:
                batch_chunks = chunks.join(batch_changes, "chunk_uid", "left_semi")
            n_tasks = max(
                self.spark.sparkContext.defaultParallelism,
                n_pending // n_batches // CHUNKS_PER_TASK,
            )
            vectors = _with_vectors(
                batch_chunks.repartition(n_tasks, "chunk_uid"), encoder, run_date
            )
            self.collection.upsert(
                vectors, remove=batch_changes.filter("action = 'deleted'")
            )
            self._record_state()
        self.n_synced += Counter(observation.get)
        return pending

    def build_indexes(self, dim: int) -> None:
        """Index the current collection version unless it is already indexed. Rerun after large changes."""
        require_path(self.spark, self.collection.path)
        dense, sparse = self._indexes(self.collection.version(), dim)
        if not dense.is_built():
            sparse.build(self.collection.read())
            dense.build(_with_packed_vectors(self.collection.read()))

    def search(
        self,
        requests: DataFrame,
        chunks: DataFrame,
        encoder: Encoder,
        weights: Weights = DEFAULT_WEIGHTS,
    ) -> SearchResult:
        """Run hybrid search over the synced chunks for text requests. `encoder` must match the last sync.

        Uses the latest indexes and scans rows synced since they were built. Without indexes, runs a full scan.
        """
        require_path(self.spark, self.collection.path)
        if (
            mismatch := self.state.read()
            .select("embed_model")
            .filter(col("embed_model") != encoder.name)
            .first()
        ):
            raise ValueError(
                f"The collection has chunks embedded with {mismatch.embed_model}, not {encoder.name}"
            )
        embedded = materialize(
            requests.withColumn(
                "dense_vector", encoder.dense_vector(trim("query_text"))
            )
        )
        return hybrid_search(embedded, self._searchable(chunks, encoder.dim), weights)

    def audit(self, chunks: DataFrame) -> DataFrame:
        """Return the chunks with their stored vector sizes and whether the vectors match the current text."""
        sizes = self.collection.read().select(
            "chunk_uid",
            coalesce(packed_size("packed_vector"), array_size("dense_vector")).alias(
                "dense_dim"
            ),
            array_size("sparse_vector.indices").alias("sparse_terms"),
        )
        synced = self.state.read().select(
            "chunk_uid", col("text_hash").alias("synced_hash")
        )
        return (
            chunks.join(sizes, "chunk_uid", "left")
            .join(synced, "chunk_uid", "left")
            .withColumn("synced", col("text_hash").eqNullSafe(col("synced_hash")))
            .drop("text_hash", "synced_hash")
        )

    def _searchable(self, chunks: DataFrame, dim: int) -> Collection:
        index_versions = map(
            int,
            partition_values(self.spark, f"{self.collection.path}/indexes", "version"),
        )
        version = next(
            (
                v
                for v in sorted(index_versions, reverse=True)
                if self._indexes(v, dim)[0].is_built()
            ),
            None,
        )
        if version is None:
            return Collection.of(
                chunks, dim, _with_packed_vectors(self.collection.read())
            )
        indexed = Collection.indexed(chunks, *self._indexes(version, dim))
        if version == self.collection.version():
            return indexed
        unindexed = _with_packed_vectors(self.collection.current_since(version))
        return indexed.amended(self.collection.keys_changed_since(version), unindexed)

    def _indexes(self, version: int, dim: int) -> tuple[DenseIndex, KeywordIndex]:
        folder = f"{self.collection.path}/indexes/version={version}"
        return DenseIndex(self.spark, f"{folder}/dense", dim), KeywordIndex(
            self.spark, f"{folder}/keyword"
        )

    def _record_state(self) -> None:
        self.state.follow(self.collection, lambda vectors: vectors)


def _unify_vector_format(
    df: DataFrame, from_array: Column, from_packed: Column
) -> DataFrame:
    """Unify both formats in `dense_vector`. Each has its own branch, so only rows to convert go through Python."""
    array_df = df.filter(isnotnull("dense_vector")).withColumn(
        "dense_vector", from_array
    )
    packed_df = df.filter(isnull("dense_vector")).withColumn(
        "dense_vector", from_packed
    )
    return packed_df.union(array_df).drop("packed_vector")


def _with_packed_vectors(df: DataFrame) -> DataFrame:
    return _unify_vector_format(df, packed("dense_vector"), col("packed_vector"))


def _with_vectors(chunks: DataFrame, encoder: Encoder, run_date: date) -> DataFrame:
    return chunks.withColumns(
        {
            "dense_vector": lit(None),
            "packed_vector": encoder.dense_vector("chunk_text", packed=True),
            "sparse_vector": sparse_vector("chunk_text"),
            "embed_model": lit(encoder.name),
            "synced_on": lit(run_date),
        }
    )


def sync_vectors(
    spark: SparkSession,
    gold_location: str,
    dataset: str,
    encoder: Encoder,
    run_date: date,
) -> dict[str, int]:
    """Sync the collection with the gold chunks table and return the chunk count per action."""
    gold = TrackerGold(spark, gold_location, dataset)
    store = VectorStore(spark, gold_location, dataset)
    require_path(spark, gold.documents.path)
    with scratch_scope(spark):
        store.follow(gold.chunks, encoder, run_date)
    return dict(store.n_synced)
