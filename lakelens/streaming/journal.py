"""Stream history, persisted in tables instead of executor state.

A watermark would drop late rows, and a state store would hold a hot key on one executor. With a journal,
a job recomputes the keys in each micro-batch from their full history, using the same operators as batch jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_union, coalesce, explode, lit

from lakelens.operators.joins import lookup
from lakelens.operators.ordered import counter_block
from lakelens.sources.keyed import KeyedTable
from lakelens.sources.tables import BatchTable


class Journal:
    """Stores every micro-batch, with an index from each key to the batches that contain it."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and return the full history of its keys, scanning only the batches that contain them."""
        batches = BatchTable(
            self.spark, f"{self.path}/rows", df.schema.toNullable().toDDL()
        )
        index_schema = f"{df.select(*self.keys).schema.toNullable().toDDL()}, batch_ids array<bigint>"
        index = KeyedTable(self.spark, f"{self.path}/index", index_schema, self.keys)

        batches.write(df, batch_id)
        batch_df = batches.read([batch_id])
        keys_df = batch_df.select(*self.keys).distinct()
        index_df = index.read_keys(keys_df)
        previous_batch_ids = {
            n for (n,) in index_df.select(explode("batch_ids")).distinct().collect()
        } - {batch_id}
        batch_ids = array_union(coalesce("batch_ids", array()), lit([batch_id]))
        index.upsert(
            keys_df.join(index_df, self.keys, "left").withColumn("batch_ids", batch_ids)
        )
        return batch_df.unionByName(
            lookup(batches.read(previous_batch_ids), keys_df, self.keys, "left_semi")
        )


class BlockSummaries:
    """Maintains one summary per key and `seq` block, for keys that may appear in every batch.

    Only the blocks affected by a batch are reread and recomputed, not the key's full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._journal = Journal(spark, f"{path}/journal", [key, "block"])
        self._summaries = KeyedTable(spark, f"{path}/blocks", schema, [key, "block"])
        self._key = key
        self._summarize = summarize

    def update(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Process a batch and return all block summaries for its keys."""
        previous_version = self._summaries.version()
        history_df = self._journal.append(
            df.withColumn("block", counter_block("seq")), batch_id
        )
        self._summaries.upsert(self._summarize(history_df))
        return self._summaries.read_keys(
            self._summaries.written_since(previous_version).select(self._key)
        )
