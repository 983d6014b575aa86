"""Streaming job that responds to search requests."""

from pyspark.sql import DataFrame, SparkSession

from lakelens.functions.batches import configure_arrow_batch_size
from lakelens.search.hybrid import DEFAULT_WEIGHTS, Collection, Weights, answers
from lakelens.sources.storage import materialize
from lakelens.sources.tables import BatchTable
from lakelens.streaming.runner import TableJob

RESPONSES_SCHEMA = "request_id bigint, status string, result_count int, doc_uids array<string>, scores array<double>"


class SearchResponder(TableJob):
    """Appends one response per request, searching the collection once per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        collection: Collection,
        weights: Weights = DEFAULT_WEIGHTS,
    ):
        super().__init__(
            folder, BatchTable(spark, f"{folder}/answers", RESPONSES_SCHEMA)
        )
        self._collection = collection
        self._weights = weights

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so config set on the collection's session does not propagate.
        configure_arrow_batch_size(batch.sparkSession)
        self.table.write(
            answers(materialize(batch), self._collection, self._weights), batch_id
        )
