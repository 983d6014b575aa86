"""Predefined document preparation queries over the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.documents import chunking
from lakelens.documents.embedding import HASHING_ENCODER, Encoder
from lakelens.functions.text import sparse_vector
from lakelens.sources.raw import read_table
from lakelens.tracker.items import ITEM_KEY_COLUMNS, estimate_rows_per_item
from lakelens.tracker.queries import read_bronze, read_current


def documents_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the texts in the `documents` table into overlapping chunks."""
    return chunking.chunk_texts(read_table(spark, data_dir, "documents"))


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies for every chunk in the `chunk_vectors` table."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    return chunks.withColumn("vector", sparse_vector("chunk_text")).select(
        "chunk_uid", "vector.*"
    )
