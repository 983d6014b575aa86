"""Convert raw documents to training token ids: quality filtering, deduplication, decontamination and encoding.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the `labels`
and `benchmark` tables. All stages except the last preserve their input columns, regardless of column names.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lakelens.llm import decontamination, exact_dedup, quality, sentence_pieces, simhash
from lakelens.llm.queries import PIECE_MODEL, read_table, training_labels
from lakelens.llm.vocabulary import vocabulary_path
from lakelens.sources.storage import create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents. Keep all rows if there are no labels."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null ids rank last."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of near-duplicates (SimHash Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to the original text."""
    return sentence_pieces.encode_documents(docs, vocabulary_path(PIECE_MODEL))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_each_text),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
