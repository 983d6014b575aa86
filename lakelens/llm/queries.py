"""Queries that run each operator with its production settings on the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from lakelens.llm import (
    decontamination,
    exact_dedup,
    pii,
    quality,
    sentence_pieces,
    simhash,
    substring_dedup,
    token_counts,
    token_store,
    url_filter,
)
from lakelens.llm.pii_candidates import BASE_KINDS
from lakelens.llm.vocabulary import vocabulary_path
from lakelens.sources.raw import table_path
from lakelens.sources.storage import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the quality classifier's training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_documents(
        docs, quality.fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, returning each text and its removed spans."""
    return substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and per-line token counts for each document."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs,
        vocabulary_path(BYTE_TOKENIZER),
        token_counts.extract_regex_sections("text"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    duplicates = exact_dedup.find_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, token count and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/store"
    docs = read_table(spark, data_dir, "documents")
    token_store.write_store(
        docs, path, vocabulary_path(BYTE_TOKENIZER), END_OF_DOCUMENT
    )
    stored_docs = token_store.read_documents(spark, path, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, a base span digest, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.detect_pii(read_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in BASE_KINDS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from `URL_RULES`."""
    rows = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = spark.range(1).select(inline(array(*rows))).toDF("host", "path", "verdict")
    verdicts = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).drop("text_hash")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return sentence_pieces.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary_path(PIECE_MODEL)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )
