"""A calibrated document quality classifier trained on labelled documents.

Random Fourier features (Rahimi and Recht, NIPS 2007) map text statistics to vectors whose inner products
approximate a Gaussian kernel. Ridge regression on these features needs only the normal equations, which are summed
per partition. Isotonic regression then maps each ridge score to the fraction of high-quality documents at that score.
Training uses all labelled rows, and only fixed-size aggregates are collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, get, stddev_pop

from lakelens.functions.vectors import BLOCK_ROWS, from_matrix, to_matrix
from lakelens.llm.batches import apply_in_slices, cache_per_worker, sanitize_utf8
from lakelens.llm.corpus import DOCUMENT_KEY_COLUMNS, select_keyed_documents
from lakelens.llm.text_statistics import STATISTICS, TextStatistics
from lakelens.operators.joins import build_key_filter
from lakelens.sources.storage import materialize, materialize_with_count

THRESHOLD = 0.7
N_FEATURES = 512
# Kernel bandwidth, in standard deviations of the text statistics.
BANDWIDTH = 6.0
RIDGE = 1.0
SEED = 7
# Bin width and range for calibrating ridge scores. Together they bound the size of the score histogram.
SCORE_STEP = 0.01
SCORE_LIMITS = (0.0, 1.0)
# Prevents a statistic that is nearly constant in the training data from dominating after scaling.
MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map z with z(x)·z(y) ≈ exp(-|x - y|² / 2), for statistics x and y in units of `scale`."""

    scale: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls, scale: np.ndarray, n_features: int, seed: int = SEED
    ) -> "FourierFeatures":
        return cls(
            scale,
            np.random.default_rng(seed).standard_normal((len(scale), n_features // 2)),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics / self.scale) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model over Fourier features, with the points of its isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        blocks = np.array_split(statistics, len(statistics) // BLOCK_ROWS + 1)
        raw_scores = self.base_rate + np.concatenate(
            [self.features(block) @ self.weights for block in blocks]
        )
        # Round off floating-point noise: the low bits of a matrix product depend on the other rows in the block.
        return np.interp(raw_scores, self.ridge_scores, self.probabilities).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = N_FEATURES,
    bandwidth: float = BANDWIDTH,
    reg_param: float = RIDGE,
) -> QualityModel:
    """Fit the model on documents that have a `(doc_id, quality)` row in `labels`, where 1 means high quality.

    Labels other than 0 and 1, and rows with a null id, are ignored. Multiple labels for a document are averaged, and
    duplicate documents count once. With no training examples, the model scores every text 1 and rejects none.
    """
    examples, n_examples = materialize_with_count(
        _build_training_examples(docs, labels)
    )
    if not n_examples:
        return QualityModel(
            FourierFeatures.drawn(np.ones(len(STATISTICS)), 2),
            np.zeros(2),
            1.0,
            *np.ones((2, 1))
        )
    stddevs = array(*(stddev_pop(get("statistics", i)) for i in range(len(STATISTICS))))
    base_rate, stddevs = examples.agg(avg("label"), stddevs).first()
    features = FourierFeatures.drawn(
        bandwidth * np.maximum(stddevs, MIN_STDDEV), n_features
    )

    equations = _compute_normal_equations(examples, features, base_rate)
    # Avoid `inv`: the LU solver in some OpenBLAS releases hangs after the process forks, which PySpark does.
    inverse = np.linalg.pinv(
        equations[:, :-1] + reg_param * np.eye(len(equations)), hermitian=True
    )
    weights = inverse @ equations[:, -1]
    bins = _aggregate_labels_by_score(examples, features, base_rate, inverse, weights)
    return QualityModel(
        features, weights, base_rate, bins[:, 0], fit_isotonic(bins[:, 1], bins[:, 2])
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the probability (0 to 1) that a text is high quality. Null and empty texts are also scored."""
    get_extractor = cache_per_worker(spark, TextStatistics)
    return apply_in_slices(
        lambda texts: pa.array(model(get_extractor()(texts))),
        "double",
        sanitize_utf8(text),
    )


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`) for every row.

    Duplicate rows and null ids are preserved. The score depends only on the text, and null text is scored as empty.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        "doc_id", quality_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, without a shuffle. Duplicate rows are all kept or all dropped."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted least-squares isotonic regression to `values` with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights, strict=True):
        size = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            size = size + prev_size
        pools.append((mean, weight, size))
    means, _, sizes = zip(*pools)
    return np.repeat(means, sizes)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = materialize(doc_labels.agg(avg("quality").alias("label")))
    get_extractor = cache_per_worker(docs.sparkSession, TextStatistics)
    vector = apply_in_slices(
        lambda texts: from_matrix(get_extractor()(texts)),
        "array<double>",
        sanitize_utf8("text"),
    )
    doc_stats = build_key_filter(doc_labels.select("doc_id"))(
        select_keyed_documents(docs)
    ).select(*DOCUMENT_KEY_COLUMNS, vector.alias("statistics"))
    return (
        doc_stats.dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
        .join(doc_labels, "doc_id")
        .select("statistics", "label")
    )


def _blocks(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield features(to_matrix(block["statistics"])), block["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return ZᵀZ with Zᵀy appended as the last column, for features Z and mean-centered labels y."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            z.T @ np.column_stack([z, y - base_rate])
            for z, y in _blocks(batches, features)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": from_matrix(total)}
            )

    partial_sums = examples.mapInArrow(sum_partition, "row bigint, sums array<double>")
    total = partial_sums.groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )
    return to_matrix(total.toArrow().sort_by("row")["sums"])


def _aggregate_labels_by_score(
    examples: DataFrame,
    features: FourierFeatures,
    base_rate: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return (ridge score, mean label, example count) for each score bin, in ascending score order.

    Uses leave-one-out scores, which have a closed form for ridge regression. This provides out-of-sample scores
    for calibration without holding out any training data.
    """

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for z, y in _blocks(batches, features):
            leverage = np.einsum("ij,ij->i", z @ inverse, z)
            scores = (base_rate + z @ weights - leverage * y) / (1 - leverage)
            yield pa.record_batch(
                {"step": np.rint(scores.clip(*SCORE_LIMITS) / SCORE_STEP), "label": y}
            )

    scored = examples.mapInArrow(score_leave_one_out, "step double, label double")
    return np.array(
        sorted(
            scored.groupBy(col("step") * SCORE_STEP)
            .agg(avg("label"), count("*"))
            .collect()
        )
    )
