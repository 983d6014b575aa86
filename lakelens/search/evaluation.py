"""Search quality evaluation: compare hybrid search with dense and keyword baselines, and tune the fusion weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lakelens.operators.joins import broadcast_if_small, lookup
from lakelens.search import hybrid
from lakelens.search.hybrid import Collection, Weights
from lakelens.search.requests import FILTERS, is_eligible
from lakelens.sources.storage import materialize

WEIGHT_GRID = (
    Weights(1.0, 0.0),
    Weights(0.0, 1.0),
    *(
        Weights(n / 10, (10 - n) / 10, scaled)
        for scaled in (False, True)
        for n in range(1, 10)
    ),
)


def get_relevant_documents(
    judgments: DataFrame, requests: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return the `(request_id, doc_uid)` pairs rated relevant by a strict majority of deduplicated judgments.

    Documents that are missing from the collection or fail the request's filters are excluded, since no search
    method could retrieve them.
    """
    relevant_pairs = (
        judgments.dropDuplicates(["judgment_id"])
        .groupBy("request_id", "doc_uid")
        .agg((count_if("relevant") > count_if(~col("relevant"))).alias("relevant"))
        .filter("relevant")
    )
    with_filters = lookup(
        relevant_pairs,
        broadcast_if_small(requests.select("request_id", *FILTERS)),
        ["request_id"],
    )
    with_metadata = lookup(
        with_filters,
        chunks.select("doc_uid", *FILTERS.values()).distinct(),
        ["doc_uid"],
    )
    return (
        with_metadata.filter(is_eligible()).select("request_id", "doc_uid").distinct()
    )


def evaluate_weights(
    requests: DataFrame,
    collection: Collection,
    judgments: DataFrame,
    grid: Sequence[Weights] = WEIGHT_GRID,
) -> DataFrame:
    """Compute mean precision, recall and reciprocal rank at `top_k` for each weight setting.

    Requests with at least one relevant document are split by hash into `tuning` and `held_out`. `is_chosen`
    marks the setting with the highest tuning recall, and its held-out row is the unbiased estimate. The
    collection is searched once; only the short candidate lists are fused again for each setting.
    """
    judgments = materialize(judgments)
    settings = posexplode(array(*map(_weights_to_struct, grid))).alias(
        "setting", "weights"
    )
    scores = posexplode(array(*map(_fused_score_or_null, grid))).alias(
        "setting", "score"
    )
    scored = (
        hybrid.candidates(requests, collection)
        .select("*", scores)
        .dropna(subset="score")
    )
    hit_stats = (
        hybrid.select_top_documents(
            hybrid.select_top_chunks(scored, "setting"), "setting"
        )
        .join(judgments, ["request_id", "doc_uid"], "left_semi")
        .groupBy("request_id", "setting")
        .agg(count("*").alias("n_found"), (1 / F.min("rank")).alias("reciprocal_rank"))
    )
    split = (
        when(xxhash64("request_id") < 0, "tuning").otherwise("held_out").alias("split")
    )
    trials = (
        judgments.groupBy("request_id")
        .agg(count("*").alias("n_relevant"))
        .join(requests.select("request_id", "top_k"), "request_id")
        .select("*", split, settings)
    )
    metrics = (
        trials.join(hit_stats, ["request_id", "setting"], "left")
        .fillna(0, ["n_found", "reciprocal_rank"])
        .groupBy("setting", "weights", "split")
        .agg(
            count("*").alias("n_requests"),
            avg(col("n_found") / col("top_k")).alias("precision"),
            avg(col("n_found") / col("n_relevant")).alias("recall"),
            avg("reciprocal_rank").alias("mean_reciprocal_rank"),
        )
    )
    # An unpartitioned window is safe here because there are at most two rows per setting.
    recall_window = Window.orderBy(
        (col("split") == "tuning").desc(), F.round("recall", 12).desc(), "setting"
    )
    is_chosen = (col("setting") == first("setting").over(recall_window)).alias(
        "is_chosen"
    )
    return metrics.select("weights.*", *metrics.columns[2:], is_chosen)


def _weights_to_struct(weights: Weights) -> Column:
    method = (
        "keyword" if not weights.dense else "dense" if not weights.sparse else "hybrid"
    )
    return struct(
        lit(method).alias("method"),
        lit(float(weights.dense)).alias("dense_weight"),
        lit(float(weights.sparse)).alias("sparse_weight"),
        lit(weights.scaled).alias("scaled"),
    )


def _fused_score_or_null(weights: Weights) -> Column:
    """Return the fused score, or null if only a zero-weight retriever returned the candidate."""
    column_weights = {"dense_score": weights.dense, "sparse_score": weights.sparse}
    return when(
        coalesce(
            *(name for name in column_weights if column_weights[name])
        ).isNotNull(),
        weights.score(),
    )
