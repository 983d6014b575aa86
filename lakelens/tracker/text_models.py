"""Spark ML models trained on issue titles and bodies."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from lakelens.functions.text import token_set
from lakelens.functions.times import utc_midnight
from lakelens.operators.clustering import assign_clusters, with_cluster_size
from lakelens.operators.joins import salted_lookup
from lakelens.operators.ranking import top_per_group
from lakelens.sources.storage import materialize, materialize_with_count
from lakelens.tracker.entities import BUG, GENERAL, IMPROVEMENT, INCIDENT

log = logging.getLogger(__name__)

ISSUE_TYPES = [GENERAL, IMPROVEMENT, INCIDENT, BUG]
# Chi-squared critical value for p = 0.001 with four classes (three degrees of freedom).
MIN_CHI_SQUARED = 16.3
# Titles are short and informative, so clustering counts each title word this many extra times.
EXTRA_TITLE_WEIGHT = 2
# Prevents zero vectors (undefined cosine distance) for texts whose words are all unique or occur in every text.
MIN_WORD_WEIGHT = 0.01


class TypeSuggestions(NamedTuple):
    """Predicted issue types and their accuracy on held-out labelled items (None if there are none)."""

    suggestions: DataFrame
    accuracy: float | None


def suggest_issue_types(
    items: DataFrame, train_before: date, n_features: int = 2**18
) -> TypeSuggestions:
    """Train on hand-labelled serving items created before `train_before` and predict issue types for the rest.

    The model is a regularised logistic regression. Words are selected with a chi-squared test against the
    issue type and hashed into `n_features` buckets.
    """
    types = lit(ISSUE_TYPES)
    is_labelled = col("issue_type").isin(ISSUE_TYPES)
    is_training = is_labelled & (col("created_at") < utc_midnight(train_before))
    label = when(is_training, array_position(types, col("issue_type")) - 1).alias(
        "label"
    )
    rows = materialize(
        items.select(
            "project_item_id",
            "issue_type",
            label,
            token_set("title", "body").alias("words"),
        )
    )
    training = rows.filter("label is not null")
    held_out = rows.filter("label is null")

    predicted_type = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if class_sizes := dict(training.groupBy("label").count().collect()):
        vectorize = HashingTF(
            inputCol="words", outputCol="features", numFeatures=n_features, binary=True
        ).transform
        examples = vectorize(
            materialize(_select_discriminative_words(training, class_sizes))
        )
        held_out = (
            LogisticRegression(maxIter=10, regParam=0.02)
            .fit(examples)
            .transform(vectorize(held_out))
        )
        predicted_type = get(types, col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))
    prediction_cols = predicted_type.alias("predicted_type"), confidence.alias(
        "confidence"
    )
    suggestions = materialize(
        held_out.select("project_item_id", "issue_type", *prediction_cols)
    )

    is_correct = (col("predicted_type") == col("issue_type")).cast("double")
    accuracy = suggestions.filter(is_labelled).agg(avg(is_correct)).first()[0]
    log.info(
        "Issue type accuracy on labelled items from %s on: %s", train_before, accuracy
    )
    return TypeSuggestions(suggestions, accuracy)


def _select_discriminative_words(
    training: DataFrame, class_sizes: dict[int, int]
) -> DataFrame:
    """Filter each item's words to those significantly associated with the label, using a chi-squared test."""
    chi_squared = lit(0.0)
    n_items = sum(class_sizes.values())
    for label, size in sorted(class_sizes.items()):
        expected = count("*") * (size / n_items)
        chi_squared += (count_if(col("label") == label) - expected) ** 2 / expected
    # This factor accounts for the items that do not contain the word.
    score = try_divide(chi_squared, 1 - count("*") / n_items).alias("score")
    occurrences = training.select(
        "project_item_id", "label", explode("words").alias("word")
    )
    scored = occurrences.groupBy("word").agg(score, count("*").alias("n_rows"))
    vocabulary = materialize(scored.filter(col("score") >= MIN_CHI_SQUARED))
    filtered = salted_lookup(
        occurrences,
        vocabulary,
        ["word"],
        "project_item_id",
        "left_semi",
        sizes=vocabulary,
    )
    words = filtered.groupBy("project_item_id").agg(collect_list("word").alias("words"))
    labelled = training.drop("words").join(words, "project_item_id", "left")
    return labelled.select("label", coalesce("words", array()).alias("words"))


def cluster_issues(
    issues: DataFrame,
    n_patterns: int = 40,
    n_keywords: int = 10,
    n_features: int = 2**13,
) -> DataFrame:
    """Cluster issues by TF-IDF cosine distance and add cluster sizes and keywords, skipping issues without words.

    Training texts are deduplicated so that a frequently repeated alert cannot dominate the clusters. A cluster's
    keywords are the words that are both frequent in it and specific to it.
    """
    boosted_title = flatten(array_repeat(token_set("title"), EXTRA_TITLE_WEIGHT))
    terms = sort_array(concat(token_set("title", "body"), boosted_title))
    tokenized = materialize(issues.select("issue_id", terms.alias("terms"))).filter(
        F.size("terms") > 0
    )
    distinct_docs, n_distinct_docs = materialize_with_count(
        tokenized.select("terms").distinct()
    )

    count_terms = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=n_features
    ).transform
    scaler = ElementwiseProduct(
        inputCol="counts", outputCol="features", scalingVec=[1.0] * n_features
    )
    if n_distinct_docs:
        idf = IDF(inputCol="counts", minDocFreq=2).fit(count_terms(distinct_docs)).idf
        scaler.setScalingVec(idf + MIN_WORD_WEIGHT)
    vectors, training = (
        scaler.transform(count_terms(df)).drop("counts")
        for df in (tokenized, distinct_docs)
    )
    clustered = assign_clusters(
        vectors,
        n_patterns,
        "pattern",
        training,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=10,
    )

    words = clustered.select("pattern", explode(array_distinct("terms")).alias("word"))
    concentration = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = (
        words.groupBy("pattern", "word")
        .count()
        .withColumn("score", col("count") * concentration)
    )
    keywords = (
        top_per_group(scored, ["pattern"], [desc("score"), "word"], n_keywords)
        .groupBy("pattern")
        .agg(sort_array(collect_list(struct("rank", "word")))["word"].alias("keywords"))
    )
    enriched = with_cluster_size(clustered, "pattern", "pattern_size").join(
        broadcast(keywords), "pattern"
    )
    return enriched.select("issue_id", "pattern", "pattern_size", "keywords")
