"""Tests for the quality classifier, checked against analytical results and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from lakelens.llm import quality, queries
from lakelens.llm.text_statistics import STATISTICS, TextStatistics
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    words,
)
from tests.support import table, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    stats, blank_stats = TextStatistics()(pa.array(["Go go go go.\n42 $x", " \n"]))
    # Six words with thirteen characters in total, smoothed by adding four words and twenty characters.
    expected = (
        np.log(7),
        np.log1p(13 / 6),
        1 / 33,
        2 / 33,
        1 / 33,
        1 / 33,
        0.5,
        0.1,
        0.1,
        0.1,
        0.3,
        0.1,
        0.3,
    )
    assert dict(zip(STATISTICS, stats)) == pytest.approx(
        dict(zip(STATISTICS, expected, strict=True))
    )
    assert not blank_stats.any()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(40, 5))
    features = quality.FourierFeatures.drawn(np.full(5, 2.0), 20_000)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_by_weight():
    fitted = quality.fit_isotonic(
        np.array([0.1, 0.6, 0.2, 0.9, 0.8]), np.array([1, 1, 3, 1, 1])
    )
    assert fitted == pytest.approx([0.1, 0.3, 0.3, 0.85, 0.85])


def test_distributed_fit_matches_ridge_solution_on_distinct_labelled_documents(spark):
    # Every third text is deliberately low quality.
    texts = [
        (
            generate_prose(40 + n, n)
            if n % 3
            else "!! ".join(words(3, n) * (10 + n)).upper()
        )
        for n in range(90)
    ]
    y_true = np.array([n % 3 > 0 for n in range(90)], float)
    docs = make_corpus(spark, [*texts, "unlabelled", "undecided"]).union(
        table(spark, DOCS_SCHEMA, [(1, texts[1]), (None, "x")])
    )
    labels = [
        *enumerate(map(int, y_true)),
        (1, 1),
        (91, None),
        (91, 7),
        (None, 0),
        (999, 0),
    ]
    model = quality.fit_quality_model(
        docs, table(spark, LABELS_SCHEMA, labels), n_features=64
    )

    features = model.features(TextStatistics()(pa.array(texts)))
    gram = features.T @ features + quality.RIDGE * np.eye(64)
    residual = gram @ model.weights - features.T @ (y_true - y_true.mean())
    assert np.abs(residual).max() < 1e-9 and (np.diff(model.probabilities) >= 0).all()

    unseen = [
        generate_prose(70, "new"),
        "!! ".join(words(3, "new") * 30).upper(),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_tuples(quality.score_documents(make_corpus(spark, unseen), model))
    assert [predicted for _, _, predicted in scores[:2]] == [1, 0]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores
    )
    assert scores[2][1] == scores[3][1]


def test_keeps_all_documents_when_there_are_no_labels(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    model = quality.fit_quality_model(docs, table(spark, LABELS_SCHEMA, []))
    assert collect_tuples(quality.drop_low_quality(docs, model)) == collect_tuples(docs)


def test_predicts_held_out_sample_labels(spark, small):
    scores = queries.quality_scores(spark, small).filter("held_out")
    assert scores.join(queries.training_labels(spark, small), "doc_id").isEmpty()
    predictions = collect_tuples(
        scores.join(queries.read_table(spark, small, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in predictions
                    if true_label == label
                ]
            )
            >= 0.9
        )
