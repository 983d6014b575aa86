"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lakelens.llm import pii, queries, weak_supervision
from lakelens.llm.pii_candidates import KINDS, candidates
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import collect_dicts, collect_tuples

FRAGMENTS = [
    *"@.+-_ ()a0",
    "x@y.z",
    "1.2.",
    "255",
    "256",
    "0007",
    "+1 ",
    "555",
    "4111 1111 ",
    "1111",
    "٣",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_base_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(deadline=None, max_examples=500, database=None)
@example(
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1.1 +4111 1111 1111 1111 +1 (555) 555-0100 4111111111111111"
)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [
        (span["kind"], span["start"], span["end"])
        for span in candidates(text, KINDS)
        if span["is_base"]
    ]
    assert actual == reference_base_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "Ab", "a-", "+1"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert not [
        span for span in candidates(unit * 100_000 + " @", KINDS) if span["is_base"]
    ]


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.65, 0.9])
    y_true = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert weak_supervision.estimate_accuracies(patterns, counts, 0.3) == pytest.approx(
        accuracies, abs=0.015
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(50, 3))
    weights = np.array([1.0, -2.0, 0.0])
    targets = weak_supervision.sigmoid(0.5 + features @ weights)
    assert weak_supervision.fit_logistic(
        features, targets, np.full(50, 1e4), 0.5
    ) == pytest.approx(weights, abs=1e-3)


def test_classifier_detects_additional_pii_without_false_positives(spark):
    cases = {
        "Dear Maria Schmidt, thanks": [("name", "Maria Schmidt")],
        "please call (212) 555-0147 today": [("local_phone", "(212) 555-0147")],
        "write to jo [at] mail [dot] example now": [
            ("spelled_email", "jo [at] mail [dot] example")
        ],
        "😀 her ssn is 078-05-1120.": [("national_id", "078-05-1120")],
        "IBAN: DE89 3704 0044 0532 0130 00 only": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "set password=k3v9x2m8q7w1 first": [("secret", "k3v9x2m8q7w1")],
        "ship to 12 Invented Street soon": [("address", "12 Invented Street")],
        "version 1.2.3.4 by a@b.example": [("email", "a@b.example"), ("ip", "1.2.3.4")],
        "under the Apache License, Version 2.0": [],
        "see commit 9fceb02d0ae598e95dc970b7 for it": [],
        "order 000-00-0000 has 12 Green Apples": [],
    }
    texts = [*cases, generate_prose(50_000, 1), *EDGE_CASE_TEXTS]
    rows = collect_tuples(pii.detect_pii(make_corpus(spark, texts)))
    actual = [
        [(span["kind"], texts[doc_id][span["start"] : span["end"]]) for span in spans]
        for doc_id, spans in rows
    ]
    assert actual == [cases.get(text, []) for text in texts]


def test_sample_report_counts_and_hashes_base_spans(spark, small):
    texts = dict(
        collect_tuples(queries.read_table(spark, small, "documents"), "doc_id", "text")
    )
    rows = collect_dicts(queries.personal_data(spark, small))
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_base_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(base_spans))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
        n_secrets = len(re.findall('password=|token = "|AKIA', texts[row["doc_id"]]))
        assert (
            re.findall("([a-z_]+):", row["spans"])[len(base_spans) :]
            == ["secret"] * n_secrets
        )
