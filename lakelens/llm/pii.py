"""PII detection using weak supervision (Ratner et al., VLDB 2018).

A single scan extracts candidate spans from each text and collects votes from the labelers in `pii_candidates`. Vote
patterns are counted over the whole corpus. Expectation-maximisation estimates each labeler's accuracy from those
counts, and the resulting soft labels train a span classifier, which then scores the materialized candidates in SQL.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, inline, lit, map_from_arrays, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakelens.llm.batches import apply_in_slices, sanitize_utf8, to_python_strings
from lakelens.llm.pii_candidates import KINDS, LABELERS, TRAITS, candidates
from lakelens.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    logit,
    posterior,
)
from lakelens.sources.storage import materialize

CANDIDATES_SCHEMA = "array<struct<kind string, start bigint, end bigint, is_base boolean, votes array<int>, traits array<boolean>>>"
# Probability that a candidate is PII when all labelers abstain.
PRIOR = 0.3
THRESHOLD = 0.5
# Sample weight of a second copy of each example with its votes masked. Without these copies, the classifier would
# only reproduce the votes and learn nothing about the features of PII.
HIDDEN_VOTES_WEIGHT = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression over a candidate's kind, votes and traits, with the estimated labeler `accuracies`."""

    accuracies: dict[str, float]
    kinds: dict[str, float]
    votes: list[float]
    traits: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate (an element of a `CANDIDATES_SCHEMA` array) is PII."""
        log_odds = map_from_arrays(
            lit(list(self.kinds)), lit(list(self.kinds.values()))
        )[candidate["kind"]]
        for field, weights in (("votes", self.votes), ("traits", self.traits)):
            for i, weight in enumerate(weights):
                log_odds += candidate[field][i].cast("double") * weight
        return 1 / (1 + exp(-log_odds))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the PII `candidates` found in its text."""
    arrow_type = to_arrow_type(DataType.fromDDL(CANDIDATES_SCHEMA))

    def extract_candidates(texts: pa.Array) -> pa.Array:
        hint_masks = {
            hint: pc.match_substring_regex(texts, hint).to_pylist()
            for hint in {kind.hint for kind in KINDS}
        }
        kinds = (
            list(compress(KINDS, has_hint))
            for has_hint in zip(*(hint_masks[kind.hint] for kind in KINDS))
        )
        return pa.array(
            map(list, map(candidates, to_python_strings(texts), kinds)), arrow_type
        )

    return docs.select(
        "doc_id",
        apply_in_slices(
            extract_candidates, CANDIDATES_SCHEMA, sanitize_utf8("text")
        ).alias("candidates"),
    )


def fit_span_classifier(
    candidates_df: DataFrame, prior: float = PRIOR
) -> SpanClassifier:
    """Fit on the full output of `find_candidates`. Collects one row per combination of kind, votes and traits."""
    patterns = sorted(
        candidates_df.select(inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    kind_names = [kind.name for kind in KINDS]
    kinds = np.eye(len(kind_names))[[kind_names.index(row.kind) for row in patterns]]
    votes = np.array([row.votes for row in patterns], float).reshape(-1, len(LABELERS))
    traits = np.array([row.traits for row in patterns], float).reshape(-1, len(TRAITS))
    counts = np.array([row["count"] for row in patterns], float)

    accuracies = estimate_accuracies(votes, counts, prior)
    weights = fit_logistic(
        np.block([[kinds, votes, traits], [kinds, np.zeros_like(votes), traits]]),
        np.tile(posterior(votes, accuracies, prior), 2),
        np.append(counts, counts * HIDDEN_VOTES_WEIGHT),
        logit(prior),
    )
    kind_weights, vote_weights, trait_weights = np.split(
        weights, [len(kind_names), len(kind_names) + len(LABELERS)]
    )
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())),
        dict(zip(kind_names, (kind_weights + logit(prior)).tolist())),
        vote_weights.tolist(),
        trait_weights.tolist(),
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id` and `spans` as `(kind, start, end, is_base, probability)`, sorted by kind and start.

    Offsets are in code points, with an exclusive end. Base spans (well-formed email addresses, IPv4 addresses, card
    numbers and international phone numbers) are always included. Other candidates need a probability of at least
    `threshold`. If no `classifier` is given, one is trained on these documents. Null or empty texts have no spans.
    Duplicate rows and null ids are preserved, and every row contributes to training.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    candidates_df = find_candidates(docs)
    if classifier is None:
        candidates_df = materialize(candidates_df)
        classifier = fit_span_classifier(candidates_df)

    def score_candidate(candidate: Column) -> Column:
        return candidate.dropFields("votes", "traits").withField(
            "probability", classifier.probability(candidate)
        )

    def is_pii(span: Column) -> Column:
        return span["is_base"] | (span["probability"] >= threshold)

    return candidates_df.select(
        "doc_id",
        F.filter(transform("candidates", score_candidate), is_pii).alias("spans"),
    )
