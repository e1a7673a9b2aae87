"""PII detection and redaction using weak supervision. Text is processed only by column expressions.

Labeling functions vote on candidate spans. Spark counts each vote pattern across the corpus, and
expectation-maximisation (EM) estimates each labeler's reliability from those counts. The resulting
soft labels train the final span classifier.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.expressions import find_all, let
from doorstep.llm.frames import sanitise_text
from doorstep.llm.logistic import fit_logistic, sigmoid
from doorstep.llm.pii_labelers import (
    BASE_PATTERNS,
    CANDIDATE_PATTERN,
    KINDS,
    LABELERS,
    CANDIDATE_PATTERNS_BY_KIND,
    SPAN_FEATURES,
    is_valid,
)

_CONTEXT_CHARACTERS = 40

# Each labeler's prior is _PRIOR_VOTES pseudo-counts at _PRIOR_RELIABILITY. Reliability is clipped
# to stay above chance, which also makes the two classes identifiable.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20.0
_RELIABILITY_RANGE = (0.55, 0.995)
_EM_PASSES = 200

# Soft label for a candidate on which every labeler abstains.
_NO_VOTE_PROBABILITY = 0.02


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and the logistic weights for :func:`_span_features`."""

    reliabilities: dict[str, float]
    weights: list[float]


def _find_candidates(text: Column) -> Column:
    def with_kind(span: Column) -> Column:
        kinds = (
            F.when(span["value"].rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in CANDIDATE_PATTERNS_BY_KIND.items()
        )
        return span.withField("kind", F.coalesce(*kinds))

    return F.transform(
        find_all(text, CANDIDATE_PATTERN, _CONTEXT_CHARACTERS), with_kind
    )


def _span_features(span: Column) -> Column:
    """Build the feature vector: labeler votes, context features, then the one-hot encoded kind."""
    return F.array(
        *(labeler(span) for labeler in LABELERS.values()),
        *(feature(span).cast("int") for feature in SPAN_FEATURES.values()),
        *((span["kind"] == kind).cast("int") for kind in KINDS),
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy with EM, assuming independent errors (Dawid-Skene).

    ``counts[i]`` is the frequency of the vote pattern in row ``i`` of ``votes``.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_EM_PASSES):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        correct_votes = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        estimate = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / total_votes
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
    return reliabilities


def fit_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on unlabelled candidate spans, keeping the priors if there are none.

    Only distinct feature vectors and their counts are collected to the driver (at most 55,296
    with the current labelers).
    """
    spans = docs.select(F.explode(_find_candidates(sanitise_text())).alias("span"))
    pattern_counts = spans.groupBy(_span_features(F.col("span"))).count().collect()
    n_features = len(LABELERS) + len(SPAN_FEATURES) + len(KINDS)
    features = np.array([row[0] for row in sorted(pattern_counts)], float).reshape(
        -1, n_features
    )
    counts = np.array([row[1] for row in sorted(pattern_counts)], float)

    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    labels = np.where(
        votes.any(axis=1),
        sigmoid(votes @ _log_odds(reliabilities)),
        _NO_VOTE_PROBABILITY,
    )
    initial_weights = np.array(
        [*_log_odds(reliabilities), *[0.0] * len(SPAN_FEATURES), *[-1.0] * len(KINDS)]
    )
    weights = fit_logistic(features, labels, counts, 1.0, initial_weights)
    return SpanClassifier(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def _to_span_structs(matches: Column) -> Column:
    """Convert matches with a ``kind`` to structs that sort by start, then kind, then end."""
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.array_position(F.lit(list(KINDS)), match["kind"]).alias("rank"),
            match["end"].alias("end"),
            match["kind"].alias("kind"),
        ),
    )


def base_spans(text: Column) -> Column:
    """Return the sorted, valid base pattern matches. Spans of different kinds may overlap."""

    def find_valid_spans(kind: str) -> Column:
        matches = find_all(text, BASE_PATTERNS[kind])
        valid = F.filter(matches, lambda match: is_valid(kind, match["value"]))
        return _to_span_structs(
            F.transform(valid, lambda match: match.withField("kind", F.lit(kind)))
        )

    prefilters = {"email": text.contains("@"), "phone": text.contains("+")}
    span_arrays = (
        F.when(prefilters.get(kind, F.lit(True)), find_valid_spans(kind)).otherwise(
            F.array()
        )
        for kind in BASE_PATTERNS
    )
    return F.sort_array(F.concat(*span_arrays))


def _all_spans(text: Column, base: Column, classifier: SpanClassifier) -> Column:
    """Combine ``base`` with the candidates the classifier accepts, sorted and deduplicated."""

    def is_accepted(span: Column) -> Column:
        terms = F.zip_with(
            _span_features(span),
            F.lit(classifier.weights),
            lambda x, weight: x * weight,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) > 0

    def deduplicate(spans: Column) -> Column:
        return F.filter(
            spans, lambda span, index: ~span.eqNullSafe(F.get(spans, index - 1))
        )

    accepted_spans = _to_span_structs(F.filter(_find_candidates(text), is_accepted))
    return let(F.sort_array(F.concat(base, accepted_spans)), deduplicate)


def find_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Detect PII and return ``doc_id``, ``base_spans`` and ``spans`` for each row.

    ``spans`` combines :func:`base_spans` with the spans the classifier accepts. Each span has a
    ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans with the same start are
    ordered by :data:`KINDS`. No shuffle is required.

    Null and empty texts have no spans, and long texts are not truncated. Null ids and duplicate
    rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    text = F.col("text")
    texts = docs.select("doc_id", sanitise_text().alias("text"))
    return texts.withColumn("base_spans", base_spans(text)).select(
        "doc_id",
        "base_spans",
        _all_spans(text, F.col("base_spans"), classifier).alias("spans"),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with one placeholder for the first span's kind."""

    def build_masked_text(chars: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        # Ends are sorted independently of starts: a span starts a group if all earlier ones ended.
        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            starts_group = span["start"] >= ends[index]
            return F.when(
                starts_group,
                F.concat(slice_text(ends[index], span["start"]), placeholder),
            )

        trailing_text = slice_text(F.array_max(ends), F.size(chars))
        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""), trailing_text
        )

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    return let(
        F.split(text, ""),
        lambda chars: let(sorted_ends, lambda ends: build_masked_text(chars, ends)),
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace the spans detected by :func:`find_spans` with placeholders such as ``<EMAIL>``.

    All rows and columns are preserved. Texts without spans, including nulls, are unchanged.
    """

    def redact_text(text: Column) -> Column:
        spans = _all_spans(text, base_spans(text), classifier)
        return let(
            spans,
            lambda detected: F.when(F.size(detected) > 0, _mask_spans(text, detected)),
        )

    return docs.withColumn(
        "text", F.coalesce(let(sanitise_text(), redact_text), "text")
    )
