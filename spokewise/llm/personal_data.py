"""Detect and mask personal data (PII) using weak supervision, without labelled examples.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts each pattern of votes
over the whole corpus, expectation-maximisation estimates the labelers' reliabilities from those
counts, and the resulting soft labels train a logistic classifier over votes, kind and shape. Both
passes over the corpus are row-level SQL expressions, and only the counts are shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import let, prefix_scan
from spokewise.llm.span_labelers import (
    FINDERS,
    LABELERS,
    SHAPE_FEATURES,
    find_candidate_spans,
)
from spokewise.models.logistic import fit_logistic, sigmoid

# Priors: each labeler starts with pseudo-counts of 16 correct votes out of 20, and a candidate on
# which every labeler abstains has a 2% probability of being PII.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_NO_VOTE_PROBABILITY = 0.02
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_STEPS = 100_000
_NUM_FEATURES = len(LABELERS) + 1 + len(SHAPE_FEATURES) + len(FINDERS)


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy when it votes, and the classifier's weights."""

    reliabilities: dict[str, float]
    weights: list[float]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit labeler reliabilities and the span classifier on all candidate spans in `docs`.

    Only distinct feature vectors are collected. All features are votes or flags, so there are fewer
    than 80,000 vectors for any corpus. A model fitted on no candidates keeps only `certain` spans.
    """
    spans = docs.select(F.explode(find_candidate_spans(F.col("text"))).alias("span"))
    feature_rows = (
        spans.groupBy(_build_features(F.col("span")).alias("features"))
        .count()
        .collect()
    )
    features = np.array([row.features for row in feature_rows], float).reshape(
        -1, _NUM_FEATURES
    )
    counts = np.array([row["count"] for row in feature_rows], float)
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(LABELERS)], counts
    )
    weights = fit_logistic(
        features, counts * soft_labels, counts, np.zeros(_NUM_FEATURES), ridge=0.05
    )
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and the probability that each row of `votes` is PII.

    Assumes labelers make independent errors and are better than chance. A single vote says nothing
    about its labeler's reliability, so only rows with at least two votes count as evidence.
    """
    row_weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        n_correct = (row_weights * probs) @ (votes > 0) + (
            row_weights * (1 - probs)
        ) @ (votes < 0)
        estimate = (n_correct + _PRIOR_RIGHT) / (
            row_weights @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-7:
            return reliabilities, np.where(
                votes.any(axis=1), probs, _NO_VOTE_PROBABILITY
            )
    raise RuntimeError(
        f"The labelers' reliabilities did not converge in {_MAX_STEPS} steps"
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and PII `spans` for each row, with spans sorted by start, then finder order.

    A span has a `kind`, a `start` and exclusive `end` in code points, and a `confidence`. It is
    `certain` if it is an e-mail address, an IPv4 address, a card number of 14 to 19 digits that
    passes the Luhn check, or an international phone number of 10 to 15 digits. These are always
    kept, even if they overlap. The classifier adds others, unless an earlier span contains them.
    """
    return docs.select("doc_id", _detect_spans(F.col("text"), model).alias("spans"))


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    text = F.col("text")

    def mask_text(spans: Column) -> Column:
        # UTF-32 is fixed-width, so each segment can be sliced without scanning from the start.
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            _running_max_end(spans).alias("reach"),
        )
        masked = let(inputs, lambda args: _mask_spans(args.wide, spans, args.reach))
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return docs.withColumn("text", let(_detect_spans(text, model), mask_text))


def _build_features(span: Column) -> Column:
    all_abstained = F.forall(span.votes, lambda vote: vote == 0)
    flags = [
        all_abstained,
        *(span.finder == finder_idx for finder_idx in range(len(FINDERS))),
    ]
    return F.concat(
        span.votes, span.shape, F.array(*(flag.cast("int") for flag in flags))
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def score_span(span: Column) -> Column:
        terms = F.zip_with(
            _build_features(span), F.lit(model.weights), lambda x, weight: x * weight
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.struct(
            F.lit([finder.kind for finder in FINDERS])[span.finder].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            span.certain.alias("certain"),
            (1 / (1 + F.exp(-log_odds))).alias("confidence"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span.certain | (span.end > max_ends[i])
            )

        return let(_running_max_end(spans), filter_by_end)

    candidates = F.transform(F.sort_array(find_candidate_spans(text)), score_span)
    return let(
        F.filter(candidates, lambda span: span.certain | (span.confidence > 0.5)),
        drop_nested_spans,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans.end, 0), F.greatest)


def _mask_spans(utf32_text: Column, spans: Column, max_ends: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        # The decoder strips one byte order mark, so prepend one to preserve any in the text.
        utf32_slice = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), utf32_slice), "UTF-32")

    def mask_segment(span: Column, i: Column) -> Column:
        placeholder = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
        return F.when(
            span.start >= max_ends[i],
            F.concat(slice_text(max_ends[i], span.start), placeholder),
        )

    tail = slice_text(F.element_at(max_ends, -1), F.shiftright(F.length(utf32_text), 2))
    return F.concat(F.array_join(F.transform(spans, mask_segment), ""), tail)
