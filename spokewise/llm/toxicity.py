"""Score toxicity by comparing a text's likelihood under two class-conditional Kneser-Ney models.

One model is trained on toxic texts and one on non-toxic texts, and both back off to their pooled
counts. Most n-grams are too rare for a difference between the classes to be significant, and their
noise would dominate the few informative ones. Each class probability is therefore interpolated with
the pooled probability, weighted by the evidence that the n-gram is toxic. The per-token
log-likelihood ratio is then calibrated to a probability on held-out labelled texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.batches import MEGABYTE
from spokewise.llm.frames import select_id_and_text, checkpoint_to_storage
from spokewise.llm.kneser_ney import (
    NgramSettings,
    NgramModel,
    TokenScores,
    fit_ngram_model,
)
from spokewise.llm.words import ALPHANUMERIC_LOWER_TABLE
from spokewise.models.logistic import fit_logistic
from spokewise.storage.scratch import materialize

# Maximum number of labels for a broadcast join; larger label sets use a shuffle join.
BROADCAST_LABELS = 1_000_000

# How many times more likely a toxic n-gram is in toxic text than in non-toxic text, and the prior
# log odds against an n-gram being toxic, per word in the n-gram.
_LIFT = 40.0
_DOUBT_PER_WORD = 5.0

# Longer words are split into stem and suffix, so inflections of an insult share the stem's counts.
_STEM_CHARS = 5

# Stems recur across text slices, so each task pre-aggregates their counts before the shuffle.
# Counting a slice takes about 25x its size in memory; small slices leave room for the partial sums.
_SLICE_BYTES = MEGABYTE // 2
_SUMMED_BYTES = 16 * MEGABYTE

# Added to each text's token count, so a single word cannot dominate the score of a very short text.
_EXTRA_TOKENS = 20

# One fold of the labelled texts is held out for calibration. With little data, the fit stays near
# the default coefficients: an intercept, and a slope per 0.01 of log-likelihood ratio.
_CALIBRATION_FOLDS = 5
_DEFAULT_CALIBRATION = np.array([-4.0, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class n-gram counts and a linear calibration from log-likelihood ratio to log odds."""

    ngrams: NgramModel
    intercept: float
    slope: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, order: int = 2) -> ToxicityModel:
    """Fit the model on all texts whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    An id with both labels is treated as toxic. Texts are deduplicated per label, and n-grams are
    counted once per text. Case and ASCII punctuation are ignored.
    """
    doc_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    )
    if doc_labels.count() <= BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    texts = checkpoint_to_storage(
        select_id_and_text(docs)
        .join(doc_labels, "doc_id")
        .select("text", "label")
        .distinct()
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    settings = NgramSettings(
        order,
        ALPHANUMERIC_LOWER_TABLE,
        _STEM_CHARS,
        classes=2,
        once_per_text=True,
        slice_bytes=_SLICE_BYTES,
        summed_bytes=_SUMMED_BYTES,
    )
    ngrams = fit_ngram_model(texts.filter(~is_holdout), settings)

    # Clip and round the ratios so that at most 2,001 rows are collected to the driver.
    ratio_bin = F.round(100 * F.greatest(F.least("log_ratio", F.lit(1)), F.lit(-1)), 1)
    ratios = _compute_log_ratios(texts.filter(is_holdout), ngrams, "label int")
    bins = ratios.groupBy(ratio_bin).agg(F.sum("label"), F.count("*")).collect()
    bin_values, positives, totals = np.array(sorted(bins), float).reshape(-1, 3).T
    features = np.column_stack([np.ones(len(bin_values)), bin_values])
    intercept, slope = fit_logistic(
        features, positives, totals, _DEFAULT_CALIBRATION, ridge=4.0
    )
    return ToxicityModel(ngrams, float(intercept), 100 * float(slope))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the per-token `log_ratio` of toxic to non-toxic likelihood, and `score`.

    The score is the probability that the text would be labelled toxic. Null or empty texts score
    the same as texts with no toxic n-grams, as do all texts if the model was fitted without labels.
    """
    log_odds = model.intercept + model.slope * F.col("log_ratio")
    ratios = _compute_log_ratios(select_id_and_text(docs), model.ngrams, "doc_id long")
    return ratios.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _compute_log_ratios(
    rows: DataFrame, ngrams: NgramModel, passthrough_ddl: str
) -> DataFrame:
    """Return the column declared in `passthrough_ddl` ("name type") and each text's `log_ratio`."""
    passthrough_col = passthrough_ddl.split()[0]
    class_priors = (ngrams.tokens + 1) / (ngrams.tokens + 1).sum()
    lifts = np.array([1.0, _LIFT])
    evidence_per_count = np.log(lifts / (class_priors @ lifts))

    def aggregate_scores(batch: pa.RecordBatch, scores: TokenScores) -> dict:
        log_odds = [
            counts @ evidence_per_count - _DOUBT_PER_WORD * order
            for order, counts in scores.counts.items()
        ]
        weight = (1 + np.tanh(np.max(log_odds, axis=0) / 2)) / 2
        p_non_toxic, p_toxic = weight * scores.probabilities.T + (1 - weight) * (
            scores.probabilities @ class_priors
        )
        sum_per_text = scores.grams.sum_per_text
        log_ratio = sum_per_text(np.log(p_toxic / p_non_toxic)) / (
            sum_per_text() + _EXTRA_TOKENS
        )
        return {passthrough_col: batch[passthrough_col], "log_ratio": log_ratio}

    return ngrams.score(rows, aggregate_scores, f"{passthrough_ddl}, log_ratio double")
