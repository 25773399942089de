"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per text class.

The models are unpruned. The highest-order n-grams are counted first, and each lower order takes one
more pass over the texts. In that pass, each occurrence of a higher-order n-gram with count c has
weight 1/c, so plain sums give the continuation counts and tables only need hashes, not words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.hash_tables import (
    RUNS_SCHEMA,
    SLICE_BYTES,
    CountTable,
    KeyCounts,
    map_with_counts,
    plan_layout,
    store_counts,
)
from spokewise.llm.ngrams import Grams, ngrams
from spokewise.llm.words import WHITESPACE_LOWER_TABLE

# Fields stored per n-gram and class; the highest order stores only COUNT. The adjusted count is the
# number of distinct preceding tokens, or the raw count at the highest order. The last four describe
# the n-gram's extensions: the sum of their adjusted counts, and how many are 1, 2, and 3 or more.
COUNT, ADJUSTED, FOLLOWING, ONCE, TWICE, MORE = range(6)

# Table totals per class: the sum of raw counts, the sum of adjusted counts, the number of distinct
# n-grams, and then the number of n-grams with an adjusted count of 1, 2, 3 and 4.
TOKENS, MASS, TYPES, SEEN_ONCE = range(4)

_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramSettings:
    """Settings for n-gram order, tokenization and count storage.

    With `once_per_text`, n-grams are deduplicated within each text. Tables are memory-mapped for up
    to `mapped_text_bytes` of training text; at order 2 they are about as large as the text.

    Each task counts `slice_bytes` of text at a time and pre-aggregates the counts until they reach
    `summed_bytes` before shuffling them. Neither setting affects the fitted model.
    """

    order: int = 2
    rule: bytes = WHITESPACE_LOWER_TABLE
    stem_chars: int | None = None
    classes: int = 1
    once_per_text: bool = False
    mapped_text_bytes: int = 64 << 30
    slice_bytes: int = SLICE_BYTES
    summed_bytes: int = 0

    def __post_init__(self):
        if min(self.order, self.classes) < 1:
            raise ValueError("order and classes must be at least 1")

    def grams_of(self, texts: pa.Array) -> Grams:
        """Extract n-grams from `texts` using these settings."""
        return ngrams(texts, self.order, self.rule, self.stem_chars)

    def fields(self, length: int) -> int:
        """Return the number of fields stored per class for an n-gram of this length."""
        return (COUNT if length == self.order else MORE) + 1

    def by_field(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Reshape table rows into an array indexed by (field, row, class)."""
        return counts.reshape(-1, self.fields(length), self.classes).transpose(1, 0, 2)


@dataclass(frozen=True)
class TokenScores:
    """Per-class token probabilities and the `counts` of the n-grams ending at each token."""

    grams: Grams
    probabilities: np.ndarray
    counts: dict[int, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A fitted model with one count table per n-gram length."""

    settings: NgramSettings
    tables: dict[int, CountTable]

    @property
    def tokens(self) -> np.ndarray:
        """The number of training tokens in each class."""
        return self.tables[1].totals[TOKENS, :-1]

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return int(self.tables[1].totals[TYPES, -1])

    def score(
        self,
        rows: DataFrame,
        build_columns: Callable[[pa.RecordBatch, TokenScores], dict],
        schema: str,
    ) -> DataFrame:
        """Score every token in `text`, calling `build_columns` to produce each slice's output."""
        settings = self.settings
        totals = {length: table.totals for length, table in self.tables.items()}

        def score_slice(
            part: pa.RecordBatch, grams: Grams, counts: dict
        ) -> pa.RecordBatch:
            stats = {
                length: settings.by_field(length, values)
                for length, values in counts.items()
            }
            raw_counts = {
                length: fields[COUNT][grams.tokens] for length, fields in stats.items()
            }
            scores = TokenScores(
                grams, _compute_probabilities(stats, totals, grams.tokens), raw_counts
            )
            return pa.record_batch(build_columns(part, scores))

        return map_with_counts(
            rows, settings.grams_of, self.tables, score_slice, schema
        )


def fit_ngram_model(
    texts: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Fit a model by counting all n-grams in the `text` column, treating nulls as empty texts.

    With multiple classes, the integer `label` column holds each row's zero-based class index.
    """
    label = F.col("label") if settings.classes > 1 else F.lit(0)
    rows = texts.select("text", label.cast("long").alias("label"))
    text_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    use_mmap = text_bytes <= settings.mapped_text_bytes
    tables: dict[int, CountTable] = {}
    for length in range(settings.order, 0, -1):
        width = settings.fields(length) * settings.classes
        layout = plan_layout(rows.sparkSession, width, text_bytes, use_mmap)
        higher_order = {length + 1: tables[length + 1]} if tables else {}
        count = partial(_count_slice, settings, length)
        combine = partial(layout.summed_runs, summed_bytes=settings.summed_bytes)
        runs = map_with_counts(
            rows,
            settings.grams_of,
            higher_order,
            count,
            RUNS_SCHEMA,
            combine,
            settings.slice_bytes,
        )
        tables[length] = store_counts(runs, layout, partial(_totals, settings, length))
    return NgramModel(settings, tables)


def _count_slice(
    settings: NgramSettings,
    length: int,
    part: pa.RecordBatch,
    grams: Grams,
    counts: dict[int, np.ndarray],
) -> KeyCounts:
    grams = grams.without_repeats() if settings.once_per_text else grams
    labels = part["label"].to_numpy()[grams.texts]
    keys, key_indices = np.unique(grams.keys[length], return_inverse=True)
    ngram_bins = key_indices[grams.tokens] * settings.classes + labels
    bincount_args = [(ngram_bins, None)]
    if counts:
        higher_order = settings.by_field(length + 1, counts[length + 1])[
            :FOLLOWING, grams.tokens, labels
        ]
        weights = 1 / higher_order[COUNT]
        adjusted = _get_adjusted_counts(higher_order)
        context_bins = key_indices[grams.tokens - 1] * settings.classes + labels
        context_stats = adjusted, adjusted == 1, adjusted == 2, adjusted > 2
        bincount_args += [
            (ngram_bins, weights),
            *((context_bins, weights * stat) for stat in context_stats),
        ]
    num_bins = len(keys) * settings.classes
    fields = np.hstack(
        [np.bincount(*args, num_bins).reshape(len(keys), -1) for args in bincount_args]
    )
    has_counts = fields.any(axis=1)
    return keys[has_counts], fields[has_counts]


def _get_adjusted_counts(fields: np.ndarray) -> np.ndarray:
    return fields[ADJUSTED if len(fields) > ADJUSTED else COUNT]


def _append_pooled_counts(class_counts: np.ndarray) -> np.ndarray:
    return np.hstack([class_counts, class_counts.sum(axis=1, keepdims=True)])


def _totals(settings: NgramSettings, length: int, counts: np.ndarray) -> np.ndarray:
    """Compute totals with one column per class and a final column for the pooled counts."""
    fields = settings.by_field(length, counts)
    raw = _append_pooled_counts(fields[COUNT])
    adjusted = _append_pooled_counts(_get_adjusted_counts(fields))
    stats = raw, adjusted, adjusted > 0, *(adjusted == count for count in (1, 2, 3, 4))
    return np.array([stat.sum(axis=0) for stat in stats])


def _estimate_discounts(totals: np.ndarray) -> np.ndarray:
    """Estimate discounts for adjusted counts of 0, 1, 2 and 3+, using defaults for sparse data."""
    count_freqs = totals[SEEN_ONCE:].astype(float)
    if count_freqs.all():
        k = np.arange(1, 4)
        discounts = (
            k
            - (k + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(_FALLBACK_DISCOUNTS)


def _interpolate(
    adjusted, context_stats, totals: np.ndarray, backoff_prob
) -> np.ndarray:
    """Discount the counts and redistribute the removed mass according to `backoff_prob`."""
    mass, n1, n2, n3_plus = context_stats
    discounts = _estimate_discounts(totals)
    backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
    discounted = adjusted - discounts[np.minimum(adjusted, 3).astype(np.intp)]
    return np.where(
        mass > 0,
        (discounted + backoff_mass * backoff_prob) / np.maximum(mass, 1),
        backoff_prob,
    )


def _interpolate_unigrams(
    adjusted: np.ndarray, totals: np.ndarray, backoff_prob
) -> np.ndarray:
    n1, n2 = totals[SEEN_ONCE], totals[SEEN_ONCE + 1]
    context_stats = totals[MASS], n1, n2, totals[TYPES] - n1 - n2
    return _interpolate(adjusted, context_stats, totals, backoff_prob)


def _compute_probabilities(stats: dict, totals: dict, tokens: np.ndarray) -> np.ndarray:
    """Compute per-class probabilities, backing off to pooled counts, then a uniform distribution.

    All out-of-vocabulary words are treated as a single additional token.
    """
    unigram_counts = _get_adjusted_counts(stats[1])[tokens]
    backoff_prob = 1 / (totals[1][TYPES, -1] + 1)
    if unigram_counts.shape[1] > 1:
        backoff_prob = _interpolate_unigrams(
            unigram_counts.sum(axis=1), totals[1][:, -1], backoff_prob
        )
    class_probs = []
    for label in range(unigram_counts.shape[1]):
        prob = _interpolate_unigrams(
            unigram_counts[:, label], totals[1][:, label], backoff_prob
        )
        for length in range(2, len(stats) + 1):
            adjusted = _get_adjusted_counts(stats[length])[:, label][tokens]
            context_stats = [
                field[:, label][tokens - 1] for field in stats[length - 1][FOLLOWING:]
            ]
            prob = _interpolate(adjusted, context_stats, totals[length][:, label], prob)
        class_probs.append(prob)
    return np.column_stack(class_probs)
