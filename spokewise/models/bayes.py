"""A naive Bayes classifier over categorical features, fitted in one scan."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.storage.scratch import materialize


@dataclass(frozen=True)
class NaiveBayes:
    """Class priors and per-class counts for each feature value.

    A feature is a tuple of columns treated as one composite value. Classes with no training rows
    are omitted from `priors` and are never predicted.
    """

    features: Sequence[Sequence[Column]]
    priors: Mapping[int, float]
    counts: DataFrame
    smoothing: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        classes: Sequence[int],
        features: Sequence[Sequence[Column]],
        smoothing: float = 50,
    ) -> "NaiveBayes":
        """Fit the model by counting classes per feature value.

        `smoothing` is a pseudo-count per value, distributed across classes by their priors.
        """
        values = F.posexplode(F.array(*(F.xxhash64(*feature) for feature in features)))
        labelled = df.select(label_col, values.alias("feature", "value"))
        class_counts = [
            F.count_if(F.col(label_col) == code).alias(_count_column_name(code))
            for code in classes
        ]
        counts = materialize(labelled.groupBy("feature", "value").agg(*class_counts))
        sums = [F.sum(_count_column_name(code)) for code in classes]
        totals = counts.filter(F.col("feature") == 0).agg(*sums).fillna(0).first()
        priors = {
            code: total / sum(totals) for code, total in zip(classes, totals) if total
        }
        return cls(features, priors, counts, smoothing)

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add `log_odds`: a struct with each class's unnormalized log probability."""
        scored = df
        log_probs = {
            code: F.lit(math.log(prior)) for code, prior in self.priors.items()
        }
        for index, feature in enumerate(self.features):
            evidence_col = f"evidence_{index}"
            feature_counts = self.counts.filter(F.col("feature") == index)
            lookup = feature_counts.select(
                "value", self._evidence().alias(evidence_col)
            )
            scored = scored.withColumn("value", F.xxhash64(*feature)).join(
                lookup, "value", "left"
            )
            for code in log_probs:
                log_probs[code] += F.coalesce(
                    F.col(evidence_col)[str(code)], F.lit(0.0)
                )
        log_odds = F.struct(
            *(log_prob.alias(str(code)) for code, log_prob in log_probs.items())
        )
        return scored.select(*df.columns, log_odds.alias("log_odds"))

    def margin(self, code: int, other_code: int) -> Column:
        """Return the log odds of one class against another. Correlated features inflate it."""
        return _log_odds(code) - _log_odds(other_code)

    def likeliest(self) -> Column:
        """Return the most probable class according to `log_odds`."""
        candidates = [
            F.struct(_log_odds(c).alias("odds"), F.lit(c).alias("code"))
            for c in self.priors
        ]
        return F.array_max(F.array(*candidates))["code"]

    def _evidence(self) -> Column:
        """Return a struct with the smoothed log(P(class | value) / P(class)) for each class."""
        smoothed_total = (
            sum(F.col(_count_column_name(code)) for code in self.priors)
            + self.smoothing
        )
        return F.struct(
            *(
                F.log(
                    (F.col(_count_column_name(code)) / prior + self.smoothing)
                    / smoothed_total
                ).alias(str(code))
                for code, prior in self.priors.items()
            )
        )


def _count_column_name(code: int) -> str:
    return f"rows_{code}"


def _log_odds(code: int) -> Column:
    return F.col("log_odds")[str(code)]
