"""Predict trip duration from the route, departure time and rider group."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.domains import PLAUSIBLE_SECONDS, RIDER_GROUP_KEYS, ROUTE_KEYS
from spokewise.functions.codes import is_round_trip
from spokewise.functions.dates import parse_local_hour, is_weekend
from spokewise.operators.counts import count_trips
from spokewise.operators.stations import with_distance
from spokewise.storage.scratch import materialize

# Approximate undocking and docking overhead, expressed as an equivalent riding distance.
_HANDLING_METRES = 250

# Pseudo-count that shrinks each group's effect towards zero.
_PRIOR_TRIPS = 8

_TIME_KEYS = ("weekend", "hour")


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log duration on log distance, plus route, rider group and time effects.

    The log scale makes the effects multiplicative and targets the median rather than the mean. A
    separate regression is fitted for each trip `kind`: 'round', 'measured', or 'unmeasured' if a
    station has no coordinates.
    """

    stations: DataFrame
    line: Column
    effects: Mapping[tuple[str, ...], DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, training: DataFrame, stations: DataFrame) -> "DurationModel | None":
        """Fit on trips with a plausible duration, in two scans. Return None if there are none."""
        valid_trips = training.filter(is_plausible_duration())
        log_duration = F.log("travel_seconds")
        routes = count_trips(valid_trips, *ROUTE_KEYS, unexplained=F.sum(log_duration))
        routes = materialize(_with_distance_features(routes, stations))
        baseline = _fit_linear_models(routes)
        if baseline is None:
            return None
        route_effects = _estimate_effects(
            _update_residuals(routes, baseline), ROUTE_KEYS
        )

        predictions = cls(
            stations, baseline, {ROUTE_KEYS: route_effects}
        )._with_log_expected(valid_trips)
        residual_sum = F.sum(log_duration - F.col("log_expected"))
        totals = materialize(
            count_trips(
                predictions, *RIDER_GROUP_KEYS, *_TIME_KEYS, unexplained=residual_sum
            )
        )
        rider_effects = _estimate_effects(totals, RIDER_GROUP_KEYS)
        residuals = _update_residuals(
            totals.join(rider_effects, list(RIDER_GROUP_KEYS)), F.col("effect")
        )
        time_effects = _estimate_effects(residuals, _TIME_KEYS)
        return cls(
            stations,
            baseline,
            {
                ROUTE_KEYS: route_effects,
                RIDER_GROUP_KEYS: rider_effects,
                _TIME_KEYS: time_effects,
            },
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `kind` and `predicted_seconds`, which is clipped to the plausible duration range."""
        min_seconds, max_seconds = (F.lit(float(bound)) for bound in PLAUSIBLE_SECONDS)
        seconds = F.least(F.greatest(F.exp("log_expected"), min_seconds), max_seconds)
        predictions = self._with_log_expected(trips)
        return predictions.select(
            *trips.columns, "kind", seconds.alias("predicted_seconds")
        )

    def _with_log_expected(self, trips: DataFrame) -> DataFrame:
        hour = F.coalesce(parse_local_hour(F.col("unplug_time")), F.lit(-1))
        df = _with_distance_features(trips, self.stations).withColumns(
            {
                "weekend": is_weekend(F.col("trip_date")),
                "hour": hour,
                "log_expected": self.line,
            }
        )
        adjusted = F.col("log_expected") + F.coalesce("effect", F.lit(0.0))
        for keys, effect_lookup in self.effects.items():
            joined = df.join(effect_lookup, list(keys), "left")
            df = joined.withColumn("log_expected", adjusted).drop("effect")
        return df


def predict_duration(
    training: DataFrame, trips: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add `predicted_seconds` to `trips`. Return no rows if no training trip is plausible."""
    model = DurationModel.fit(training, stations)
    if model is None:
        return trips.filter(F.lit(False)).withColumn(
            "predicted_seconds", F.lit(None).cast("double")
        )
    return model.predict(trips).drop("kind")


def is_plausible_duration() -> Column:
    """Return whether a trip's duration is within the plausible range for a real ride."""
    return F.col("travel_seconds").between(*PLAUSIBLE_SECONDS)


def _with_distance_features(df: DataFrame, stations: DataFrame) -> DataFrame:
    metres = F.col("metres")
    one_way_kind = F.when(metres.isNull(), "unmeasured").otherwise("measured")
    return with_distance(df, stations).withColumns(
        {
            "kind": F.when(is_round_trip(), "round").otherwise(one_way_kind),
            "reach": F.coalesce(F.log1p(metres / _HANDLING_METRES), F.lit(0.0)),
        }
    )


def _fit_linear_models(routes: DataFrame) -> Column | None:
    """Fit a least-squares regression per trip kind. Unseen kinds fall back to the global mean."""
    count = F.col("trips")
    log_distance = F.col("reach")
    log_duration_sum = F.col("unexplained")
    terms = (
        count * log_distance,
        log_duration_sum,
        count * log_distance * log_distance,
        log_distance * log_duration_sum,
    )
    means = [F.sum(term) / F.sum(count) for term in terms]
    moments = {
        kind: values for kind, *values in routes.rollup("kind").agg(*means).collect()
    }
    if not moments:
        return None
    prediction = F.lit(moments.pop(None)[1])
    for kind, (x, y, xx, xy) in moments.items():
        variance = xx - x * x
        slope = (xy - x * y) / variance if variance > 1e-9 else 0.0
        prediction = F.when(
            F.col("kind") == kind, y + slope * (log_distance - x)
        ).otherwise(prediction)
    return prediction


def _update_residuals(totals: DataFrame, fitted_value: Column) -> DataFrame:
    return totals.withColumn(
        "unexplained", F.col("unexplained") - F.col("trips") * fitted_value
    )


def _estimate_effects(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    effect = F.sum("unexplained") / (F.sum("trips") + _PRIOR_TRIPS)
    return materialize(totals.groupBy(*keys).agg(effect.alias("effect")))
