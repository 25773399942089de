"""Predict user type and age range from trip features. The rider code is never used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.domains import ANNUAL_PASS, KNOWN_AGES, OCCASIONAL
from spokewise.functions.codes import is_in_code_range, is_round_trip
from spokewise.functions.dates import parse_local_hour, is_weekend
from spokewise.models.bayes import NaiveBayes
from spokewise.models.calibration import calibrate_probability

CUSTOMER_USER_TYPES = (ANNUAL_PASS, OCCASIONAL)


def classify_user_type(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `occasional_score`, the probability of an occasional rider rather than a pass holder.

    Returns an empty DataFrame unless `training` contains both user types.
    """
    customer_trips = training.filter(F.col("user_type").isin(*CUSTOMER_USER_TYPES))
    model = NaiveBayes.fit(
        customer_trips,
        "user_type",
        CUSTOMER_USER_TYPES,
        _build_features(known="age_range"),
    )
    if len(model.priors) < len(CUSTOMER_USER_TYPES):
        return _empty_predictions(trips, "occasional_score", "double")
    margin = model.margin(OCCASIONAL, ANNUAL_PASS)
    is_occasional = F.col("user_type") == OCCASIONAL
    score = calibrate_probability(
        model.with_log_odds(customer_trips), margin, is_occasional
    )
    return model.with_log_odds(trips).select(
        *trips.columns, score.alias("occasional_score")
    )


def infer_age_range(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_age_range`, or return an empty DataFrame if `training` has no known ages."""
    known_age_trips = training.filter(is_in_code_range(F.col("age_range"), KNOWN_AGES))
    model = NaiveBayes.fit(
        known_age_trips, "age_range", KNOWN_AGES, _build_features(known="user_type")
    )
    if not model.priors:
        return _empty_predictions(trips, "predicted_age_range", "int")
    predicted_age = model.likeliest().alias("predicted_age_range")
    return model.with_log_odds(trips).select(*trips.columns, predicted_age)


def _build_features(known: str) -> list[tuple[Column, ...]]:
    # Log-scale bins, two per doubling of the duration. Non-positive durations share the null bin.
    duration_bin = F.floor(F.log2("travel_seconds") * 2)
    return [
        (F.col("start_station"),),
        (F.col("end_station"),),
        (is_weekend(F.col("trip_date")), parse_local_hour(F.col("unplug_time"))),
        (is_round_trip(), duration_bin),
        (F.col(known),),
    ]


def _empty_predictions(
    trips: DataFrame, prediction_col: str, data_type: str
) -> DataFrame:
    return trips.filter(F.lit(False)).withColumn(
        prediction_col, F.lit(None).cast(data_type)
    )
