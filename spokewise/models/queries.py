"""Model queries over a data directory's archive, using a time-based train/test split."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.domains import KNOWN_AGES, UNDETERMINED
from spokewise.functions.codes import is_in_code_range
from spokewise.models import (
    age_shares,
    anomalies,
    clusters,
    destinations,
    duration,
    forecast,
    riders,
)
from spokewise.sources.archive import read_archive
from spokewise.sources.tables import read_table

HELD_OUT_FROM = date(2020, 7, 1)
FORECAST_FROM = date(2020, 12, 1)
FORECAST_DAYS = 31


def predict_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each held-out trip, excluding trips with implausible durations."""
    trips = read_archive(spark, data_dir).filter(duration.is_plausible_duration())
    stations = read_table(spark, data_dir, "stations")
    training = trips.filter(~_is_held_out())
    held_out = trips.filter(_is_held_out())
    return duration.predict_duration(training, held_out, stations).drop("trip_date")


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five destinations for each origin and user type in the held-out trips."""
    trips = read_archive(spark, data_dir)
    training = trips.filter(~_is_held_out())
    held_out = trips.filter(_is_held_out())
    return destinations.predict_destination(training, held_out)


def classify_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score occasional-rider probability for held-out customer trips and all undetermined trips."""
    trips = read_archive(spark, data_dir)
    user_type = F.col("user_type")
    should_score = (user_type == UNDETERMINED) | (
        _is_held_out() & user_type.isin(*riders.CUSTOMER_USER_TYPES)
    )
    scored = riders.classify_user_type(
        trips.filter(~_is_held_out()), trips.filter(should_score)
    )
    return scored.drop("trip_date")


def infer_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the age range for held-out trips of known age and all trips of undetermined age."""
    trips = read_archive(spark, data_dir)
    age = F.col("age_range")
    should_score = (age == UNDETERMINED) | (
        _is_held_out() & is_in_code_range(age, KNOWN_AGES)
    )
    inferred = riders.infer_age_range(
        trips.filter(~_is_held_out()), trips.filter(should_score)
    )
    return inferred.drop("trip_date")


def estimated_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each age range's share of trips after redistributing trips of undetermined age."""
    return age_shares.estimated_age_shares(read_archive(spark, data_dir))


def forecast_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily departures per station for the forecast month."""
    return forecast.forecast_departures(
        read_archive(spark, data_dir), FORECAST_FROM, FORECAST_DAYS
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily usage profile."""
    return clusters.station_usage_clusters(read_archive(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its anomaly score and, for high scores, the reason."""
    stations = read_table(spark, data_dir, "stations")
    return anomalies.score_anomalies(read_archive(spark, data_dir), stations).drop(
        "trip_date"
    )


def _is_held_out() -> Column:
    # Valid timestamps start with the date. Compare the raw string to allow predicate pushdown.
    return F.col("unplug_time") >= HELD_OUT_FROM.isoformat()
