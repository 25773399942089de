"""Age statistics with imputation for the many trips whose age is undetermined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import CODES, UNDETERMINED
from spokewise.functions.codes import is_in_code_range
from spokewise.functions.measures import percent
from spokewise.operators.counts import count_trips, fill_missing_codes, global_aggregate

_PEER_GROUP_KEYS = ["user_type", "start_station"]

# Pseudo-count that smooths each level's age distribution towards that of its parent level.
_PRIOR_TRIPS = 20


def estimated_age_shares(trips: DataFrame) -> DataFrame:
    """Return `known_trips`, imputed `estimated_trips` and their combined share per age range.

    Undetermined trips are allocated in proportion to the known ages for the same user type and
    origin. Imputing the most likely age instead would inflate common ages and drop rare ones.
    Age ranges with no known trips are omitted.
    """
    age = F.col("age_range")
    age_codes = CODES["age_range"]
    counts = count_trips(
        trips.filter(is_in_code_range(age, age_codes)), *_PEER_GROUP_KEYS, "age_range"
    )
    dense_counts = fill_missing_codes(
        counts, "age_range", age_codes, within=_PEER_GROUP_KEYS
    ).fillna(0)
    known_trips = F.when(age != UNDETERMINED, F.col("trips")).otherwise(0)

    def sum_known_over(*keys: str) -> Column:
        return F.sum(known_trips).over(Window.partitionBy(*keys))

    age_share = F.try_divide(
        sum_known_over("age_range"), global_aggregate(counts, F.sum(known_trips))
    )
    for level_keys in (["user_type"], _PEER_GROUP_KEYS):
        smoothed_count = (
            sum_known_over(*level_keys, "age_range") + _PRIOR_TRIPS * age_share
        )
        age_share = smoothed_count / (sum_known_over(*level_keys) + _PRIOR_TRIPS)
    undetermined = F.sum(F.col("trips") - known_trips).over(
        Window.partitionBy(*_PEER_GROUP_KEYS)
    )
    imputed = dense_counts.withColumn("estimated", undetermined * age_share).filter(
        age != UNDETERMINED
    )
    by_age = imputed.groupBy(age).agg(
        F.sum("trips").alias("known_trips"), F.sum("estimated").alias("estimated_trips")
    )
    combined_trips = F.col("known_trips") + F.col("estimated_trips")
    observed = by_age.filter(F.col("known_trips") > 0)
    return observed.withColumn(
        "share_pct", percent(combined_trips, global_aggregate(counts, F.sum("trips")))
    )
