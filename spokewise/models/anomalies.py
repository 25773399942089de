"""Score every trip for signs of a dock fault, misuse or a malformed record."""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import CODES, RIDER_DAY_KEYS, RIDER_GROUP_KEYS
from spokewise.functions.codes import is_in_code_range, is_round_trip
from spokewise.functions.dates import parse_local_hour
from spokewise.models.duration import DurationModel, is_plausible_duration
from spokewise.operators.counts import global_aggregate
from spokewise.storage.scratch import materialize

# Prior standard deviation of log durations and its pseudo-count, which keep the variance above 0.
_PRIOR_SPREAD = 0.5
_PRIOR_TRIPS = 5

# A stop along the way can make a valid ride take this many times as long as expected.
_STOP_FACTOR = 2.5

# Expected duration when there are no plausible trips to train on.
_FALLBACK_SECONDS = 600

_RIDER_KEYS = [*RIDER_DAY_KEYS, "user_type"]
_CATEGORY_KEYS = ["kind", "flaws"]
_MAX_HOT_RIDERS = 10_000


def score_anomalies(
    trips: DataFrame, stations: DataFrame, threshold: float = 7.0
) -> DataFrame:
    """Add `expected_seconds`, `anomaly_score` and, at or above `threshold`, the main `reason`.

    The score is the sum of three negative natural log probabilities, each estimated from `trips`,
    so a score of 7 corresponds to about one in a thousand:

    - 'too_short' or 'too_long': actual versus expected duration. A bike returned immediately to
      the same station is not too short, and some time is allowed for a stop along the way;
    - 'heavy_use': the rider's daily trip count, relative to riders of the same type;
    - 'odd_record': undocumented codes, a missing hour or a station without coordinates.
    """
    model = DurationModel.fit(trips, stations)
    model = model or DurationModel(stations, F.log(F.lit(_FALLBACK_SECONDS)))
    predictions = model.predict(trips).withColumnRenamed(
        "predicted_seconds", "expected_seconds"
    )
    residual = F.log(F.greatest("travel_seconds", F.lit(1)) / F.col("expected_seconds"))
    enriched = predictions.withColumns(
        {"excess": residual, "flaws": _build_flaw_bitmask()}
    )
    stats = _aggregate_trip_stats(enriched)
    scored = _with_heavy_use_score(
        enriched.join(_compute_baselines(stats), _CATEGORY_KEYS), stats
    )

    duration_reason = F.when(F.col("excess") < 0, "too_short").otherwise("too_long")
    is_redocked = is_round_trip() & (F.col("travel_seconds") > 0)
    shortfall = F.when(~is_redocked, -F.col("excess"))
    deviation = F.greatest(shortfall, F.col("excess") - log(_STOP_FACTOR), F.lit(0.0))
    components = [
        (deviation**2 / (2 * F.col("variance")), duration_reason),
        (F.col("heavy_use"), F.lit("heavy_use")),
        (F.col("odd_record"), F.lit("odd_record")),
    ]
    score = sum(value for value, _ in components)
    candidates = [
        F.struct(value.alias("surprise"), name.alias("name"))
        for value, name in components
    ]
    reason = F.when(score >= threshold, F.greatest(*candidates)["name"])
    return scored.select(
        *trips.columns,
        "expected_seconds",
        score.alias("anomaly_score"),
        reason.alias("reason"),
    )


def _build_flaw_bitmask() -> Column:
    """Build a bitmask with one bit set for each failed data quality check."""
    checks = [
        *(~is_in_code_range(F.col(name), CODES[name]) for name in RIDER_GROUP_KEYS),
        parse_local_hour(F.col("unplug_time")).isNull(),
        F.col("kind") == "unmeasured",
    ]
    return sum(F.shiftleft(check.cast("int"), bit) for bit, check in enumerate(checks))


def _aggregate_trip_stats(enriched: DataFrame) -> DataFrame:
    """Aggregate by trip kind and flaw bitmask, and by rider-day, in a single scan.

    Single-trip rider-days, which are the majority, collapse into one `days` count per user type.
    """
    sum_squares = F.sum(
        F.when(is_plausible_duration(), F.col("excess") ** 2).otherwise(0)
    )
    counts = enriched.groupingSets(
        [_CATEGORY_KEYS, _RIDER_KEYS], *_CATEGORY_KEYS, *_RIDER_KEYS
    ).agg(
        F.count("*").alias("trips"),
        sum_squares.alias("squares"),
        F.count_if(is_plausible_duration()).alias("rides"),
    )
    multi_trip_keys = [
        F.when(F.col("trips") > 1, F.col(name)).alias(name) for name in RIDER_DAY_KEYS
    ]
    sums = [F.sum(name).alias(name) for name in ("squares", "rides")]
    groups = counts.groupBy(*_CATEGORY_KEYS, *multi_trip_keys, "user_type", "trips")
    return materialize(groups.agg(F.count("*").alias("days"), *sums))


def _compute_baselines(stats: DataFrame) -> DataFrame:
    """Compute the variance of `excess` per trip kind and a rarity score per flaw bitmask."""
    category_stats = materialize(stats.filter(F.col("kind").isNotNull()))
    kind_window = Window.partitionBy("kind")
    flaws_window = Window.partitionBy("flaws")
    sum_squares = F.sum("squares").over(kind_window) + _PRIOR_TRIPS * _PRIOR_SPREAD**2
    variance = sum_squares / (F.sum("rides").over(kind_window) + _PRIOR_TRIPS)
    rarity = F.log(
        global_aggregate(category_stats, F.sum("trips"))
        / F.sum("trips").over(flaws_window)
    )
    return category_stats.select(
        "kind", "flaws", variance.alias("variance"), rarity.alias("odd_record")
    )


def _with_heavy_use_score(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Add `heavy_use`: the negative log tail probability of the daily trip count, per user type."""
    rider_days = stats.filter(F.col("kind").isNull())
    histogram = rider_days.groupBy("user_type", "trips").agg(
        F.sum("days").alias("days")
    )
    type_window = Window.partitionBy("user_type")
    tail_count = F.sum("days").over(type_window.orderBy(F.desc("trips")))
    rarity = F.log(F.sum("days").over(type_window) / tail_count)
    rarity_lookup = materialize(histogram.withColumn("rarity", rarity))
    multi_trip_days = rider_days.filter(F.col("trips") > 1).join(
        rarity_lookup, ["user_type", "trips"]
    )
    total_trips = global_aggregate(rarity_lookup, F.sum(F.col("trips") * F.col("days")))

    # At most n keys can each hold 1/n of all trips, so the hot keys are safe to broadcast. Their
    # trips need no match in the shuffle join, so they are salted to avoid partition skew.
    is_hot = F.col("trips") * _MAX_HOT_RIDERS >= total_trips
    hot_keys = F.broadcast(
        multi_trip_days.filter(is_hot).select(
            *_RIDER_KEYS, F.col("rarity").alias("hot_rarity")
        )
    )
    # Other keys use the user type as salt, since Spark would fold a constant out of the join key.
    salt = F.nvl2("hot_rarity", F.spark_partition_id(), "user_type")
    salted = rows.join(hot_keys, _RIDER_KEYS, "left").withColumn("salt", salt)
    rider_lookup = multi_trip_days.select(
        *_RIDER_KEYS, F.col("user_type").alias("salt"), "rarity"
    )
    heavy_use = F.coalesce("hot_rarity", "rarity", F.lit(0.0)).alias("heavy_use")
    return salted.join(rider_lookup, [*_RIDER_KEYS, "salt"], "left").select(
        *rows.columns, heavy_use
    )
