"""Approximate aggregations using bounded-size sketches, to avoid shuffling every trip."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.domains import RIDER_DAY_KEYS, ROUTE_KEYS
from spokewise.operators.counts import roll_up_counts, count_trips

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error below 1%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters overestimates a count by at most about 3.5 N / m.
_COUNTERS_PER_ERROR = 3.5
_MERGE_GROUPS = 256


def rider_sketch() -> Column:
    """Aggregate trips into a mergeable sketch of their distinct rider-days."""
    return F.hll_sketch_agg(F.xxhash64(*RIDER_DAY_KEYS), _REGISTER_BITS)


def estimated_riders(sketch: Column) -> Column:
    """Estimate the distinct rider-days in a sketch, independent of input order and duplicates."""
    # Union the sketch with itself: an unmerged sketch uses an order-dependent running estimate.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_station_riders(trips: DataFrame) -> DataFrame:
    """Return exact trip counts and estimated distinct rider-days per origin and calendar month."""
    month = F.trunc("trip_date", "month").alias("month")
    return count_trips(
        trips, "start_station", month, rider_days=estimated_riders(rider_sketch())
    )


def approx_duration_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate duration percentiles per origin, with a relative rank error of up to `rank_error`."""
    fractions = [p / 100 for p in percentiles]
    estimates = F.percentile_approx(
        "travel_seconds", fractions, math.ceil(1 / rank_error)
    )
    columns = [F.col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)]
    by_origin = count_trips(trips, "start_station", estimates=estimates)
    return by_origin.select("start_station", "trips", *columns)


def approx_heavy_routes(trips: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Estimate trip counts for every route with at least 1 / `inverse_support` of all trips.

    Counts are never underestimated, and are overestimated by less than half that threshold, so no
    route below half the threshold is reported. Each task builds its own sketch. The sketches are
    merged in two stages so that no single task has to merge them all.
    """
    num_counters = F.lit(math.ceil(_COUNTERS_PER_ERROR * 2 * inverse_support))
    routes = trips.select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        F.concat_ws(">", *ROUTE_KEYS).alias("route"),
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col("route"), num_counters)
    combined_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    partial_sketches = count_trips(routes, "merge_group", sketch=sketch)
    # Group by a constant so that empty input skips the merge; a global aggregation would fail.
    merged = roll_up_counts(partial_sketches, F.lit("all"), sketch=combined_sketch)
    top_routes = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    stations = F.split("item", ">").cast("array<bigint>")
    candidates = merged.select(
        F.col("trips").alias("total_trips"), F.inline(top_routes)
    )
    return candidates.filter(
        F.col("count") * inverse_support >= F.col("total_trips")
    ).select(
        *(stations[i].alias(name) for i, name in enumerate(ROUTE_KEYS)),
        F.col("count").alias("estimated_trips"),
        "total_trips",
    )
