"""Weighted stratified sampling of trips that preserves rare rider groups."""

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.domains import RIDER_GROUP_KEYS, TRIP_COLUMNS
from spokewise.functions.measures import integer_divide
from spokewise.operators.counts import count_trips, sum_trips_over
from spokewise.storage.scratch import materialize

# Each pass splits a cell (hash bucket) into at most 2^5, until cells reach about the target size.
_HASH_BITS_PER_PASS = 5
_TRIPS_PER_CELL = 16


def stratified_sample(
    trips: DataFrame,
    strata: Sequence[str] = RIDER_GROUP_KEYS,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly `size` trips per stratum with equal probability, keeping smaller strata whole.

    Uses systematic sampling: each stratum is ordered by a content hash and evenly spaced positions
    are selected. The sample therefore depends on `seed` but not on partitioning or row order, and
    duplicate trips are sampled in proportion to their frequency.

    `stratum_trips` is the size of the stratum, and `weight` sums to it within each stratum.
    """
    candidate_trips = sample_candidates(trips, strata, size, seed)
    candidate_counts = count_trips(
        candidate_trips, *candidate_trips.columns
    ).withColumn(
        "before",
        F.col("before")
        + _count_preceding_trips([*strata, "cell"], ["place", *TRIP_COLUMNS]),
    )
    total = F.col("stratum_trips")
    weight = total / F.least(total, F.lit(size))
    weights = F.array_repeat(
        weight, _count_sampled_positions(strata, size, seed).cast("int")
    )
    return candidate_counts.select(
        *TRIP_COLUMNS, total, F.explode(weights).alias("weight")
    )


def sample_candidates(
    trips: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return the trips near each sampled position, with their hash `cell` and its offset `before`.

    Avoids a full sort. One scan counts trips per hash range to find the cells that contain a
    sampled position, and a second filters to those cells. This repeats with finer cells until they
    are small enough. Only counts are shuffled, and about 16 trips per sampled position remain
    (excluding exact duplicates), regardless of table size.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *TRIP_COLUMNS), 1).alias(
        "place"
    )
    candidates = trips.select(*dict.fromkeys([*TRIP_COLUMNS, *strata]), row_hash)
    columns = candidates.columns
    bits = ceil(log2(size)) + _HASH_BITS_PER_PASS
    parent_keys = []
    while True:
        candidates = candidates.withColumn("cell", F.shiftright("place", 63 - bits))
        cells = count_trips(candidates, *strata, *parent_keys, "cell")
        if not parent_keys:
            cells = cells.withColumns(
                {"stratum_trips": sum_trips_over(*strata), "before": F.lit(0)}
            )
        offset = F.col("before") + _count_preceding_trips(
            [*strata, *parent_keys], ["cell"]
        )
        sampled_cells = cells.withColumn("before", offset).filter(
            _count_sampled_positions(strata, size, seed) > 0
        )
        cell_offsets = materialize(sampled_cells.drop("trips"))
        candidates = candidates.select(*columns, "cell").join(
            cell_offsets, [*strata, "cell"]
        )
        max_stratum_size = cell_offsets.agg(F.max("stratum_trips")).first()[0] or 1
        remaining_bits = ceil(log2(max_stratum_size / _TRIPS_PER_CELL)) - bits
        if remaining_bits <= 0:
            return candidates
        bits += min(remaining_bits, _HASH_BITS_PER_PASS)
        candidates = materialize(candidates)
        parent_keys = ["stratum_trips", "before"]


def _count_sampled_positions(strata: Sequence[str], size: int, seed: int) -> Column:
    """Count the sampled positions in a range of length `trips` starting at offset `before`."""
    total = F.col("stratum_trips")
    offset = F.pmod(F.xxhash64(F.lit(seed), *strata), total)

    def count_samples_up_to(position: Column) -> Column:
        return integer_divide(position * F.least(total, F.lit(size)) + offset, total)

    return count_samples_up_to(F.col("before") + F.col("trips")) - count_samples_up_to(
        F.col("before")
    )


def _count_preceding_trips(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    return F.sum("trips").over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    ) - F.col("trips")
