"""Aggregates and ratios shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike `/`, this stays exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_travel_seconds() -> Column:
    """Sum durations for multi-stage averages, as doubles so invalid values cannot overflow."""
    return F.sum(F.col("travel_seconds").cast("double"))


def get_busiest_station(station: Column, min_stations: Column | int = 1) -> Column:
    """Aggregate per-station `trips` counts into a (station, trips) struct for the busiest station.

    Ties are broken by lowest station id, and null stations are ignored. Groups with fewer than
    `min_stations` stations return a null station and 0 trips.
    """
    sort_key = F.struct((-F.col("trips")).alias("lead"), station.alias("station"))
    min_key = F.min(F.when(station.isNotNull(), sort_key))
    busiest = F.when(F.count(station) >= min_stations, min_key)
    return F.struct(
        busiest["station"].alias("station"),
        F.coalesce(-busiest["lead"], F.lit(0)).alias("trips"),
    )
