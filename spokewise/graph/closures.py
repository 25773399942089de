"""Measure demand diverted to nearby stations during a station closure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.stations import aggregate_station_traffic, station_coordinates
from spokewise.operators.trends import idle_spells
from spokewise.storage.scratch import materialize

_IDLE_PERIOD_COLUMNS = ["idle_from", "idle_to"]


def closure_diversion(
    trips: DataFrame,
    stations: DataFrame,
    max_metres: float = 500,
    days_before: int = 28,
    min_days: int = 7,
) -> DataFrame:
    """Compare departures at each `neighbour` before and during each idle period of a station.

    `expected_trips` is the baseline count scaled by the citywide change between the same two
    periods. `lift` is the ratio of actual to expected departures, or null if none are expected.
    Trips are scanned once; all later steps use one row per station and day.
    """
    daily = materialize(aggregate_station_traffic(trips, "trip_date").drop("arrivals"))
    closures = materialize(idle_spells(daily, min_days).drop("idle_days"))
    baseline_start = F.date_sub("idle_from", days_before)
    is_before = F.expr("trip_date < idle_from")

    def sum_departures(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("departures"))), F.lit(0))

    def explode_dates(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "trip_date", F.explode(F.sequence(baseline_start, "idle_to"))
        )

    city_daily = daily.groupBy("trip_date").agg(F.sum("departures").alias("departures"))
    period_days = explode_dates(closures.select(*_IDLE_PERIOD_COLUMNS).distinct()).join(
        city_daily, "trip_date"
    )
    city_totals = period_days.groupBy(*_IDLE_PERIOD_COLUMNS).agg(
        sum_departures(is_before).alias("city_before"),
        sum_departures(~is_before).alias("city_during"),
    )

    pairs = closures.join(find_neighbours(stations, max_metres), "station")
    neighbour_daily = daily.withColumnRenamed("station", "neighbour")
    pair_days = explode_dates(pairs).join(
        neighbour_daily, ["neighbour", "trip_date"], "left"
    )
    counts = pair_days.groupBy(*pairs.columns).agg(
        sum_departures(is_before).alias("trips_before"),
        sum_departures(~is_before).alias("trips_during"),
    )
    expected = (
        F.col("trips_before").cast("double")
        * F.col("city_during")
        / F.col("city_before")
    )
    lift = F.try_divide("trips_during", expected)
    return counts.join(city_totals, _IDLE_PERIOD_COLUMNS).select(
        *counts.columns, expected.alias("expected_trips"), lift.alias("lift")
    )


def find_neighbours(stations: DataFrame, max_metres: float) -> DataFrame:
    """Return (`station`, `neighbour`, `metres`) for distinct stations at most `max_metres` apart.

    Uses a spatial grid join: stations are bucketed into cells of that size, and each is compared
    only with stations in its own cell and the eight adjacent cells.
    """
    if max_metres <= 0:
        raise ValueError("The distance must be positive")
    grid_keys = {
        "column": F.col("east") / max_metres,
        "row": F.col("north") / max_metres,
    }
    expanded = bucketed = station_coordinates(stations).withColumns(
        {k: F.floor(v) for k, v in grid_keys.items()}
    )
    for name in grid_keys:
        expanded = expanded.withColumn(
            name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1))
        )
    candidates = bucketed.toDF("neighbour", "its_east", "its_north", *grid_keys)
    dx = F.col("its_east") - F.col("east")
    dy = F.col("its_north") - F.col("north")
    pairs = expanded.join(candidates, list(grid_keys)).filter("station <> neighbour")
    distances = pairs.select(
        "station", "neighbour", F.sqrt(dx * dx + dy * dy).alias("metres")
    )
    return distances.filter(F.col("metres") <= max_metres)
