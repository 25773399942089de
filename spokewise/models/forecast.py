"""Forecast daily departures per station for the coming weeks."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import is_weekend
from spokewise.operators.counts import roll_up_counts, count_trips, global_aggregate
from spokewise.storage.scratch import materialize

# Pseudo-count that smooths a station's weekend and workday shares towards its overall share.
_PRIOR_TRIPS = 10


def forecast_departures(
    trips: DataFrame, start_date: date, horizon_days: int, half_life_days: float = 120
) -> DataFrame:
    """Return `forecast_trips` and `actual_trips` per known origin and day from `start_date` on.

    Only earlier trips are used for training, with exponential time decay. The city-wide total is
    forecast from month and weekday seasonality, then split by each station's workday or weekend
    share.
    """
    dates = [start_date + timedelta(offset) for offset in range(horizon_days)]
    trip_date = F.col("trip_date")
    trips_in_range = trips.filter(trip_date <= dates[-1])
    daily_counts = materialize(count_trips(trips_in_range, "start_station", trip_date))
    weight = F.pow(
        F.lit(0.5), F.datediff(F.lit(start_date), trip_date) / half_life_days
    )
    history = daily_counts.filter(trip_date < start_date).withColumn("weight", weight)

    city_forecast = F.posexplode(F.lit(_forecast_city_trips(history, dates))).alias(
        "offset", "city_trips"
    )
    forecast = _compute_station_shares(history).select("*", city_forecast)
    forecast = forecast.withColumn(
        "trip_date", F.date_add(F.lit(start_date), F.col("offset"))
    )
    share = F.when(is_weekend(trip_date), F.col("weekend_share")).otherwise(
        F.col("workday_share")
    )
    actuals = daily_counts.filter(trip_date >= start_date)
    return forecast.join(actuals, ["start_station", "trip_date"], "left").select(
        "start_station",
        "trip_date",
        F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        F.coalesce(share * F.col("city_trips"), F.lit(0.0)).alias("forecast_trips"),
    )


def _forecast_city_trips(history: DataFrame, dates: list[date]) -> list[float]:
    """Forecast city-wide trips for each date. Past days with no trips are excluded as outages."""
    daily_totals = roll_up_counts(history, "trip_date", "weight")
    seasonal_stats = daily_totals.groupBy(
        F.month("trip_date"), F.weekday("trip_date")
    ).agg(
        F.count("*"),
        F.sum("trips"),
        F.sum("weight"),
        F.sum(F.col("trips") * F.col("weight")),
    )
    grid = np.zeros((4, 12, 7))
    for month, weekday, *values in seasonal_stats.collect():
        grid[:, month - 1, weekday] = values
    days, trips, weighted_days, weighted_trips = grid
    if not weighted_days.any():
        return [0.0] * len(dates)

    month_level = _compute_seasonal_factors(
        trips.sum(1), days.sum(1), weighted_days.sum(1)
    )
    weekday_factor = _compute_seasonal_factors(
        weighted_trips.sum(0), month_level @ weighted_days, weighted_days.sum(0)
    )
    return [
        float(month_level[day.month - 1] * weekday_factor[day.weekday()])
        for day in dates
    ]


def _compute_seasonal_factors(
    numerators: np.ndarray, denominators: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a ratio per month or weekday, imputing unseen ones with the others' weighted mean."""
    is_observed = denominators > 0
    ratios = numerators / np.where(is_observed, denominators, 1)
    return np.where(is_observed, ratios, np.average(ratios, weights=weights))


def _compute_station_shares(history: DataFrame) -> DataFrame:
    weighted_trips = F.col("trips") * F.col("weight")
    on_weekend = is_weekend(F.col("trip_date"))
    station_totals = roll_up_counts(
        history,
        "start_station",
        workday=F.sum(F.when(on_weekend, 0).otherwise(weighted_trips)),
        weekend=F.sum(F.when(on_weekend, weighted_trips).otherwise(0)),
    )
    sums = F.struct(
        F.sum("workday").alias("workday"), F.sum("weekend").alias("weekend")
    )
    city = F.col("city")
    overall_share = F.try_divide(
        F.col("workday") + F.col("weekend"), city["workday"] + city["weekend"]
    )

    def compute_share(day_type: str) -> Column:
        lift = (F.col(day_type) + _PRIOR_TRIPS) / (
            overall_share * city[day_type] + _PRIOR_TRIPS
        )
        return (overall_share * lift).alias(f"{day_type}_share")

    with_city_totals = station_totals.withColumn(
        "city", global_aggregate(station_totals, sums)
    )
    return with_city_totals.select(
        "start_station", compute_share("workday"), compute_share("weekend")
    )
