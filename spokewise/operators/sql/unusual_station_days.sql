WITH daily AS (
    SELECT start_station, trip_date, weekday, count(*) AS trips FROM valid_trips GROUP BY ALL
)
SELECT this.start_station, this.trip_date, this.trips, coalesce(sum(past.trips), 0) / 8 AS baseline
FROM daily AS this
LEFT JOIN daily AS past
    ON past.start_station = this.start_station AND past.weekday = this.weekday
   AND past.trip_date BETWEEN this.trip_date - 56 AND this.trip_date - 7
WHERE this.trip_date >= (SELECT min(trip_date) + 56 FROM daily) AND this.trips >= 5
GROUP BY this.start_station, this.trip_date, this.trips
HAVING this.trips >= 3 * baseline
