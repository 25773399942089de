WITH active AS (
    SELECT DISTINCT unnest([start_station, end_station]) AS station, trip_date FROM valid_trips
)
SELECT this.station, this.trip_date + 1 AS idle_from, later.trip_date - 1 AS idle_to,
       CAST(later.trip_date - this.trip_date - 1 AS INT) AS idle_days
FROM active AS this
ASOF JOIN active AS later ON later.station = this.station AND this.trip_date < later.trip_date
WHERE idle_days >= 7
