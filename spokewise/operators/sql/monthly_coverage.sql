WITH days AS (
    SELECT CAST(unnest(generate_series(
        date_trunc('month', min(trip_date)), last_day(max(trip_date)), INTERVAL 1 DAY
    )) AS DATE) AS day
    FROM valid_trips
), daily AS (
    SELECT day, count(trip_date) AS trips FROM days LEFT JOIN valid_trips ON trip_date = day
    GROUP BY day
), compared AS (
    SELECT this.day, this.trips AS day_trips, -quantile_disc(-nearby.trips, 0.5) AS usual
    FROM daily AS this
    JOIN daily AS nearby ON abs(nearby.day - this.day) <= 63 AND (nearby.day - this.day) % 7 = 0
    GROUP BY this.day, this.trips
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(day_trips) AS BIGINT) AS trips,
       count(*) FILTER (day_trips = 0) AS missing_days,
       count(*) FILTER (usual >= 4 AND 10 * day_trips < usual) AS thin_days,
       thin_days > 4 AS incomplete
FROM compared
GROUP BY 1
