SELECT age_range, user_day_code, start_station, end_station, trip_date, travel_seconds, user_type,
       CAST(isodow(trip_date) - 1 AS INT) AS weekday,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(trip_date)]
           AS weekday_name,
       CAST(day(trip_date) AS INT) AS day,
       CAST(month(trip_date) AS INT) AS month,
       CAST(year(trip_date) AS INT) AS year,
       season
FROM valid_trips
