SELECT * FROM {{ trips_per_day }} WHERE pickup_date IS NOT NULL ORDER BY trips DESC, pickup_date LIMIT 10
