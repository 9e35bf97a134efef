SELECT pickup_datetime::DATE AS pickup_date, max(trip_distance) AS longest_distance FROM {{ cab_trips }} GROUP BY ALL
