SELECT pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid, route, count(*) AS trips
FROM {{ listed_trips }}
GROUP BY ALL
