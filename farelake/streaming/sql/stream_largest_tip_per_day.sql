SELECT tpep_pickup_datetime::DATE::TIMESTAMP AS d, count(*) AS trips, max(tip_amount) AS m
FROM yellow_trips
GROUP BY ALL
