SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, pulocationid, count(*) AS trips,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM yellow_trips
WHERE datediff('month', file_month, tpep_pickup_datetime) = 0
GROUP BY ALL
