SELECT pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       avg(fare_amount::TEXT::DECIMAL(38, 2))::DOUBLE AS average_fare
FROM {{ cab_trips }}
GROUP BY ALL
