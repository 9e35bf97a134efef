SELECT tpep_pickup_datetime::DATE::TIMESTAMP AS d, max(tip_amount) AS m FROM yellow_trips GROUP BY ALL
