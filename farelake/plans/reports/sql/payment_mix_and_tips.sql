SELECT service, hour(pickup_datetime)::INT AS pickup_hour, payment_type_description, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY service, pickup_hour) AS share,
       (sum(tip_amount) FILTER (fare_amount > 0 AND tip_amount >= 0))::DOUBLE
           / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount >= 0) AS tip_rate
FROM {{ staged_trips }}
WHERE pickup_datetime IS NOT NULL
GROUP BY service, pickup_hour, payment_type_description
