SELECT service, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       quantile_cont(fare_amount, 0.5) AS p50, quantile_cont(fare_amount, 0.9) AS p90,
       quantile_cont(fare_amount, 0.99) AS p99
FROM {{ cab_trips }}
WHERE pickup_datetime IS NOT NULL AND fare_amount > 0
GROUP BY ALL
