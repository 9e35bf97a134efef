SELECT dataset AS service, pickup_datetime, dropoff_datetime,
       datediff('second', pickup_datetime, dropoff_datetime) AS duration_seconds
FROM {{ csv_records }}
WHERE dataset IN ('yellow', 'green') AND reason IS NULL
