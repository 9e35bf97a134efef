SELECT dataset AS service, vendorid, ratecodeid, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       passenger_count, payment_type
FROM {{ csv_records }}
WHERE dataset IN ('yellow', 'green') AND reason IS NULL
