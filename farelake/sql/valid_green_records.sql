SELECT source_year, source_month, vendorid, pickup_datetime AS lpep_pickup_datetime,
       dropoff_datetime AS lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, period
FROM {{ csv_records }}
WHERE dataset = 'green' AND reason IS NULL
