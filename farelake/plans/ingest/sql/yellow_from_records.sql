-- The valid yellow records of a table "records" that the enclosing query defines.
SELECT file_path, line_no, period, source_year, source_month, vendorid, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge
FROM records
WHERE dataset = 'yellow' AND reason IS NULL
